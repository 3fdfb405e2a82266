"""Plans that train a language detector on ``lang_samples`` and label pages and documents."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pagesieve.jobs import languages
from pagesieve.operators import language
from pagesieve.operators.builtin_detector import BuiltinDetector
from pagesieve.plans import sql
from pagesieve.scratch import checkpoint, create_temp_folder
from pagesieve.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def _read_samples(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "lang_samples", spread=True)


def _read_pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "parsed_records", spread=True)


def _train_detector(spark: SparkSession, tables: str) -> language.ProfileDetector:
    return languages.train(
        _read_samples(spark, tables), create_temp_folder(spark, "model")
    )


def lang_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Train, save and return a trigram profile for each language."""
    return write_table(
        language.train_profiles(_read_samples(spark, tables)),
        create_temp_folder(spark, "model"),
    )


LANG_PROFILES_SQL = f"WITH {sql.PROFILES_CTE} SELECT * FROM profiles"


def detect_language(spark: SparkSession, tables: str) -> DataFrame:
    """Train, save and reload a model, then use it to detect each extracted page's language."""
    return _train_detector(spark, tables).label(_read_pages(spark, tables))


DETECT_LANGUAGE_SQL = f"""
WITH {sql.text_labels_cte("parsed_records")}
SELECT url, raw_text, file_path, label AS language
FROM parsed_records LEFT JOIN text_labels USING (raw_text)
"""


def detect_language_pretrained(spark: SparkSession, tables: str) -> DataFrame:
    """Label each extracted page with a real-world language using the built-in detector."""
    return BuiltinDetector().label(_read_pages(spark, tables))


def profile_language(spark: SparkSession, tables: str) -> DataFrame:
    """Return each extracted page's predicted language and its number of matching trigrams."""
    return (
        _train_detector(spark, tables)
        .score(_read_pages(spark, tables))
        .drop("raw_text")
    )


PROFILE_LANGUAGE_SQL = f"""
WITH {sql.text_labels_cte("parsed_records")}
SELECT url, file_path, label AS language,
       if({sql.not_blank("raw_text")}, greatest(length({sql.lower("raw_text")}) - 2, 0), 0)
           AS n_trigrams,
       coalesce(n_hits, 0) AS n_hits
FROM parsed_records LEFT JOIN text_labels USING (raw_text)
"""


def language_cross_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sample's held-out prediction and log precision and recall per language."""
    predictions = checkpoint(
        language.cross_validate(_read_samples(spark, tables)).drop("sample_text")
    )
    for row in language.precision_and_recall(predictions).toLocalIterator():
        log.info(
            "Language %(language)s: precision %(precision)s, recall %(recall)s",
            row.asDict(),
        )
    return predictions


def language_precision_recall(spark: SparkSession, tables: str) -> DataFrame:
    """Compute held-out precision and recall per language to show where more samples are needed."""
    return language.precision_and_recall(
        language.cross_validate(_read_samples(spark, tables))
    )


def relabel_store(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite the store with updated labels and count documents by old and new language."""
    documents = read_table(spark, tables, "stored_docs", spread=True)
    return languages.relabel(
        documents, _train_detector(spark, tables), create_temp_folder(spark, "store")
    )


RELABEL_STORE_SQL = f"""
WITH {sql.text_labels_cte("stored_docs")}
SELECT language AS old_language, label AS new_language, count(*) AS n_docs,
       count(*) / sum(count(*)) OVER (PARTITION BY language) AS share
FROM stored_docs LEFT JOIN text_labels USING (raw_text) GROUP BY language, label
"""
