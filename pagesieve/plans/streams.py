"""Plans that replay a table as a stream and return the sink's final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve.jobs.corpus import IncrementalCorpus
from pagesieve.jobs.languages import train_if_missing
from pagesieve.plans import sql
from pagesieve.scratch import create_temp_folder
from pagesieve.sources.tables import read_table
from pagesieve.streaming import runner, sinks
from pagesieve.streaming.replay import replay_table


def _replay_to_sink(
    spark: SparkSession, tables: str, name: str, sink: runner.Sink
) -> None:
    runner.drain(
        replay_table(spark, tables, name), sink, create_temp_folder(spark, "checkpoint")
    )


def stream_lang_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count documents per language in each micro-batch and sum the written counts."""
    sink = sinks.LanguageCountsSink(spark, create_temp_folder(spark, "counts"))
    _replay_to_sink(spark, tables, "stored_docs", sink)
    return sink.read()


DOCUMENTS_PER_LANGUAGE_SQL = (
    "SELECT language, count(*) AS count FROM stored_docs GROUP BY language"
)


def stream_lang_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Filter a document stream to the preset languages and write it to a store."""
    sink = sinks.LanguageStoreSink(spark, create_temp_folder(spark, "store"))
    _replay_to_sink(spark, tables, "stored_docs", sink)
    return sink.read()


def stream_count_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update per-language totals from a stream of count lines."""
    sink = sinks.LanguageTotalsSink(spark, create_temp_folder(spark, "totals"))
    _replay_to_sink(spark, tables, "count_lines", sink)
    return sink.read()


LATEST_TOTALS_SQL = f"""
WITH {sql.COUNTS_CTE}
SELECT language, sum(count)::BIGINT AS total, max(written_at) AS last_written_at
FROM counts GROUP BY language
"""


def stream_token_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update per-language token frequencies from a document stream."""
    sink = sinks.TokenTotalsSink(spark, create_temp_folder(spark, "frequencies"))
    _replay_to_sink(spark, tables, "stored_docs", sink)
    return sink.read()


TOKEN_OCCURRENCES_SQL = f"""
WITH {sql.WORDS_CTE} SELECT language, token, count(*) AS n FROM words GROUP BY ALL
"""


def stream_profile_language(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the language of streamed pages and count documents per archive and language."""
    samples = read_table(spark, tables, "lang_samples", spread=True)
    detector = train_if_missing(samples, create_temp_folder(spark, "model"))
    sink = sinks.LabellingStoreSink(spark, create_temp_folder(spark, "store"), detector)
    _replay_to_sink(spark, tables, "parsed_records", sink)
    return (
        sink.read().groupBy("file_path", "language").agg(F.count("*").alias("n_docs"))
    )


ARCHIVE_LANGUAGE_MIX_SQL = f"""
WITH {sql.text_labels_cte("parsed_records")}
SELECT file_path, label AS language, count(*) AS n_docs
FROM parsed_records LEFT JOIN text_labels USING (raw_text) GROUP BY ALL
"""


def stream_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally merge a document stream into the deduplicated corpus."""
    corpus = IncrementalCorpus(spark, create_temp_folder(spark, "corpus"))
    _replay_to_sink(spark, tables, "stored_docs", corpus.merge)
    survivors = corpus.clusters()
    return survivors.select(
        "language", "url", "file_path", "processed_at", "n_rows", "n_urls"
    )


SURVIVORS_WITH_SIZES_SQL = f"""
WITH {sql.CLUSTERS}
SELECT language, s.url, s.file_path, s.processed_at,
       count(*) AS n_rows, count(DISTINCT c.url) AS n_urls
FROM clustered c JOIN survivors s USING (language, cluster) GROUP BY ALL
"""
