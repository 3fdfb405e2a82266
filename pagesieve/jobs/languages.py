"""Train a language detection model and apply it to a store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesieve.operators.language import (
    LanguageDetector,
    ProfileDetector,
    train_profiles,
)
from pagesieve.sources.filesystem import require_empty
from pagesieve.sources.state import CommitLog
from pagesieve.sources.store import read_store, write_store
from pagesieve.sources.tables import DOCUMENT_SCHEMA, write_table


def train(samples: DataFrame, model_dir: str) -> ProfileDetector:
    """Train and save profiles from ``samples(language, sample_text)`` and return the detector."""
    return ProfileDetector.of(write_table(train_profiles(samples), model_dir))


def train_if_missing(samples: DataFrame, model_dir: str) -> ProfileDetector:
    """Load the saved model or train one, so that labels stay consistent across stream restarts."""
    commits = CommitLog(samples.sparkSession, model_dir)
    profiles_dir = f"{model_dir}/profiles"
    if commits.has("trained"):
        return ProfileDetector.load(samples.sparkSession, profiles_dir)
    detector = train(samples, profiles_dir)
    commits.commit("trained")
    return detector


def relabel(
    documents: DataFrame, detector: LanguageDetector, target_dir: str
) -> DataFrame:
    """Relabel the documents into a new store and return counts and shares by old and new language.

    The new store keeps each previous label in ``old_language``, so detection runs only once.
    ``target_dir`` must be empty.
    """
    require_empty(documents.sparkSession, target_dir)
    relabelled = detector.label(documents.withColumnRenamed("language", "old_language"))
    write_store(relabelled, target_dir, compression="zstd")
    old_language_total = F.sum("n_docs").over(Window.partitionBy("old_language"))
    return (
        read_store(
            documents.sparkSession,
            target_dir,
            f"{DOCUMENT_SCHEMA}, old_language string",
        )
        .groupBy("old_language", F.col("language").alias("new_language"))
        .agg(F.count("*").alias("n_docs"))
        .withColumn("share", F.col("n_docs") / old_language_total)
    )
