"""Sinks for streams of documents, pages and count lines. Each can read back its own output."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve.operators import counts, vocabulary
from pagesieve.operators.language import LanguageDetector
from pagesieve.sources.lines import read_lines, write_batch_counts
from pagesieve.sources.state import CommitLog, MergeFunction, VersionedTable, latest_by
from pagesieve.sources.store import read_store, write_store
from pagesieve.sources.tables import read_parquet, write_batch, write_table
from pagesieve.streaming.runner import bind_output_to_checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageCountsSink:
    """Writes each batch's document counts per language as JSON lines."""

    spark: SparkSession
    folder: str

    def __call__(self, documents: DataFrame, batch_id: int) -> None:
        bind_output_to_checkpoint(documents, self.folder)
        n_rows = write_batch_counts(documents, self.folder, batch_id)
        log.info("Batch %d: %d rows", batch_id, n_rows)

    def read(self) -> DataFrame:
        """Return the total ``count`` per language across all batches."""
        lines = read_lines(self.spark, self.folder, missing_ok=True)
        return counts.totals(lines).selectExpr("language", "total AS count")


@dataclass(frozen=True)
class LanguageStoreSink:
    """Appends documents in the selected languages to a store."""

    spark: SparkSession
    folder: str
    languages: tuple[str, ...] = counts.PRESET_LANGUAGES

    def __call__(self, documents: DataFrame, batch_id: int) -> None:
        bind_output_to_checkpoint(documents, self.folder)
        write_store(
            documents.filter(counts.is_selected_language(self.languages)),
            self.folder,
            batch_id,
        )

    def read(self) -> DataFrame:
        return read_store(self.spark, self.folder)


@dataclass(frozen=True)
class LabellingStoreSink:
    """Adds the detected language and batch processing time to pages and appends them to a store."""

    spark: SparkSession
    folder: str
    detector: LanguageDetector

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        bind_output_to_checkpoint(pages, self.folder)
        documents = self.detector.label(pages).withColumn(
            "processed_at", F.current_timestamp()
        )
        write_store(documents, self.folder, batch_id)

    def read(self) -> DataFrame:
        return read_store(self.spark, self.folder)


class RunningTotalsSink(ABC):
    """Maintains a table of running totals, applying each batch exactly once.

    Totals are kept in a table rather than Spark's state store, so key cardinality is not limited
    and other jobs can read them. After each batch, the Parquet snapshot ``current`` has one row
    per key. ``totals`` holds the deltas it is built from.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, merge_fn: MergeFunction
    ):
        self.folder = folder
        self._commits = CommitLog(spark, folder)
        self._table = VersionedTable(spark, f"{folder}/totals", schema, merge_fn)

    @abstractmethod
    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to write to the table for a batch."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        bind_output_to_checkpoint(batch, self.folder)
        if not self._commits.has(batch_id):
            self._table.write(self._commits.version + 1, self.changes(batch, batch_id))
            self._commits.commit(batch_id)
        write_table(self._committed(), f"{self.folder}/current")

    def read(self) -> DataFrame:
        return read_parquet(
            self._table.spark, f"{self.folder}/current", self._table.schema
        )

    def _committed(self) -> DataFrame:
        return self._table.read(self._commits.version)


class LanguageTotalsSink(RunningTotalsSink):
    """Upserts per-language totals from count lines and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "language string, total bigint, last_written_at timestamp"
        super().__init__(spark, folder, schema, latest_by(["language"]))

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        write_batch(
            counts.filter_invalid_lines(batch), f"{self.folder}/invalid", batch_id
        )
        return (
            counts.filter_valid_counts(batch)
            .selectExpr("language", "count AS total", "written_at AS last_written_at")
            .unionByName(self._committed())
            .groupBy("language")
            .agg(
                F.sum("total").alias("total"),
                F.max("last_written_at").alias("last_written_at"),
            )
        )


class TokenTotalsSink(RunningTotalsSink):
    """Sums the occurrences of every token per language. A batch writes only its own tokens."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, "language string, token string, n bigint", self._add_up
        )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return vocabulary.token_occurrences(batch)

    @staticmethod
    def _add_up(changes: DataFrame) -> DataFrame:
        return changes.groupBy("language", "token").agg(F.sum("n").alias("n"))
