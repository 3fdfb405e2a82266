"""Ingest archives: validate, extract, label, count and store them, one batch at a time."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.text import token_count
from pagesieve.operators import records
from pagesieve.operators.counts import PRESET_LANGUAGES, is_selected_language, totals
from pagesieve.operators.language import LanguageDetector
from pagesieve.sources.archives import scan_archives
from pagesieve.sources.lines import read_batch_counts, read_lines, write_batch_counts
from pagesieve.sources.store import read_store, read_store_batch, write_store
from pagesieve.sources.tables import (
    DOCUMENT_SCHEMA,
    PAGE_SCHEMA,
    read_parquet,
    write_batch,
    write_table,
)

log = logging.getLogger(__name__)

# Target number of files per backfill batch, since each batch's texts are cached on the executors.
BACKFILL_BATCH_FILES = 2000

_FAULT = (
    "struct<record_no: bigint, reason: string, url: string, declared_length: string>"
)
LEDGER_SCHEMA = (
    f"file_path string, valid boolean, n_docs bigint, faults array<{_FAULT}>, "
    "damaged_content binary, batch_id bigint"
)

# A ledger row may hold a whole archive, so the writer must check its buffer after every row.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class IngestJob:
    """Ingests archives into an output directory.

    With a ``detector``, the job writes ``counts`` (JSON lines of page counts per batch and
    language) and ``documents`` (a store of the pages in ``languages``). Without one, it writes all
    ``pages`` unlabelled. The ``ledger`` has one row per archive and batch, including any
    quarantined data.

    If ``languages`` is None, every page is stored, including unlabelled ones. With ``statistics``,
    each document is stored with its ``token_count``, and ``totals`` holds the cumulative page count
    per language.

    Streaming batch IDs count up from 0, and backfill batch IDs count down from -1.
    """

    spark: SparkSession
    folder: str
    detector: LanguageDetector | None = None
    languages: Sequence[str] | None = PRESET_LANGUAGES
    statistics: bool = False

    @property
    def counts_folder(self) -> str:
        return f"{self.folder}/counts"

    @property
    def store_folder(self) -> str:
        return f"{self.folder}/documents"

    def count_lines(self) -> DataFrame:
        return read_lines(self.spark, self.counts_folder, missing_ok=True)

    def documents(self) -> DataFrame:
        schema = (
            f"{DOCUMENT_SCHEMA}, token_count bigint"
            if self.statistics
            else DOCUMENT_SCHEMA
        )
        return read_store(self.spark, self.store_folder, schema)

    def totals(self) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.folder}/totals", "language string, total bigint"
        )

    def documents_of(self, batch_id: int) -> DataFrame:
        return read_store_batch(self.spark, self.store_folder, batch_id)

    def pages(self) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.folder}/pages", f"{PAGE_SCHEMA}, batch_id bigint"
        )

    def ledger(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/ledger", LEDGER_SCHEMA)

    def ledger_of(self, batch_id: int) -> DataFrame:
        """Read one batch's ledger partition without listing the files of other partitions."""
        ledger = read_parquet(
            self.spark, f"{self.folder}/ledger/batch_id={batch_id}", LEDGER_SCHEMA
        )
        return ledger.drop("batch_id")

    def disposable_archives(self) -> DataFrame:
        """Return the ``file_path`` of every valid archive that will not be reread on restart.

        A stream commits each batch before starting the next, so only its latest batch is excluded.
        """
        ledger = self.ledger()
        latest_batch_id = ledger.agg(F.expr("greatest(max(batch_id), 0)")).first()[0]
        return ledger.filter(f"valid AND batch_id < {latest_batch_id}").select(
            "file_path"
        )

    def write_batch(
        self, files: DataFrame, batch_id: int, incremental: bool = False
    ) -> None:
        """Ingest ``files(path, content)``, overwriting any previous attempt at the same batch.

        Archives are unpacked and labelled once, and only the texts to be stored are cached. The
        ledger is written last, so any archive it lists has been fully stored.

        With ``incremental``, the batch's counts are added to the totals instead of recomputing
        them. Set it only on a batch's first attempt, when the same run wrote the previous batch.
        """
        scan = records.with_page_text(scan_archives(files))
        if self.detector is not None:
            text_to_store = F.when(self._is_stored(), F.col("raw_text"))
            scan = self.detector.label(scan).withColumn("raw_text", text_to_store)
        scan.persist()
        try:
            self._write_pages(scan.filter("is_page"), batch_id, incremental)
            self._write_ledger(records.ledger(scan), batch_id)
        finally:
            scan.unpersist()

    def backfill(
        self, files: DataFrame, batch_size: int = BACKFILL_BATCH_FILES
    ) -> None:
        """Ingest the new ``files(path, content)`` in batches of about ``batch_size``."""
        ingested = scratch.checkpoint_with_metrics(
            self.ledger().filter("valid").selectExpr("file_path AS path")
        )
        new_files = (
            files.join(ingested.file_lookup, "path", "anti") if ingested.rows else files
        )
        num_batches = math.ceil(new_files.count() / batch_size)
        if num_batches <= 1:
            self.write_batch(new_files, self._next_backfill())
            return

        # Hash-partition the files in one pass; files from an interrupted batch go in bucket 0.
        interrupted = self.interrupted_backfill().selectExpr(
            "file_path AS path", "0 AS lot"
        )
        bucketed_files = (
            new_files.select("path", "content")
            .join(
                scratch.checkpoint_with_metrics(interrupted.distinct()).file_lookup,
                "path",
                "left",
            )
            .withColumn(
                "lot", F.expr(f"coalesce(lot, pmod(hash(path), {num_batches}))")
            )
        )
        bucketed_files = scratch.save(bucketed_files, "backlog", "lot")
        for bucket in range(num_batches):
            self.write_batch(
                bucketed_files.filter(F.col("lot") == bucket),
                self._next_backfill(),
                bucket > 0,
            )

    def interrupted_backfill(self) -> DataFrame:
        """Return the documents from a backfill that stopped before writing its ledger.

        The next backfill overwrites them, so its input must include their archives.
        """
        return self.documents_of(self._next_backfill())

    def _next_backfill(self) -> int:
        return self.ledger().agg(F.expr("least(min(batch_id), 0) - 1")).first()[0]

    def _write_pages(self, pages: DataFrame, batch_id: int, incremental: bool) -> None:
        columns = ["url", "raw_text", "file_path"]
        if self.detector is None:
            write_batch(pages.select(columns), f"{self.folder}/pages", batch_id)
            return
        documents = pages.select(
            *columns, F.current_timestamp().alias("processed_at"), "language"
        )
        write_batch_counts(documents, self.counts_folder, batch_id)
        if self.statistics:
            documents = documents.withColumn("token_count", token_count("raw_text"))
            self._write_totals(batch_id, incremental)
        write_store(documents.filter(self._is_stored()), self.store_folder, batch_id)

    def _write_totals(self, batch_id: int, incremental: bool) -> None:
        with scratch.scope():
            if incremental:
                batch_totals = totals(
                    read_batch_counts(self.spark, self.counts_folder, batch_id)
                )
                by_language = (
                    self.totals()
                    .union(batch_totals.drop("n_lines"))
                    .groupBy("language")
                )
                updated_totals = scratch.checkpoint(
                    by_language.agg(F.sum("total").alias("total"))
                )
            else:
                updated_totals = totals(self.count_lines()).drop("n_lines")
            write_table(updated_totals, f"{self.folder}/totals")

    def _is_stored(self) -> Column:
        return (
            F.lit(True)
            if self.languages is None
            else is_selected_language(self.languages)
        )

    def _write_ledger(self, ledger: DataFrame, batch_id: int) -> None:
        metrics = Observation()
        observed = ledger.observe(
            metrics,
            F.expr("coalesce(sum(n_docs), 0) AS rows"),
            F.expr("count_if(valid) AS archives"),
            F.expr("count_if(NOT valid) AS rejected"),
            F.expr("coalesce(sum(array_size(faults)), 0) AS faults"),
        )
        write_batch(observed, f"{self.folder}/ledger", batch_id, **_LARGE_ROW_OPTIONS)
        log.log(
            (
                logging.WARNING
                if metrics.get["rejected"] or metrics.get["faults"]
                else logging.INFO
            ),
            "Batch %(batch_id)d: %(rows)d rows from %(archives)d archives; "
            "%(rejected)d invalid archives and %(faults)d bad records set aside",
            {"batch_id": batch_id, **metrics.get},
        )
