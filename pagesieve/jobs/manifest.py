"""Ingest a crawl manifest's chunks and maintain the processed log, a directory of text files."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.paths import chunk_name, is_archive
from pagesieve.functions.text import trim_text
from pagesieve.jobs.ingest import BACKFILL_BATCH_FILES, IngestJob
from pagesieve.operators import chunks
from pagesieve.sources.download import Downloader
from pagesieve.sources.filesystem import HadoopPath
from pagesieve.sources.lines import append_lines, read_lines, read_log
from pagesieve.sources.staging import StagingFolder

log = logging.getLogger(__name__)

Fetch = Callable[[DataFrame], DataFrame]
"""Maps ``chunk_name, chunk_path`` rows to ``path, content`` rows for the available chunks."""


def download_manifest(
    spark: SparkSession, downloader: Downloader, path: str
) -> DataFrame:
    """Download the manifest at ``path``, relative to the crawl's base URL, and return its lines."""
    request = spark.range(1).select(F.lit(path).alias("chunk_path"))
    staging_dir = StagingFolder.holding(downloader(request)).path
    if not HadoopPath(spark, staging_dir).count():
        raise FileNotFoundError(f"could not download {path} from {downloader.base_url}")
    return read_lines(spark, staging_dir)


def get_pending_chunks(manifest: DataFrame, log_path: str, base_url: str) -> DataFrame:
    """Return the unprocessed manifest lines with their download URLs, and log their count."""
    processed = read_log(manifest.sparkSession, log_path)
    pending = scratch.checkpoint_with_metrics(
        chunks.filter_unprocessed(manifest, processed, base_url)
    )
    log.info("%d manifest lines are outstanding", pending.rows)
    return pending.frame


def get_unlogged_chunks(manifest: DataFrame, log_dir: str) -> DataFrame:
    """Return each manifest ``chunk_name`` not in the log, with its minimum ``chunk_path``."""
    logged = chunks.logged_chunk_names(read_log(manifest.sparkSession, log_dir))
    return (
        chunks.parse_manifest(manifest)
        .groupBy("chunk_name")
        .agg(F.min("chunk_path").alias("chunk_path"))
        .join(logged, "chunk_name", "anti")
    )


def log_chunks(chunk_names: DataFrame, log_dir: str) -> DataFrame:
    """Append each distinct ``chunk_name`` not yet in the log, and return the added names."""
    logged = chunks.logged_chunk_names(read_log(chunk_names.sparkSession, log_dir))
    # Log entries are trimmed on read, so trim the names before comparing.
    is_logged = trim_text("chunk_name") == F.col("entry")
    new_names = scratch.checkpoint_with_metrics(
        chunk_names.distinct().join(logged.toDF("entry"), is_logged, "anti")
    )
    if new_names.rows:
        append_lines(new_names.frame, log_dir)
    return new_names.frame


def ingest_manifest(
    manifest: DataFrame,
    log_dir: str,
    fetch: Fetch,
    job: IngestJob,
    batch_size: int | None = None,
) -> DataFrame:
    """Fetch and ingest the unlogged chunks in batches of about ``batch_size``.

    Without a ``batch_size``, all chunks are fetched at once but still ingested in bounded batches.
    A chunk is logged only after its documents are stored; invalid chunks are never logged. If a run
    stops between storing and logging, the next logs the chunk from the ledger without refetching.
    Returns each chunk that was pending, with ``status``, ``n_docs`` and ``logged``.
    """

    def read_logged_chunks() -> DataFrame:
        return chunks.logged_chunk_names(read_log(job.spark, log_dir))

    def read_chunk_results() -> DataFrame:
        by_chunk = job.ledger().groupBy(chunk_name("file_path").alias("chunk_name"))
        return by_chunk.agg(
            F.bool_or("valid").alias("valid"), F.sum("n_docs").alias("n_docs")
        )

    # Assign chunks to batches by hash; chunks from an interrupted batch go in the first one.
    interrupted = chunks.chunk_names(job.interrupted_backfill(), "file_path").distinct()
    pending = scratch.checkpoint_with_metrics(
        get_unlogged_chunks(manifest, log_dir)
        .join(interrupted.withColumn("lot", F.lit(0)), "chunk_name", "left")
        .withColumn("lot", F.coalesce("lot", F.xxhash64("chunk_name")))
    )
    log.info("%d chunks are outstanding", pending.rows)

    chunks_to_fetch = pending.frame.join(
        read_chunk_results().filter("valid"), "chunk_name", "anti"
    )
    num_batches = (
        math.ceil(pending.rows / batch_size) if batch_size else min(pending.rows, 1)
    )
    for bucket in range(num_batches):
        with scratch.scope():
            files = fetch(
                chunks_to_fetch.filter(f"pmod(lot, {num_batches}) = {bucket}")
            )
            # Hash buckets vary in size, and a slightly oversized one is not worth splitting again.
            job.backfill(files, max(2 * (batch_size or 0), BACKFILL_BATCH_FILES))
        log_chunks(read_chunk_results().filter("valid").select("chunk_name"), log_dir)

    return (
        pending.frame.join(read_chunk_results(), "chunk_name", "left")
        .join(
            read_logged_chunks().withColumn("logged", F.lit(True)), "chunk_name", "left"
        )
        .selectExpr(
            "chunk_name",
            "if(valid IS NULL, 'missing', if(valid, 'ingested', 'invalid')) AS status",
            "coalesce(n_docs, 0) AS n_docs",
            "logged IS NOT NULL AS logged",
        )
    )


def make_download_fetcher(downloader: Downloader) -> Fetch:
    """Return a fetcher that stages downloads in scratch to avoid refetching on executor loss."""
    return lambda requested: StagingFolder.holding(downloader(requested)).read()


def make_table_fetcher(files: DataFrame) -> Fetch:
    """Return a fetcher over ``files(path, content)`` that uses each chunk's minimum archive path."""
    return ArchiveTableFetcher(files)


@dataclass(frozen=True)
class ArchiveTableFetcher:
    """A table-backed :data:`Fetch`. It can list its chunks, but each call is a full table scan."""

    files: DataFrame

    def __call__(self, requested: DataFrame) -> DataFrame:
        paths = scratch.checkpoint_with_metrics(
            self.listing().join(requested, "chunk_name", "semi").select("path")
        )
        return self.files.join(paths.file_lookup, "path", "semi")

    def listing(self) -> DataFrame:
        """Return each available ``chunk_name`` with the ``path`` of its archive."""
        return (
            self.files.filter(is_archive("path"))
            .groupBy(chunk_name("path").alias("chunk_name"))
            .agg(F.min("path").alias("path"))
        )

    def partitioned(self, requested: DataFrame, partition_col: str) -> DataFrame:
        """Materialize the archives for ``requested``, partitioned by its ``partition_col``."""
        paths = scratch.checkpoint_with_metrics(
            self.listing().join(requested, "chunk_name").select("path", partition_col)
        )
        archives = self.files.select("path", "content").join(paths.file_lookup, "path")
        return scratch.save(
            archives.hint("rebalance", partition_col), "archives", partition_col
        )
