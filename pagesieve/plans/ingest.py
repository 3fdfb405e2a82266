"""End-to-end plans that ingest the archives in ``wet_files`` into an output folder."""

import math
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from pagesieve import cli
from pagesieve.functions.paths import chunk_name, is_archive
from pagesieve.jobs import languages, manifest, outputs
from pagesieve.jobs.dedup import SURVIVOR_SCHEMA
from pagesieve.jobs.ingest import IngestJob
from pagesieve.operators.counts import reconcile_counts
from pagesieve.operators.language import ProfileDetector
from pagesieve.plans import sql
from pagesieve.plans.chunks import copy_processed_log, manifest_from_gzip
from pagesieve.plans.store import create_store
from pagesieve.scratch import create_temp_folder
from pagesieve.sources.lines import append_lines
from pagesieve.sources.staging import StagingFolder
from pagesieve.sources.store import read_store
from pagesieve.sources.tables import read_table
from pagesieve.streaming.crawl import ingest_crawl
from pagesieve.streaming.ingest import ArchiveStream
from pagesieve.streaming.runner import DEFAULT_MAX_FILES


def _stage_archives(spark: SparkSession, tables: str) -> StagingFolder:
    return StagingFolder.holding(read_table(spark, tables, "wet_files"))


def _train_detector(spark: SparkSession, tables: str, folder: str) -> ProfileDetector:
    samples = read_table(spark, tables, "lang_samples", spread=True)
    return languages.train(samples, f"{folder}/model")


def raw_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stage archives, stream them through language detection, and return the preset-only store."""
    folder = create_temp_folder(spark, "ingest")
    job = IngestJob(spark, folder, _train_detector(spark, tables, folder))
    ArchiveStream(_stage_archives(spark, tables), job, f"{folder}/checkpoint").drain()
    return job.documents()


def ingest_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Run a streaming ingest for all languages, storing each page with its token count."""
    folder = create_temp_folder(spark, "ingest")
    job = IngestJob(
        spark,
        folder,
        _train_detector(spark, tables, folder),
        languages=None,
        statistics=True,
    )
    ArchiveStream(_stage_archives(spark, tables), job, f"{folder}/checkpoint").drain()
    return job.documents().select("url", "raw_text", "language", "token_count")


def crawl_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest pending chunks through a bounded staging folder and return the stored documents."""
    folder = create_temp_folder(spark, "crawl")
    job = IngestJob(spark, folder, _train_detector(spark, tables, folder))
    ingest_crawl(
        manifest_from_gzip(spark, tables),
        copy_processed_log(spark, tables),
        manifest.make_table_fetcher(read_table(spark, tables, "wet_files")),
        ArchiveStream(
            StagingFolder.at(spark, f"{folder}/staging"), job, f"{folder}/checkpoint"
        ),
    )
    chunk_column = chunk_name("file_path").alias("chunk_name")
    return job.documents().select(
        "url", "raw_text", chunk_column, "processed_at", "language"
    )


def stop_before_commit(stream: ArchiveStream, batch_id: int) -> bool:
    """Run the stream and inject a failure after ``batch_id`` is written but before it commits.

    This tests the worst case for crash recovery, since the batch must be replayed on restart.
    Returns whether the stream reached that batch.
    """
    failure_message = f"stopped on purpose before committing batch {batch_id}"

    def inject_failure(written_batch_id: int) -> None:
        if written_batch_id == batch_id:
            raise InterruptedError(failure_message)

    try:
        replace(stream, before_commit=inject_failure).drain()
    except StreamingQueryException as error:
        if failure_message not in str(error):
            raise
        return True
    return False


def raw_ingest_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Interrupt the stream mid-batch, restart it, and reconcile its counts with the store."""
    folder = create_temp_folder(spark, "ingest")
    job = IngestJob(spark, folder, _train_detector(spark, tables, folder))
    files = read_table(spark, tables, "wet_files")
    n_archives = files.filter(is_archive("path")).filter("length > 0").count()
    max_files = min(max(math.ceil(n_archives / 3), 1), DEFAULT_MAX_FILES)
    stream = ArchiveStream(
        _stage_archives(spark, tables), job, f"{folder}/checkpoint", max_files
    )
    if not stop_before_commit(stream, batch_id=int(n_archives > 1)) and n_archives:
        raise RuntimeError("the stream was not stopped, so nothing would be resumed")
    if max_files == DEFAULT_MAX_FILES:
        stream = replace(stream, max_files=None)
    stream.drain()
    # Restarting again with no new files must leave both outputs unchanged.
    stream.drain()
    reconciled_counts = reconcile_counts(
        job.count_lines(), job.documents(), languages=[]
    )
    return reconciled_counts.select("language", "n_counted", "n_stored")


def stream_archive_consumption(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all staged files without language detection and report each file's outcome."""
    folder = create_temp_folder(spark, "ingest")
    job = IngestJob(spark, folder)
    ArchiveStream(
        _stage_archives(spark, tables), job, f"{folder}/checkpoint", DEFAULT_MAX_FILES
    ).drain()
    return (
        read_table(spark, tables, "wet_files")
        .join(job.ledger().withColumnRenamed("file_path", "path"), "path", "left")
        .selectExpr(
            "path",
            "if(valid IS NULL, 'ignored', if(valid, 'consumed', 'rejected')) AS outcome",
            "coalesce(n_docs, 0) AS n_docs",
            "if(valid, batch_id, NULL) AS batch_id",
        )
    )


def backfill_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest all archives in batch mode and return the stored documents in the preset languages."""
    folder = create_temp_folder(spark, "ingest")
    job = IngestJob(spark, folder, _train_detector(spark, tables, folder))
    job.backfill(read_table(spark, tables, "wet_files", spread=True))
    return job.documents().drop("processed_at")


def ingest_then_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ``raw`` and ``dedup`` CLI commands in sequence and return the survivors."""
    folder = create_temp_folder(spark, "corpus")
    _train_detector(spark, tables, folder)
    staging = _stage_archives(spark, tables).path
    model = f"{folder}/model"
    target = f"{folder}/result"
    cli.main(
        ["raw", "--staging", staging, "--output", folder, "--model", model, "--drain"],
        spark,
    )
    cli.main(
        ["dedup", "--input", IngestJob(spark, folder).store_folder, "--output", target],
        spark,
    )
    return read_store(spark, target, SURVIVOR_SCHEMA).selectExpr(
        "language",
        "get(all_urls, 0) AS first_url",
        "url",
        "raw_text",
        "file_path",
        "all_urls",
    )


def preview_outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Write the counts and the store in the ingest output format, then preview both folders."""
    counts_folder = create_temp_folder(spark, "counts")
    append_lines(read_table(spark, tables, "count_lines").select("line"), counts_folder)
    return outputs.preview(spark, counts_folder, create_store(spark, tables))


PREVIEW_OUTPUTS_SQL = f"""
WITH {sql.COUNTS_CTE}
SELECT 'counts' AS source,
       row_number() OVER (ORDER BY count DESC, language NULLS FIRST)::INT AS position,
       language, count
FROM counts QUALIFY position <= 5
UNION ALL BY NAME
SELECT 'documents' AS source,
       row_number() OVER (ORDER BY url, processed_at, file_path, language NULLS FIRST,
                                   raw_text NULLS FIRST)::INT AS position,
       language, url, raw_text, file_path, processed_at
FROM stored_docs QUALIFY position <= 5
"""
