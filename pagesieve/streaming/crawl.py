"""Ingest a full crawl with bounded disk usage by streaming chunks through a staging folder."""

import logging
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.paths import chunk_name
from pagesieve.functions.text import TRIM_CHARS
from pagesieve.jobs.ingest import IngestJob
from pagesieve.jobs.manifest import (
    ArchiveTableFetcher,
    Fetch,
    log_chunks,
    get_unlogged_chunks,
)
from pagesieve.operators.chunks import chunk_names
from pagesieve.operators.skew import number_rows
from pagesieve.sources.archives import is_valid_gzip
from pagesieve.sources.filesystem import HadoopPath, ManagedFolder
from pagesieve.sources.lines import append_lines
from pagesieve.sources.staging import stage_files_lazily
from pagesieve.streaming import runner
from pagesieve.streaming.ingest import ArchiveStream

log = logging.getLogger(__name__)

_VALIDATION_SCHEMA = "chunk_name string, valid boolean"
_POLL_SECONDS = 0.5


def ingest_crawl(
    manifest: DataFrame, log_folder: str, fetch: Fetch, stream: ArchiveStream
) -> DataFrame:
    """Ingest the manifest's unlogged chunks and return the ``missing`` and ``invalid`` ones.

    Chunks are fetched in waves of at most ``stream.usual_files``. Each wave goes into a new staging
    subfolder, which the running stream processes as one micro-batch. Once it is committed, the
    chunks are logged and the folder is removed before the next wave is fetched. A wave reads no
    data from other waves, so its cost is independent of the crawl size.

    An interrupted run leaves its last wave staged. The next run ingests and logs that wave
    first, but does not delete folders that it did not create.
    """
    spark = manifest.sparkSession
    staging = stream.staging.path
    validation_folder = scratch.create_temp_folder(spark, "checks")
    batch_ids = []

    def record_batch(batch_id: int) -> None:
        if stream.before_commit:
            stream.before_commit(batch_id)
        batch_ids.append(batch_id)

    with runner.apply_file_stream_settings(spark):
        query = replace(stream, before_commit=record_batch).start(_POLL_SECONDS)
        try:
            query.processAllAvailable()
            n_logged = len(batch_ids)
            log_chunks(
                chunk_names(stream.ingest.ledger().filter("valid"), "file_path"),
                log_folder,
            )
            for name in HadoopPath(spark, staging).names("wave-*"):
                log.warning(
                    "%s/%s of an earlier run is ingested and can be deleted",
                    staging,
                    name,
                )
            for name in HadoopPath(spark, staging).names("_wave-*"):
                log.warning(
                    "%s/%s of an earlier run is partial and can be deleted",
                    staging,
                    name,
                )
            pending = scratch.checkpoint_with_metrics(
                get_unlogged_chunks(manifest, log_folder)
            )
            log.info("%d chunks are outstanding", pending.rows)
            for fetch_wave in _iter_wave_fetchers(
                pending.frame, fetch, stream.usual_files
            ):
                # The stream ignores folders whose names start with an underscore.
                name = f"wave-{uuid.uuid4().hex}"
                wave_folder = ManagedFolder(spark, f"{staging}/_{name}")
                with scratch.scope():
                    staged = _stage_valid_downloads(
                        fetch_wave(), wave_folder.qualified, validation_folder
                    )
                wave_folder.publish(name)
                query.processAllAvailable()
                if staged and len(batch_ids) == n_logged:
                    # A file listing that started before the wave was published ended the wait early.
                    query.processAllAvailable()
                committed_ids = batch_ids[n_logged:]
                _log_processed_chunks(stream.ingest, committed_ids, staged, log_folder)
                n_logged += len(committed_ids)
                wave_folder.remove()
        finally:
            query.stop()

    validation_df = spark.read.schema(_VALIDATION_SCHEMA).parquet(validation_folder)
    failed_df = scratch.save(
        pending.frame.join(validation_df, "chunk_name", "left")
        .filter("valid IS NOT TRUE")
        .selectExpr("chunk_name", "if(valid IS NULL, 'missing', 'invalid') AS status"),
        "failures",
    )
    for status, count in failed_df.groupBy("status").count().collect():
        log.warning("%d chunks were %s and stay unlogged", count, status)
    return failed_df


def _iter_wave_fetchers(
    chunks: DataFrame, fetch: Fetch, wave_size: int
) -> Iterator[Callable[[], DataFrame]]:
    """Return one fetch function for each wave of at most ``wave_size`` chunks.

    When the source is a table rather than a server, it is partitioned by wave once to avoid a full
    scan per wave. Chunks missing from the table are excluded before waves are assigned.
    """
    is_table = isinstance(fetch, ArchiveTableFetcher)
    if is_table:
        chunks = chunks.join(fetch.listing(), "chunk_name", "semi")
    numbered_df = number_rows(
        chunks.withColumn("crawl", F.lit(0)), "crawl", "chunk_name", "number"
    )
    waves = numbered_df.selectExpr(
        "chunk_name", "chunk_path", f"number DIV {wave_size} AS wave"
    )
    waves = scratch.save(waves.hint("rebalance", "wave"), "waves", "wave")
    partitioned_df = fetch.partitioned(waves, "wave") if is_table else None

    def fetch_wave(wave_id: int) -> DataFrame:
        in_wave = F.col("wave") == wave_id
        return (
            partitioned_df.filter(in_wave) if is_table else fetch(waves.filter(in_wave))
        )

    return (
        partial(fetch_wave, wave_id)
        for wave_id in range(math.ceil(waves.count() / wave_size))
    )


def _stage_valid_downloads(
    files: DataFrame, folder: str, validation_folder: str
) -> set[str]:
    """Stage valid downloads and return their names. Record all results in ``validation_folder``."""
    observation = Observation()
    (
        stage_files_lazily(files, folder, only=is_valid_gzip("content"))
        .select(chunk_name("path").alias("chunk_name"), F.col("put").alias("valid"))
        .observe(
            observation, F.expr("collect_list(if(valid, chunk_name, NULL)) AS names")
        )
        .write.mode("append")
        .parquet(validation_folder)
    )
    return set(observation.get["names"])


def _log_processed_chunks(
    ingest: IngestJob, batch_ids: list[int], staged: set[str], log_folder: str
) -> None:
    """Log the chunks ingested by the given batches. ``staged`` holds the names staged for them."""
    ledgers = (ingest.ledger_of(batch_id).filter("valid") for batch_id in batch_ids)
    names = {
        row.chunk_name
        for df in ledgers
        for row in chunk_names(df, "file_path").collect()
    }
    if not names:
        return
    lines = ingest.spark.createDataFrame(
        pa.table({"chunk_name": sorted(names)})
    ).coalesce(1)
    # Staged names are not in the log yet, so they need no deduplication. However, the log may hold
    # the trimmed form of a padded name, or the name of an archive staged by another process.
    if all(name in staged and name == name.strip(TRIM_CHARS) for name in names):
        append_lines(lines, log_folder)
    else:
        log_chunks(lines, log_folder)
