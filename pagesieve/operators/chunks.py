"""Track which crawl chunks are listed, logged, staged and stored.

The manifest and the processed log are DataFrames with a ``line`` column. Chunks are matched by
name, so a chunk logged once counts as processed in every directory that lists it.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.paths import chunk_name, crawl_name, is_archive
from pagesieve.functions.text import trim_text
from pagesieve.operators.skew import lookup_join


def logged_chunk_names(processed_log: DataFrame) -> DataFrame:
    """Return the distinct ``chunk_name`` values in the processed log."""
    return _parse_log_entries(processed_log).distinct()


def chunk_names(files: DataFrame, path_column: str) -> DataFrame:
    """Extract ``chunk_name`` from ``path_column``, dropping rows that have none."""
    return files.select(chunk_name(path_column).alias("chunk_name")).filter(
        "chunk_name IS NOT NULL"
    )


def parse_manifest(manifest: DataFrame) -> DataFrame:
    """Parse manifest lines into ``chunk_path, chunk_name``, skipping lines without a chunk name."""
    return manifest.select(
        F.col("line").alias("chunk_path"), chunk_name("line").alias("chunk_name")
    ).filter("chunk_name IS NOT NULL")


def filter_unprocessed(
    manifest: DataFrame, processed_log: DataFrame, base_url: str
) -> DataFrame:
    """Return manifest entries missing from the processed log, each with its ``download_url``."""
    logged_chunks = scratch.checkpoint_with_metrics(logged_chunk_names(processed_log))
    unprocessed = lookup_join(
        parse_manifest(manifest), logged_chunks, "chunk_name", "anti"
    )
    url = F.concat(F.lit(base_url.rstrip("/") + "/"), "chunk_path")
    return unprocessed.select("chunk_path", "chunk_name", url.alias("download_url"))


def crawl_progress(manifest: DataFrame, processed_log: DataFrame) -> DataFrame:
    """Report total and unprocessed line and chunk counts, and the completion ratio, per crawl."""
    return (
        parse_manifest(manifest)
        .groupBy(crawl_name("chunk_path").alias("crawl"), "chunk_name")
        .count()
        .join(
            logged_chunk_names(processed_log).withColumn("logged", F.lit(True)),
            "chunk_name",
            "left",
        )
        .groupBy("crawl")
        .agg(
            F.expr("sum(count) AS n_lines"),
            F.expr("sum(if(logged, 0, count)) AS n_lines_outstanding"),
            F.expr("count(*) AS n_chunks"),
            F.expr("count(*) - count(logged) AS n_chunks_outstanding"),
            F.expr("count(logged) / count(*) AS share_done"),
        )
    )


def source_file_stats(documents: DataFrame) -> DataFrame:
    """Count rows, URLs and ingest batches per source archive. Multiple batches mean a re-ingest."""
    return documents.groupBy("file_path").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("url").alias("n_urls"),
        F.count_distinct("processed_at").alias("n_batches"),
        F.min("processed_at").alias("first_at"),
        F.max("processed_at").alias("last_at"),
    )


def reconcile_chunks(
    manifest: DataFrame,
    processed_log: DataFrame,
    staged_files: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Report which sources contain each chunk and the furthest ``state`` it has reached.

    A ``logged_only`` chunk has no stored documents but will not be downloaded again.
    """
    sources = {
        "listed": chunk_names(manifest, "line"),
        "logged": _parse_log_entries(processed_log),
        "staged": chunk_names(staged_files.filter(is_archive("path")), "path"),
        "stored": chunk_names(documents, "file_path"),
    }
    tagged_chunks = (
        names.withColumn("place", F.lit(source)) for source, names in sources.items()
    )
    state = F.expr("""CASE WHEN stored THEN 'stored' WHEN staged THEN 'staged'
                WHEN logged THEN 'logged_only' ELSE 'waiting' END""")
    return (
        reduce(DataFrame.union, tagged_chunks)
        .groupBy("chunk_name")
        .agg(*(F.bool_or(F.col("place") == source).alias(source) for source in sources))
        .withColumn("state", state)
    )


def _parse_log_entries(processed_log: DataFrame) -> DataFrame:
    return processed_log.select(trim_text("line").alias("chunk_name")).filter(
        "chunk_name != ''"
    )
