"""Repair or compact a document store by rewriting it.

The source store is left unchanged, and the target directory must be empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve.operators.copies import deduplicate_replays
from pagesieve.session import apply_job_settings
from pagesieve.sources.filesystem import require_empty
from pagesieve.sources.store import read_store, list_store_files, write_store
from pagesieve.sources.tables import DOCUMENT_SCHEMA

# Target shuffle bytes per compacted file; gzip reduces this by about half.
COMPACTION_TASK_BYTES = 256 << 20


def repair_store(documents: DataFrame, target_dir: str) -> DataFrame:
    """Write a new store without the duplicate rows appended by retries, and return it."""
    require_empty(documents.sparkSession, target_dir)
    write_store(deduplicate_replays(documents), target_dir)
    return read_store(
        documents.sparkSession, target_dir, f"{DOCUMENT_SCHEMA}, n_copies bigint"
    )


def compact_store(documents: DataFrame, target_dir: str) -> DataFrame:
    """Compact the documents into a new store with a few large files, and return it.

    Streaming writes one file per language, task and batch, and these small files soon slow down
    reads. Rebalancing coalesces small languages into one task and splits large ones across tasks.
    """
    spark = documents.sparkSession
    require_empty(spark, target_dir)
    with apply_job_settings(
        spark,
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": COMPACTION_TASK_BYTES},
    ):
        write_store(documents.hint("rebalance", "language"), target_dir)
    return read_store(spark, target_dir)


def compare_file_stats(
    spark: SparkSession, before_dir: str, after_dir: str
) -> DataFrame:
    """Return per-language file and byte counts of both stores, and ``n_docs`` of ``after_dir``."""
    documents = read_store(spark, after_dir).selectExpr(
        "language", "NULL AS n_bytes", "'row' AS kind"
    )
    return (
        documents.union(
            list_store_files(spark, before_dir).withColumn("kind", F.lit("before"))
        )
        .union(list_store_files(spark, after_dir).withColumn("kind", F.lit("after")))
        .groupBy("language")
        .agg(
            F.expr("count_if(kind = 'row') AS n_docs"),
            F.expr("count_if(kind = 'before') AS files_before"),
            F.expr("count_if(kind = 'after') AS files_after"),
            F.expr("sum(n_bytes) FILTER (WHERE kind = 'before') AS bytes_before"),
            F.expr("sum(n_bytes) FILTER (WHERE kind = 'after') AS bytes_after"),
        )
    )
