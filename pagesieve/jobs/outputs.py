"""Aggregate and preview ingest output."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.operators import counts
from pagesieve.operators.skew import top_rows
from pagesieve.sources.lines import read_lines
from pagesieve.sources.store import read_store
from pagesieve.sources.tables import write_table

log = logging.getLogger(__name__)


def sum_counts(lines: DataFrame, target_dir: str) -> DataFrame:
    """Write the ``totals`` of JSON count lines and the ``invalid`` lines; return the totals."""
    metrics = Observation()
    invalid = counts.filter_invalid_lines(lines).observe(
        metrics, F.count("*").alias("lines")
    )
    write_table(invalid, f"{target_dir}/invalid")
    level = logging.WARNING if metrics.get["lines"] else logging.INFO
    log.log(level, "%(lines)d invalid count lines set aside", metrics.get)
    return write_table(counts.totals(lines), f"{target_dir}/totals")


def preview(
    spark: SparkSession, counts_dir: str, store_dir: str, num_rows: int = 5
) -> DataFrame:
    """Print the largest counts and the first documents, and return both as one table."""
    lines = read_lines(spark, counts_dir, missing_ok=True)
    top_counts = _show_first(
        "counts",
        counts.filter_valid_counts(lines).drop("line"),
        [F.desc("count"), "language"],
        num_rows,
    )
    first_documents = _show_first(
        "documents",
        read_store(spark, store_dir),
        ["url", "processed_at", "file_path", "language", "raw_text"],
        num_rows,
    )
    return top_counts.unionByName(first_documents, allowMissingColumns=True)


def _show_first(
    source: str, df: DataFrame, order_by: Sequence[Column | str], num_rows: int
) -> DataFrame:
    head = scratch.checkpoint(df.orderBy(*order_by).limit(num_rows))
    head = head.withColumn("source", F.lit(source))
    head.show(num_rows)
    ranked = top_rows(head, ["source"], order_by, num_rows)
    return ranked.select("source", F.col("rank").alias("position"), *df.columns)
