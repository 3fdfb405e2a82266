"""Helpers for merging byte spans and removing them from document text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.llm.rows import annotate, utf8_bytes


def merge(
    spans: DataFrame, partition_columns: list[str], *group_columns: str
) -> DataFrame:
    """Merge adjacent or overlapping ``[start, end)`` spans per partition key and group."""
    # Repartition by the partition columns only, so collecting spans by them needs no extra shuffle.
    window = Window.partitionBy(*partition_columns, *group_columns).orderBy(
        "start", "end"
    )
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.repartition(*partition_columns)
        .withColumn("opens", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*partition_columns, *group_columns, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def remove_spans(
    documents: DataFrame, key: Column, text_column: str, spans: DataFrame
) -> DataFrame:
    """Add each key's disjoint ``spans`` as ``removed`` and the remaining text as ``kept_bytes``."""
    ranges = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")
    spans_by_key = (
        spans.groupBy("key").agg(ranges).select("key", "ranges.start", "ranges.end")
    )
    text_bytes = utf8_bytes(text_column)

    @F.arrow_udf("binary")
    def strip_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts, starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [_bytes_outside_spans(text.as_py(), *bounds) for text, *bounds in rows],
            pa.binary(),
        )

    def build_columns(annotation: Column) -> dict[str, Column]:
        removed = F.arrays_zip(annotation["start"], annotation["end"]).cast(
            "array<struct<start:int,end:int>>"
        )
        # Only send texts that have spans to remove to the Python worker.
        stripped = strip_spans(
            F.when(annotation.isNotNull(), text_bytes),
            annotation["start"],
            annotation["end"],
        )
        kept_bytes = F.coalesce(stripped, text_bytes)
        return {"removed": F.coalesce(removed, F.array()), "kept_bytes": kept_bytes}

    return annotate(
        documents, key, scratch.checkpoint_with_metrics(spans_by_key), build_columns
    )


def _bytes_outside_spans(
    text: bytes | None, starts: list[int], ends: list[int]
) -> bytes | None:
    if text is None:
        return None
    return b"".join(
        text[gap_start:gap_end]
        for gap_start, gap_end in zip([0, *ends], [*starts, len(text)])
    )
