"""Helpers for extracting document text and row keys, and joining annotations back to documents."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagesieve import scratch
from pagesieve.operators import skew

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20


def limit_arrow_batch_bytes(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch byte limit on the DataFrame's session, unless one is already set.

    A Python worker uses several times its batch size in memory and retains it while idle. The
    setting must persist after this call because the DataFrame is evaluated lazily.
    """
    if (conf := df.sparkSession.conf).get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def task_count(df: DataFrame) -> int:
    """Return the partition count for expensive stages that AQE would coalesce by input size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def utf8_bytes(column: str) -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a row key that sorts by ``id``. A checksum disambiguates null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*content_columns).alias("checksum")
    )


def keyed_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Build a nullable schema from the DataFrame's ``key`` field followed by ``fields_ddl``."""
    return StructType([df.schema["key"], *StructType.fromDDL(fields_ddl)]).toNullable()


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a column name that does not collide with the DataFrame's existing columns."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def measure_annotations(annotations: DataFrame, **metrics: Column) -> scratch.Measured:
    """Checkpoint annotations and record the largest per-key ``rows`` count to detect hot keys."""
    return scratch.checkpoint_with_metrics(
        annotations, most_rows=F.expr("coalesce(max(rows), 0)"), **metrics
    )


def annotate(
    documents: DataFrame,
    key: Column,
    annotations: scratch.Measured,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join annotations to documents and add the columns from ``build_columns``.

    ``annotations`` must have at most one row per ``key``. ``build_columns`` receives the matching
    row as a struct, or null if there is none. Documents are shuffled only if the annotations are
    too large to broadcast. Even then, rows with a hot key skip the shuffle, provided that
    :func:`measure_annotations` detected the skew.
    """
    keyed_df = documents.withColumn(
        key_column := unused_column_name(documents, "key"), key
    )
    annotation_column = unused_column_name(documents, "fact")
    annotation_structs = annotations.select(
        f"key AS {key_column}", f"struct(*) AS {annotation_column}"
    )
    if annotations.metrics.get("most_rows", 0) >= skew.HOT_KEY_ROWS:
        joined_df = skew.lookup_join(keyed_df, annotation_structs, key_column, "left")
    else:
        joined_df = keyed_df.join(annotation_structs.lookup, key_column, "left")
    return joined_df.withColumns(build_columns(F.col(annotation_column))).drop(
        key_column, annotation_column
    )


def resample_documents(
    documents: DataFrame, key: Column, target_counts: DataFrame
) -> DataFrame:
    """Drop or replicate documents to match per-key target counts, preserving their columns.

    ``target_counts`` holds the input row count (``rows``) and output row count (``copies``) for
    each ``key``. Documents whose key is not listed pass through unchanged.
    """
    changes = measure_annotations(
        target_counts.filter("copies != rows").select("key", "rows", "copies"),
        shared=F.expr("count_if(rows > 1 AND copies > 0)"),
    )
    change_column = unused_column_name(documents, "change")
    change = F.col(change_column)
    annotated_df = annotate(
        documents, key, changes, lambda annotation: {change_column: annotation}
    )
    if changes.metrics["shared"]:
        is_duplicate = F.coalesce(change["rows"] > 1, F.lit(False))
        annotated_df = annotated_df.filter(~is_duplicate).union(
            annotated_df.filter(is_duplicate).dropDuplicates([change_column])
        )
    repeats = F.array_repeat(
        F.lit(0), F.coalesce(change["copies"].cast("int"), F.lit(1))
    )
    return annotated_df.withColumn(change_column, F.explode(repeats)).drop(
        change_column
    )
