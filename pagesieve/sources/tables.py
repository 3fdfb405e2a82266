"""Read and write plain Parquet tables, including corpus tables at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve.sources.filesystem import HadoopPath, require_replaceable

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
PAGE_SCHEMA = "url string, raw_text string, file_path string"
DOCUMENT_SCHEMA = f"{PAGE_SCHEMA}, processed_at timestamp, language string"

SCHEMAS = {
    "wet_files": "path string, modification_time timestamp, length bigint, content binary",
    "parsed_records": PAGE_SCHEMA,
    "stored_docs": DOCUMENT_SCHEMA,
    "lang_samples": "sample_id bigint, language string, sample_text string",
    "chunk_manifest": "line string",
    "processed_log": "line string",
    "count_lines": "file_name string, written_at timestamp, line string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

SMALL_TABLE_BYTES = 256 << 20
_MIN_TASK_BYTES = 256 << 10


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    A small table often has fewer row groups than there are cores. ``spread`` repartitions it across
    the cores, which is worthwhile before CPU-intensive work. Large tables are never shuffled.
    """
    path = table_path(folder, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if spread:
        location = HadoopPath(spark, path)
        n_bytes = location.size()
        n_partitions = min(
            spark.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_BYTES
        )
        if n_bytes < SMALL_TABLE_BYTES and n_partitions > 2 * location.count_splits():
            return df.repartition(n_partitions)
    return df


def read_parquet(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a Parquet table with a declared schema. A missing table reads as empty."""
    if not HadoopPath(spark, folder).exists():
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(folder)


def write_table(frame: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing table, and read it back."""
    require_replaceable(frame.sparkSession, folder)
    frame.write.mode("overwrite").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def write_batch(frame: DataFrame, folder: str, batch_id: int, **options: str) -> None:
    """Add or overwrite one partition of a table partitioned by ``batch_id``."""
    (
        frame.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **options)
        .partitionBy("batch_id")
        .parquet(folder)
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)
