"""Read and write line-delimited files: crawl manifests, the processed log and JSON counts."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagesieve.sources.filesystem import HadoopPath, require_replaceable
from pagesieve.sources.tables import empty_frame

# ISO 8601 with microseconds; Spark's default for JSON keeps only milliseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def read_lines(
    spark: SparkSession,
    path: str,
    missing_ok: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read a file, or all files under a folder, into a ``line`` column, decompressing ``*.gz``.

    The line separator is CR, LF or CRLF unless ``line_end`` is set.
    """
    if missing_ok and not HadoopPath(spark, path).exists():
        return empty_frame(spark, "line string")
    return spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).toDF(
        "line"
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a processed log, treating a missing log as empty."""
    return read_lines(spark, path, missing_ok=True, line_end="\n")


def append_lines(lines: DataFrame, folder: str, compression: str | None = None) -> None:
    """Append a single-column DataFrame to a folder of text files."""
    lines.write.mode("append").text(folder, compression=compression)


def write_batch_counts(documents: DataFrame, folder: str, batch_id: int) -> int:
    """Write a batch's per-language row counts as JSON lines and return their sum.

    The write is idempotent: it overwrites any earlier attempt at the same batch.
    """
    observation = Observation()
    (
        documents.groupBy("language")
        .count()
        .withColumn("batch_id", F.lit(batch_id))
        .observe(observation, F.sum("count").alias("rows"))
        .write.mode("overwrite")
        .json(f"{folder}/batch{batch_id}")
    )
    return observation.get["rows"] or 0


def read_batch_counts(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Read the lines that :func:`write_batch_counts` wrote for one batch."""
    return read_lines(spark, f"{folder}/batch{batch_id}")


def write_json(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite a folder with a DataFrame as JSON lines and read it back with the same schema."""
    require_replaceable(df.sparkSession, folder)
    df.write.mode("overwrite").json(folder, timestampFormat=JSON_TIMESTAMP_FORMAT)
    return df.sparkSession.read.json(
        folder, df.schema, timestampFormat=JSON_TIMESTAMP_FORMAT
    )
