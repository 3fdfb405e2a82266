"""Read a table as a stream to backfill a streaming job with historical data."""

import math

from pyspark.sql import DataFrame, SparkSession

from pagesieve import scratch
from pagesieve.sources.filesystem import HadoopPath
from pagesieve.sources.staging import UNLIMITED_FILE_AGE
from pagesieve.sources.tables import SMALL_TABLE_BYTES, read_table, table_path
from pagesieve.streaming.runner import DEFAULT_MAX_FILES

_MIN_FILE_BYTES = 512 << 10


def replay_table(
    spark: SparkSession, folder: str, name: str, n_batches: int = 3
) -> DataFrame:
    """Stream a table in about ``n_batches`` micro-batches, or more if it has many files.

    The table is copied only when it has too few files and must be split into more.
    """
    df = read_table(spark, folder, name)
    path = table_path(folder, name)
    if len(df.inputFiles()) < max(n_batches, 2):
        if (n_bytes := HadoopPath(spark, path).size()) < SMALL_TABLE_BYTES:
            n_tasks = min(
                n_bytes // n_batches // _MIN_FILE_BYTES,
                spark.sparkContext.defaultParallelism,
            )
            df = df.repartition(n_batches * max(n_tasks, 1))
        path = scratch.create_temp_folder(spark, "replay")
        df.write.mode("append").parquet(path)
        df = spark.read.schema(df.schema).parquet(path)

    files_per_batch = min(
        math.ceil(len(df.inputFiles()) / n_batches), DEFAULT_MAX_FILES
    )
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(path)
