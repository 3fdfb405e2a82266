"""Run streaming queries with ``foreachBatch`` sinks."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagesieve.session import apply_job_settings
from pagesieve.sources.state import pin_setting

DEFAULT_INTERVAL_SECONDS = 30
DEFAULT_MAX_FILES = 1000

Sink = Callable[[DataFrame, int], None]
"""Takes a micro-batch and its id. Must be idempotent, since the last batch may be replayed."""


def start(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    interval: float = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Trigger a micro-batch every ``interval`` seconds until the query is stopped."""
    return _start_query(stream, sink, checkpoint, processingTime=f"{interval} seconds")


def drain(stream: DataFrame, sink: Sink, checkpoint: str) -> None:
    """Process all data available since the checkpoint in micro-batches, then return."""
    with apply_file_stream_settings(stream.sparkSession):
        _start_query(stream, sink, checkpoint, availableNow=True).awaitTermination()


def apply_file_stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply Spark settings for file streams. Keep the context open while the stream runs."""
    # By default, Spark launches one task per file just to list the files of each batch.
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    # Each task writes one file per language, so lower the open cost to pack small archives by size.
    open_cost_key = "spark.sql.files.openCostInBytes"
    return apply_job_settings(
        spark,
        {parallelism_key: spark.sparkContext.defaultParallelism, open_cost_key: "16k"},
    )


def get_checkpoint_id(spark: SparkSession) -> str:
    """Return the query id, which is stable across restarts from a checkpoint. Call inside a sink."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def bind_output_to_checkpoint(batch: DataFrame, folder: str) -> None:
    """Bind an output folder to this stream's checkpoint. Call inside a sink.

    A stream with a new checkpoint restarts its batch ids at 0, and would mistake the previous
    stream's batches for its own earlier attempts.
    """
    pin_setting(
        batch.sparkSession, folder, "checkpoint", get_checkpoint_id(batch.sparkSession)
    )


def _start_query(
    stream: DataFrame, sink: Sink, checkpoint: str, **trigger: str | bool
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    return writer.outputMode("append").trigger(**trigger).start()
