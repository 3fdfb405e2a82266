"""The Spark session and its settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied to any session while a job runs; see apply_job_settings().
JOB_SETTINGS = {
    # Split skewed join partitions even if an aggregation on the same key needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Processing text costs far more than opening a file, so pack files into partitions by size.
    "spark.sql.files.openCostInBytes": "512k",
    # In Spark 4.1, AQE can fail on a join with a union that reports an output partitioning.
    "spark.sql.unionOutputPartitioning": "false",
}

# Applied only when the library creates the session.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Long-running streams must not accumulate checkpoints from every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and micro-batches reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Observed metrics arrive as listener events, which are dropped if a huge stage fills the queue.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings. Resource sizing is left to ``spark-submit``."""
    settings = {**JOB_SETTINGS, **SESSION_SETTINGS, **(extra_conf or {})}
    builder = SparkSession.builder.appName("pagesieve").config(map=settings)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def apply_job_settings(
    spark: SparkSession, extra_conf: Mapping[str, str | int] | None = None
) -> Iterator[None]:
    """Temporarily apply the job settings and ``extra_conf``, skipping keys that are already set."""
    settings = {**JOB_SETTINGS, **(extra_conf or {})}
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
