import pytest


@pytest.fixture
def unmerged_tasks(spark):
    """Disable AQE partition coalescing so tests can check which task receives each row."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to five rows so that even a small task processes many batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
