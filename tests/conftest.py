import logging
import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from pagesieve import scratch
from pagesieve.jobs.languages import train
from pagesieve.operators import buckets, skew
from pagesieve.session import get_session
from pagesieve.sources.tables import SCHEMAS
from tests import odd_tables
from tests.helpers import frame

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        # The second number (maxFailures) enables task retries, as on a cluster.
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def scratch_scope():
    with scratch.scope():
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def messages(caplog):
    """Capture the library's log messages during the test."""
    caplog.set_level(logging.INFO, logger="pagesieve")
    return caplog


@pytest.fixture(scope="session")
def detector(spark, tmp_path_factory):
    """Train a language detector on the German, Italian and Greek samples in ``odd_tables``."""
    samples = frame(spark, odd_tables.SAMPLES, SCHEMAS["lang_samples"])
    return train(samples, str(tmp_path_factory.mktemp("model")))


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Disable broadcasting of lookup tables and lower the hot key threshold to a few rows."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def small_crowds(monkeypatch):
    """Lower the bucket and tile size limits so that small groups trigger skew handling."""
    monkeypatch.setattr(buckets, "MAX_BUCKET_SETS", 3)
    monkeypatch.setattr(skew, "TILE_ROWS", 16)
