from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.session import apply_job_settings
from tests.helpers import uri_to_path, get_physical_plan


def make_fake_cluster_session(conf):
    """Return a minimal stub of a SparkSession on YARN that records setCheckpointDir calls."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, chosen=checkpoint_dirs)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.get_checkpoint_folder(session) == "hdfs:///shared"
    assert session.chosen == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_fake_cluster_session({}))


def test_scope_removes_only_its_own_temp_dirs(spark):
    outer_dir = uri_to_path(scratch.create_temp_folder(spark, "outer"))
    with scratch.scope():
        inner_dir = uri_to_path(
            scratch.save(spark.range(3), "inner").inputFiles()[0]
        ).parent
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_scope_removes_its_checkpoints(spark):
    outer_df = scratch.checkpoint(spark.range(3))
    checkpoint_dir = uri_to_path(spark.sparkContext.getCheckpointDir())
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch.scope():
        inner_df = scratch.checkpoint(spark.range(4))
        assert inner_df.count() == 4 and set(checkpoint_dir.iterdir()) - initial_paths
    assert outer_df.count() == 3 and not set(checkpoint_dir.iterdir()) - initial_paths


def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, no_broadcast, monkeypatch
):
    checkpoint = scratch.checkpoint_with_metrics(
        spark.range(100).withColumn("text", F.repeat(F.lit("é"), 500))
    )
    assert checkpoint.rows == 100
    assert 100_000 <= checkpoint.size <= 110_000

    assert "Broadcast" not in get_physical_plan(
        spark.range(9).join(checkpoint.lookup, "id")
    )
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", checkpoint.size)
    assert "Broadcast" in get_physical_plan(
        spark.range(9).join(checkpoint.lookup, "id")
    )


def test_job_settings_are_temporary_and_do_not_override_existing_config(spark):
    key = "spark.sql.files.maxPartitionBytes"
    with apply_job_settings(spark, {key: 1000}), apply_job_settings(spark, {key: 2000}):
        assert spark.conf.get(key) == "1000"
    assert spark.conf.get(key, None) is None
