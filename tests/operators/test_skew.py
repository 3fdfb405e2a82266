from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.operators import skew
from tests.helpers import to_multiset, frame


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_does_not_shuffle_hot_keys(spark, no_broadcast, monkeypatch, how):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 500)
    # Hot keys 0 and 1 each account for a third of the rows; key 0 is in the lookup table, key 1 is not.
    skewed_df = spark.range(0, 9000, 1, 4).selectExpr(
        "if(id % 3 < 2, id % 3, id) AS key", "id"
    )
    lookup = scratch.checkpoint_with_metrics(
        spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    )

    joined_df = skew.lookup_join(skewed_df, lookup, "key", how)
    assert to_multiset(joined_df) == to_multiset(
        skewed_df.join(lookup.frame, "key", how)
    )
    assert (
        max(to_multiset(joined_df.select("key", F.spark_partition_id())).values())
        == 3000 / 4
    )


def test_tiled_join_distributes_hot_key_and_returns_all_pairs(spark, small_crowds):
    left = [(key, n) for key in ("hot", "left only") for n in range(100)] + [
        ("cold", 0)
    ]
    right = [(key, n) for key in ("hot", "right only") for n in range(70)]
    left, right = [*left, ("lone", 0)], [*right, ("cold", 1), ("cold", 2)]
    joined_df = skew.tiled_join(
        frame(spark, left, "key string, a int"),
        frame(spark, right, "key string, b int"),
        "key",
        ids=("a", "b"),
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_number_rows_assigns_consecutive_numbers_per_group(spark):
    rows = [("big", n) for n in range(500)] + [("small", 7)]
    numbered_df = skew.number_rows(
        frame(spark, rows, "name string, key int"), "name", "key", "number"
    )
    assert to_multiset(numbered_df.select("name", "key")) == to_multiset(rows)
    assert to_multiset(numbered_df.select("name", "number")) == to_multiset(
        [*rows[:500], ("small", 0)]
    )
