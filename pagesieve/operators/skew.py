"""Skew-resistant joins, row numbering and ranking for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesieve import scratch

TILE_ROWS = 2048
_TILES_PER_TASK = 4
_MAX_TASKS = 100_000

# A key is hot if it has roughly this many rows or more and also fills a minimum share of an average
# partition. This is estimated from a sample in which such a key would have _HOT_KEY_SAMPLE_HITS
# rows. The estimate affects only the join strategy, never the result.
HOT_KEY_ROWS = 10_000
_HOT_KEY_SAMPLE_HITS = 20
_HOT_PARTITION_SHARE = 0.1
# Maximum number of numeric keys that can be broadcast with one numeric value each.
_MAX_FREQUENT_KEYS = 1_000_000


def lookup_join(
    rows: DataFrame, table: scratch.Measured, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows that may have hot keys with a lookup table that has few rows per key.

    A small table is broadcast, and a large one goes through :func:`skewed_join`.
    """
    if table.is_small:
        return rows.join(table.lookup, on, how)
    return skewed_join(rows, table.frame, on, how)


def skewed_join(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join hot keys to avoid shuffling their rows, and shuffle-join the rest.

    Adaptive query execution alone is not enough: it detects skew from compressed sizes, and
    duplicates compress to almost nothing. Both sides should be cheap to recompute.
    """
    fraction = min(_HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS, 1.0)
    sample_counts = scratch.checkpoint_with_metrics(
        rows.select(on).sample(fraction, seed=0).groupBy(on).count(),
        total=F.sum("count"),
    )
    # Requiring a share of an average partition bounds the number of hot keys for any input size.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = (
        _HOT_PARTITION_SHARE * (sample_counts.metrics["total"] or 0) / num_partitions
    )
    is_hot = F.col("count") >= max(fraction * HOT_KEY_ROWS, skew_threshold)
    hot_keys = scratch.checkpoint_with_metrics(
        sample_counts.frame.filter(is_hot).select(on)
    )
    if not hot_keys.rows:
        return rows.join(table, on, how)

    hot_entries = scratch.checkpoint_with_metrics(
        table.join(hot_keys.lookup, on, "semi")
    )
    hot_joined = rows.join(hot_keys.lookup, on, "semi").join(
        hot_entries.lookup, on, how
    )
    return rows.join(hot_keys.lookup, on, "anti").join(table, on, how).union(hot_joined)


def sample_frequent_keys(rows: DataFrame, key: str) -> scratch.Measured:
    """Return the most frequent values of a numeric key in a sample, including all hot keys."""
    fraction = min(5 * _HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS, 0.5)
    sample_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    frequent_keys = scratch.checkpoint_with_metrics(sample_counts.filter("count > 1"))
    if frequent_keys.rows > _MAX_FREQUENT_KEYS:
        quantile = 1 - _MAX_FREQUENT_KEYS / frequent_keys.rows
        [cutoff] = frequent_keys.frame.approxQuantile(
            "count", [quantile], (1 - quantile) / 10
        )
        frequent_keys = scratch.checkpoint_with_metrics(
            frequent_keys.frame.filter(F.col("count") > cutoff)
        )
    return frequent_keys.select(key)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, ids: tuple[str, str]
) -> DataFrame:
    """Inner join on ``key`` where both sides may have many rows per key.

    Each hot key's Cartesian product is split into tiles of about ``TILE_ROWS`` rows per side, which
    run as separate tasks. ``ids`` names a column on each side that distinguishes rows with the same
    key. Both sides are read twice, so they should be cheap to compute.
    """
    tagged_keys = left.select(
        key, F.lit(1).alias("down"), F.lit(0).alias("across")
    ).union(right.select(key, F.lit(0), F.lit(1)))
    grids = scratch.checkpoint_with_metrics(
        tagged_keys.groupBy(key)
        .agg(
            *(
                F.ceil(F.sum(side) / TILE_ROWS).alias(side)
                for side in ("down", "across")
            )
        )
        .filter("down > 1 OR across > 1"),
        tiles=F.expr("sum(down * across)"),
    )
    if not grids.rows:
        return left.join(right, key)

    hot_joined = assign_tiles(left, grids, key, ids[0], "down").join(
        assign_tiles(right, grids, key, ids[1], "across").hint("shuffle_hash"),
        [key, "down", "across"],
    )
    cold_joined = left.join(grids.lookup, key, "anti").join(
        right.join(grids.lookup, key, "anti"), key
    )
    return cold_joined.unionByName(hot_joined.drop("down", "across"))


def assign_tiles(
    side: DataFrame, grids: scratch.Measured, key: str, row_id: str, axis: str
) -> DataFrame:
    """Salt each row along ``axis`` of its key's tile grid and replicate it along the other axis.

    ``grids(key, down, across)`` holds the tile count per axis, with the total in its ``tiles`` metric.
    """
    other_axis = "across" if axis == "down" else "down"
    # Set the task count explicitly: adaptive execution would coalesce tiles as their input is small.
    parallelism = side.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        max(grids.metrics["tiles"] // _TILES_PER_TASK, parallelism), _MAX_TASKS
    )
    return (
        side.join(grids.lookup, key)
        .filter(F.col(other_axis) > 0)
        .withColumn(axis, F.pmod(F.xxhash64(row_id), axis))
        .withColumn(other_axis, F.explode(F.expr(f"sequence(0, {other_axis} - 1)")))
        .repartition(num_tasks, key, "down", "across")
    )


def number_rows(frame: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Number the rows of each group consecutively from 0; ``key`` must be unique within a group.

    Each group is hashed into shards that are numbered in parallel and then offset by the cumulative
    size of the preceding shards.
    """
    num_shards = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = scratch.checkpoint(
        frame.withColumn("_shard", F.pmod(F.xxhash64(key), F.lit(num_shards)))
    )
    running_total = F.sum("count").over(Window.partitionBy(group).orderBy("_shard"))
    offsets = scratch.checkpoint_with_metrics(
        sharded.groupBy(group, "_shard")
        .count()
        .select(group, "_shard", (running_total - F.col("count")).alias("_offset"))
    )
    row_number = F.row_number().over(Window.partitionBy(group, "_shard").orderBy(key))
    return (
        sharded.join(offsets.lookup, [group, "_shard"])
        .withColumn(name, F.col("_offset") + row_number - 1)
        .drop("_shard", "_offset")
    )


def top_rows(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group with their 1-based ``rank``.

    Spark also applies this limit map-side, so a hot group sends few rows to the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return frame.withColumn("rank", rank).filter(F.col("rank") <= count)


def first_rows(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with a map-side limit as in :func:`top_rows`."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return (
        frame.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )
