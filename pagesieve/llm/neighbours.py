"""Approximate nearest neighbours by collision counting (Gan et al., 2012; Huang et al., 2015).

Vectors are split into shards, and each shard's index sorts them along several random projections.
A query centres a window on its own position in each sorted array and widens the windows step by
step, which simulates rehashing at a larger radius. A vector that falls in enough windows becomes a
candidate and has its exact distance computed. The search stops once ``k`` candidates are within the
radius, and the top results from all shards are merged.

Each query block is paired with each shard, which bounds the queries and vectors a task holds.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesieve.operators.skew import top_rows

_TILES_PER_TASK = 2
_MAX_TASKS = 100_000
_MIN_GROWTH = 1.1
_CALIBRATION_VECTORS = 4096


@dataclass(frozen=True)
class CollisionCountingConfig:
    """Index and search parameters.

    ``window`` is the window half-width as a multiple of the search radius. The collision threshold
    is calibrated so that a vector exactly at the radius is missed with probability ``miss_chance``,
    regardless of the data; closer vectors are missed less often. More ``projections`` produce fewer
    false positives.
    """

    projections: int = 128
    window: float = 1.2
    miss_chance: float = 0.025
    shard_vectors: int = 8192
    block_queries: int = 2048
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: CollisionCountingConfig = CollisionCountingConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each query, or all if there are fewer.

    The output has ``query_id``, a 1-based ``rank``, ``neighbour_id`` and the Euclidean ``distance``
    in double precision. Ties go to the smaller id, and a query never matches its own id. Rows are
    ignored if their integer id is null or their vector is null, zero or contains a null or
    non-finite value. Vectors of different dimensions are not compared. Duplicate ids count once, at
    their smallest distance.
    """
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    n_shards = max(math.ceil(vectors.count() / settings.shard_vectors), 1)
    n_blocks = max(math.ceil(queries.count() / settings.block_queries), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        max(n_shards * n_blocks // _TILES_PER_TASK, 2 * parallelism), _MAX_TASKS
    )
    tile_keys = ["dimension", "shard", "block"]

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        # Set the partition count explicitly, or AQE would coalesce tiles as their input is small.
        tiled = df.select("*", shard.alias("shard"), block.alias("block"))
        return tiled.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k, settings)

    candidates = (
        group_by_tile(
            vectors, _hash_partition_id(n_shards), _explode_partition_ids(n_blocks)
        )
        .cogroup(
            group_by_tile(
                queries, _explode_partition_ids(n_shards), _hash_partition_id(n_blocks)
            )
        )
        .applyInArrow(search, "query_id long, neighbour_id long, distance double")
    )
    nearest = top_rows(candidates, ["query_id"], ["distance", "neighbour_id"], k)
    return nearest.select("query_id", "rank", "neighbour_id", "distance")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    all_finite = (
        "forall(vector, value -> coalesce(abs(value) < double('Infinity'), false))"
    )
    return (
        df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        )
        .filter(
            f"id IS NOT NULL AND {all_finite} AND exists(vector, value -> value != 0)"
        )
        .withColumn("dimension", F.size("vector"))
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, settings: CollisionCountingConfig
) -> pa.Table:
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if shard.num_rows and block.num_rows:
        index = ShardIndex(shard["id"].to_numpy(), _to_matrix(shard), settings)
        query_ids = block["id"].to_numpy()
        queries = _to_matrix(block)
        for query_id in np.unique(query_ids):
            results = (
                index.search(query_id, query, k)
                for query in queries[query_ids == query_id]
            )
            ids, distances = _top_k(*map(np.concatenate, zip(*results)), k)
            matches.append((np.full(len(ids), query_id), ids, distances))
    columns = [np.concatenate(column) for column in zip(*matches)]
    return pa.table(columns, ["query_id", "neighbour_id", "distance"])


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(table.num_rows, -1)


class ShardIndex:
    """Index of one shard's vectors, sorted along each random projection."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionCountingConfig
    ):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._directions, self._threshold = _directions(settings, vectors.shape[1])
        projected = self._directions @ vectors.T
        order = projected.argsort(axis=1)
        sorted_values = np.take_along_axis(projected, order, axis=1)
        self._members = memoryview(order.ravel().astype(np.int32))
        # Complex numbers sort by real part first, so one binary search call covers all projections.
        self._arrays = np.arange(settings.projections)
        self._places = (self._arrays[:, None] + 1j * sorted_values).ravel()
        quartile = len(ids) // 4
        self._spacing = np.median(
            sorted_values[:, -1 - quartile] - sorted_values[:, quartile]
        ) / len(ids)
        self.n_verified = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the nearest vectors found, nearest first."""
        settings = self._settings
        centres = self._directions @ query
        unverified = self._ids != query_id
        collisions = np.zeros(len(unverified), np.int64)
        ids, distances = self._ids[:0], np.empty(0)
        lows = highs = self._places.searchsorted(self._arrays + 1j * centres)
        # The initial windows are about k vectors wide, and wider than any rounding error.
        radius = max(
            k * self._spacing, 1e-9 * np.abs(query).max(), np.finfo(float).tiny
        )
        while unverified.any():
            half_width = settings.window * radius
            new_lows = self._places.searchsorted(
                self._arrays + 1j * (centres - half_width)
            )
            new_highs = self._places.searchsorted(
                self._arrays + 1j * (centres + half_width), "right"
            )
            starts = np.append(new_lows, highs)
            ends = np.append(lows, new_highs)
            new_slices = map(slice, starts.tolist(), ends.tolist())
            new_hits = np.frombuffer(
                b"".join(map(self._members.__getitem__, new_slices)), np.int32
            )
            collisions += np.bincount(new_hits, minlength=len(collisions))
            lows, highs = new_lows, new_highs

            candidates = np.flatnonzero(unverified & (collisions >= self._threshold))
            unverified[candidates] = False
            self.n_verified += len(candidates)
            exact_distances = np.sqrt(
                np.square(self._vectors[candidates] - query).sum(axis=1)
            )
            ids, distances = _top_k(
                np.append(ids, self._ids[candidates]),
                np.append(distances, exact_distances),
                k,
            )

            kth_distance = distances[-1] if len(ids) == k else np.inf
            if kth_distance <= radius:
                break
            # Collisions grow at most in proportion to the radius, so this step cannot overshoot.
            kth = min(k + 1, len(collisions))
            growth_factor = self._threshold / (np.partition(collisions, -kth)[-kth] + 1)
            radius = min(radius * max(growth_factor, _MIN_GROWTH), kth_distance)
        return ids, distances


def _top_k(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, distances))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], distances[order]


def _directions(
    settings: CollisionCountingConfig, dimension: int
) -> tuple[np.ndarray, int]:
    """Generate random projection directions and their collision threshold.

    Directions are sampled in orthogonal sets to reduce the variance of the collision counts. The
    threshold is calibrated on the counts of random unit vectors.
    """
    rng = np.random.default_rng(settings.seed)
    set_size = min(dimension, settings.projections)
    n_sets = math.ceil(settings.projections / set_size)
    bases = np.linalg.qr(rng.standard_normal((n_sets, dimension, set_size))).Q
    unit_vectors = bases.transpose(0, 2, 1).reshape(-1, dimension)[
        : settings.projections
    ]
    directions = unit_vectors * math.sqrt(dimension)

    probes = rng.standard_normal((dimension, _CALIBRATION_VECTORS))
    in_window = np.abs(directions @ probes) <= settings.window * np.linalg.norm(
        probes, axis=0
    )
    return directions, int(np.quantile(in_window.sum(axis=0), settings.miss_chance))
