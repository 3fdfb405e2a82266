"""Compute near-duplicate counts, minimum distances and connectivity without materializing pairs.

A million pages from one template produce 5e11 matches. Reports need only aggregates, so token sets
in hot buckets are compared by tiled matrix multiplication, and each tile is reduced locally. Each
pair is assigned to the largest bucket its sets share, so it is counted in exactly one tile.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.operators import skew
from pagesieve.operators.similarity import SimilarityIndex

_TILE_TOKENS = 4 << 20
_MATRIX_COLUMNS = 2048
_EDGE_SCHEMA = "src binary, dst binary, distance double"

Reducer = Callable[
    [pa.RecordBatch, pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]
]
"""Callback taking a tile's left rows, right rows and distance matrix (infinite for non-matches)."""


def split_matches(index: SimilarityIndex) -> tuple[DataFrame, "Crowd | None"]:
    """Split matches into explicit sparse pairs and a :class:`Crowd` for the hot buckets, if any."""
    matches = index.sparse_matches()
    if index.crowded is None:
        return matches, None

    bucket_sizes = scratch.checkpoint_with_metrics(
        index.crowded.groupBy("bucket").count()
    )
    buckets_by_size = F.expr(
        "sort_array(collect_set(struct(-count, bucket))).bucket AS buckets"
    )
    set_buckets = (
        index.crowded.join(bucket_sizes.lookup, "bucket")
        .groupBy("set_id")
        .agg(buckets_by_size)
    )
    tokens = index.sets.frame.select("set_id", "side").join(
        index.tokens_of(set_buckets), "set_id"
    )
    sets = scratch.checkpoint_with_metrics(tokens.join(set_buckets, "set_id"))
    matches = scratch.checkpoint(matches)
    for suffix in "ab":
        buckets = sets.select(f"set_id AS set_{suffix}", f"buckets AS buckets_{suffix}")
        matches = skew.lookup_join(matches, buckets, f"set_{suffix}", "left")
    sparse_only = matches.filter("arrays_overlap(buckets_a, buckets_b) IS NOT TRUE")
    return sparse_only.select("set_a", "set_b", "distance"), Crowd(
        index.threshold, sets.frame
    )


@dataclass(frozen=True)
class Crowd:
    """The token sets in hot buckets, stored as ``sets(set_id, side, tokens, buckets)``."""

    threshold: float
    sets: DataFrame

    def partners(
        self, left: DataFrame, right: DataFrame, thresholds: Sequence[float]
    ) -> DataFrame:
        """Aggregate the matches between ``left(set_id)`` and ``right(set_id, weight, name)``.

        Returns one row per ``set_id`` and ``threshold`` that has matches, with their total weight
        as ``n_partners`` and the ``nearest(distance, name)``. Ties are broken by smallest name.
        """

        def aggregate_matches(
            left_batch: pa.RecordBatch,
            right_batch: pa.RecordBatch,
            distances: np.ndarray,
        ):
            name_order = pc.array_sort_indices(right_batch["name"]).to_numpy()
            nearest = name_order[distances[:, name_order].argmin(axis=1)]
            min_distances = distances.min(axis=1)
            for threshold in thresholds:
                columns = {
                    "set_id": left_batch["set_id"],
                    "threshold": np.full(len(left_batch), threshold),
                    "n_partners": (distances < threshold)
                    @ right_batch["weight"].to_numpy(),
                    "distance": min_distances,
                    "name": right_batch["name"].take(nearest),
                }
                yield pa.record_batch(columns).filter(min_distances < threshold)

        name_type = right.schema["name"].dataType.simpleString()
        schema = f"set_id binary, threshold double, n_partners long, distance double, name {name_type}"
        return (
            self.reduce(left.select("set_id"), right, aggregate_matches, schema)
            .groupBy("set_id", "threshold")
            .agg(
                F.expr("sum(n_partners) AS n_partners"),
                F.expr("min(struct(distance, name)) AS nearest"),
            )
        )

    def matches_of(self, sets: DataFrame) -> DataFrame:
        """Return the distinct matches ``(set_a, set_b, distance)`` involving ``sets(set_id)``."""

        def emit_matches(
            left_batch: pa.RecordBatch,
            right_batch: pa.RecordBatch,
            distances: np.ndarray,
        ):
            yield _edges(
                left_batch, right_batch, distances, *np.isfinite(distances).nonzero()
            )

        edges = self.reduce(
            sets, self.sets.select("set_id"), emit_matches, _EDGE_SCHEMA
        )
        endpoints = "least(src, dst) AS set_a", "greatest(src, dst) AS set_b"
        return edges.selectExpr(*endpoints, "distance").distinct()

    def connections(self, thresholds: Sequence[float]) -> DataFrame:
        """Return sparse edges ``(src, dst, distance)`` preserving connectivity at each threshold."""

        def sparsify_edges(
            left_batch: pa.RecordBatch,
            right_batch: pa.RecordBatch,
            distances: np.ndarray,
        ):
            edge_mask = np.zeros(distances.shape, bool)
            for threshold in thresholds:
                # Keep each row's first match as its hub. Rows sharing a hub are then connected, so
                # the group needs only one edge to each other column it matches.
                is_match = distances < threshold
                rows = np.flatnonzero(is_match.any(axis=1))
                hubs = is_match.argmax(axis=1)[rows]
                edge_mask[rows, hubs] = True
                for group in (rows[hubs == hub] for hub in np.unique(hubs)):
                    neighbours = np.flatnonzero((block := is_match[group]).any(axis=0))
                    edge_mask[group[block.argmax(axis=0)[neighbours]], neighbours] = (
                        True
                    )
            yield _edges(left_batch, right_batch, distances, *edge_mask.nonzero())

        return self.reduce(
            ids := self.sets.select("set_id"), ids, sparsify_edges, _EDGE_SCHEMA
        )

    def reduce(
        self, left: DataFrame, right: DataFrame, reducer: Reducer, schema: str
    ) -> DataFrame:
        """Apply ``reducer`` to all matches between left and right sets without shuffling the pairs.

        Each side must have one row per ``set_id``, with any columns the reducer needs.
        """
        left = self._postings(left)
        right = self._postings(right)
        threshold = self.threshold
        tile_fraction = (
            f"greatest(1D / {skew.TILE_ROWS}, size(tokens) / {_TILE_TOKENS})"
        )
        grids = scratch.checkpoint_with_metrics(
            left.selectExpr("bucket", "home", f"{tile_fraction} AS down", "0 AS across")
            .union(right.selectExpr("bucket", "home", "0", tile_fraction))
            .groupBy("bucket")
            .agg(
                F.expr("ceil(sum(down)) AS down"),
                F.expr("ceil(sum(across)) AS across"),
                F.expr(
                    "min(home) = max(home) AND min(home) != bucket AS within_fuller"
                ),
            )
            .filter("down > 0 AND across > 0 AND NOT within_fuller"),
            tiles=F.expr("coalesce(sum(down * across), 0)"),
        )

        def reduce_tile(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
            if not left_table.num_rows or not right_table.num_rows:
                return pa.table({})
            left_batch, right_batch = (
                pa.concat_batches(side.to_batches())
                for side in (left_table, right_table)
            )
            return pa.Table.from_batches(
                reducer(
                    left_batch,
                    right_batch,
                    _pairwise_distances(left_batch, right_batch, threshold),
                )
            )

        tile_key = ["bucket", "down", "across"]
        left_tiles = skew.assign_tiles(left, grids, "bucket", "set_id", "down").groupBy(
            *tile_key
        )
        right_tiles = skew.assign_tiles(
            right, grids, "bucket", "set_id", "across"
        ).groupBy(*tile_key)
        return left_tiles.cogroup(right_tiles).applyInArrow(reduce_tile, schema)

    def _postings(self, side: DataFrame) -> DataFrame:
        sets = self.sets.join(side, "set_id")
        postings = sets.selectExpr("*", "posexplode(buckets) AS (at, bucket)")
        rank_columns = {
            "fuller": F.expr("slice(buckets, 1, at)"),
            "home": F.expr("buckets[0]"),
        }
        return scratch.save(
            postings.withColumns(rank_columns).drop("buckets", "at"), "postings"
        )


def _edges(
    left_batch: pa.RecordBatch,
    right_batch: pa.RecordBatch,
    distances: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> pa.RecordBatch:
    endpoints = {
        "src": left_batch["set_id"].take(rows),
        "dst": right_batch["set_id"].take(columns),
    }
    return pa.record_batch({**endpoints, "distance": distances[rows, columns]})


def _pairwise_distances(
    left_batch: pa.RecordBatch, right_batch: pa.RecordBatch, threshold: float
) -> np.ndarray:
    overlap = _intersection_sizes(left_batch["tokens"], right_batch["tokens"]).astype(
        np.float64
    )
    size_sums = np.add.outer(
        *(
            side["tokens"].value_lengths().to_numpy()
            for side in (left_batch, right_batch)
        )
    )
    distances = 1.0 - overlap / (size_sums - overlap)
    same_side = np.equal.outer(
        left_batch["side"].to_numpy(), right_batch["side"].to_numpy()
    )
    shares_larger_bucket = (
        _intersection_sizes(left_batch["fuller"], right_batch["fuller"]) > 0
    )
    distances[(distances >= threshold) | same_side | shares_larger_bucket] = np.inf
    return distances


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size for every pair of left and right lists."""
    common = np.intersect1d(
        left.flatten().unique(), right.flatten().unique(), assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), _MATRIX_COLUMNS):
        values = pa.array(common[start : start + _MATRIX_COLUMNS])
        counts += _incidence_matrix(left, values) @ _incidence_matrix(right, values).T
    return counts


def _incidence_matrix(lists: pa.ListArray, values: pa.Array) -> np.ndarray:
    matrix = np.zeros((len(lists), len(values) + 1), np.float32)
    columns = pc.index_in(lists.flatten(), values).fill_null(len(values))
    matrix[lists.value_parent_indices().to_numpy(), columns.to_numpy()] = 1
    return matrix[:, :-1]
