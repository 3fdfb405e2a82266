"""Compute the number of near-duplicate hops between each page and its cluster's survivor.

A hop goes from a page to one of its token sets, then to the same or a matching set, and finally to
a page that has that set. The search traverses these edges instead of page pairs, whose number grows
quadratically within a group of duplicates.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions import ragged
from pagesieve.functions.hashing import digest
from pagesieve.operators.clusters import Clustering
from pagesieve.operators.matching import JaccardMatching
from pagesieve.operators.similarity import SimilarityIndex
from pagesieve.operators.skew import lookup_join

# Maximum edge count for a cluster to be searched within one task; also the target edges per task.
MAX_TASK_EDGES = 500_000

_HOPS_SCHEMA = "page binary, hops int"
_EDGES_PER_HOP = 3


def compute_chain_depths(
    documents: DataFrame, matching: JaccardMatching = JaccardMatching()
) -> DataFrame:
    """Return ``language, url, survivor_url, hops`` for every page in a multi-page cluster."""
    clustering = Clustering.of(documents, matching)
    index = clustering.index
    survivors = scratch.checkpoint_with_metrics(
        clustering.rows.groupBy("cluster")
        .agg(
            F.expr("min(struct(processed_at, url)).url AS survivor_url"),
            F.expr("min(url) != max(url) AS shared"),
        )
        .filter("shared")
    )
    members = scratch.checkpoint(
        lookup_join(clustering.rows, survivors, "cluster")
        .select("cluster", "language", "url", "survivor_url", "set_id")
        .distinct()
        .withColumn("page", digest("language", "url"))
    )
    sets = members.select("cluster", "set_id").distinct()
    set_edges = scratch.checkpoint(
        index.sparse_matches()
        .selectExpr("stack(2, set_a, set_b, set_b, set_a) AS (set_id, next_set)")
        .join(sets, "set_id")
        .unionByName(sets.withColumn("next_set", F.col("set_id")))
    )

    edges = _edges(members, set_edges)
    cluster_load = edges.selectExpr("cluster", "false AS crowded")
    if index.crowded is not None:
        cluster_load = cluster_load.union(
            sets.join(index.crowded, "set_id", "semi").selectExpr("cluster", "true")
        )
    cluster_sizes = scratch.checkpoint_with_metrics(
        cluster_load.groupBy("cluster").agg(
            F.expr("count(*) AS n_edges"),
            F.expr(f"any(crowded) OR count(*) > {MAX_TASK_EDGES} AS large"),
        ),
        small_edges=F.expr("sum(if(large, 0, n_edges))"),
        n_large=F.count_if("large"),
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil((cluster_sizes.metrics["small_edges"] or 0) / MAX_TASK_EDGES),
        parallelism,
    )
    if cluster_sizes.metrics["n_large"]:
        large_clusters = scratch.checkpoint_with_metrics(
            cluster_sizes.frame.filter("large")
        ).lookup
        hops = _bfs_in_partitions(
            edges.join(large_clusters, "cluster", "anti"), num_partitions
        ).union(
            _bfs_by_joins(
                members.join(large_clusters, "cluster", "semi"),
                set_edges.join(large_clusters, "cluster", "semi"),
                index,
            )
        )
    else:
        hops = _bfs_in_partitions(edges, num_partitions)
    pages = members.select("page", "language", "url", "survivor_url").distinct()
    return pages.join(hops, "page").drop("page")


def _edges(members: DataFrame, set_edges: DataFrame) -> DataFrame:
    """Build the directed edges, including one from a virtual root (empty ID) to each survivor.

    Each set is split into a source and a destination vertex, so every hop spans three edges.
    """
    return (
        members.selectExpr(
            "cluster",
            "stack(2, page, set_id, concat(set_id, X'00'), page) AS (src, dst)",
        )
        .union(set_edges.selectExpr("cluster", "set_id", "concat(next_set, X'00')"))
        .union(
            members.filter("url = survivor_url").selectExpr("cluster", "X''", "page")
        )
    )


def _bfs_in_partitions(edges: DataFrame, num_partitions: int) -> DataFrame:
    return (
        edges.repartition(num_partitions, "cluster")
        .drop("cluster")
        .mapInArrow(_bfs_partition, _HOPS_SCHEMA)
    )


def _bfs_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a single breadth-first search over all clusters in a partition."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("src", "dst") for batch in batches]
    )
    endpoints = pc.dictionary_encode(endpoints)
    src, dst = np.split(endpoints.indices.to_numpy(), 2)
    out_degree = np.bincount(src, minlength=len(endpoints.dictionary))
    offsets = ragged.row_offsets(out_degree)
    targets = dst[np.argsort(src)]

    depth = np.full(len(endpoints.dictionary), -1, np.int32)
    frontier = np.array([endpoints.dictionary.index(b"").as_py()])
    level = 0
    while len(frontier):
        depth[frontier] = level
        neighbours = np.unique(
            targets[ragged.concat_ranges(offsets[frontier], out_degree[frontier])]
        )
        frontier = neighbours[depth[neighbours] < 0]
        level = level + 1

    hops, layer = np.divmod(depth - 1, _EDGES_PER_HOP)
    yield pa.record_batch({"page": endpoints.dictionary, "hops": hops}).filter(
        layer == 0
    )


def _bfs_by_joins(
    members: DataFrame, set_edges: DataFrame, index: SimilarityIndex
) -> DataFrame:
    """Run a distributed BFS with one round of joins per hop, for clusters too large for one task.

    Members and edges are materialized once. Each hop writes only its frontier, since a frontier's
    neighbours can only be in the previous, current or next frontier. In hot buckets, only frontier
    sets are compared, and only against unvisited sets.
    """
    spark = members.sparkSession
    visited_dir = scratch.create_temp_folder(spark, "hops")

    def read_visited() -> DataFrame:
        return spark.read.schema(f"{_HOPS_SCHEMA}, set_id binary").parquet(visited_dir)

    set_edges = scratch.save(set_edges.select("set_id", "next_set"), "steps")
    is_survivor = F.expr("url = survivor_url AS first")
    members = scratch.save(members.select("page", "set_id", is_survivor), "members")
    frontier = prev_frontier = scratch.checkpoint_with_metrics(members.filter("first"))
    for hops in itertools.count():
        if not frontier.rows:
            return read_visited().select("page", "hops").distinct()
        frontier_hops = frontier.frame.selectExpr("page", f"{hops} AS hops", "set_id")
        frontier_hops.write.mode("append").parquet(visited_dir)

        neighbour_sets = set_edges.join(frontier.lookup, "set_id", "semi").selectExpr(
            "next_set AS set_id"
        )
        if index.crowded is not None:
            neighbour_sets = _add_hot_bucket_neighbours(
                neighbour_sets,
                frontier,
                members.join(read_visited(), "page", "anti"),
                index,
            )
        neighbours = lookup_join(
            members,
            scratch.checkpoint_with_metrics(neighbour_sets.distinct()),
            "set_id",
            "semi",
        )
        unvisited_neighbours = neighbours.join(frontier.lookup, "page", "anti").join(
            prev_frontier.lookup, "page", "anti"
        )
        next_pages = scratch.checkpoint_with_metrics(
            unvisited_neighbours.select("page").distinct()
        )
        prev_frontier = frontier
        frontier = scratch.checkpoint_with_metrics(
            lookup_join(members, next_pages, "page", "semi")
        )


def _add_hot_bucket_neighbours(
    neighbour_sets: DataFrame,
    frontier: scratch.Measured,
    unvisited: DataFrame,
    index: SimilarityIndex,
) -> DataFrame:
    if index.crowded.join(frontier.lookup, "set_id", "semi").isEmpty():
        return neighbour_sets
    sides = frontier.frame.selectExpr("set_id", "1 AS side")
    sides = sides.union(unvisited.selectExpr("set_id", "0"))
    matches = index.crowd_matches(
        sides.groupBy("set_id").agg(F.max("side").alias("side"))
    )
    return neighbour_sets.union(matches.selectExpr("explode(array(set_a, set_b))"))
