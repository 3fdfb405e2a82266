"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.operators.skew import lookup_join

# Maximum number of edges buffered per task. May be exceeded by up to one Arrow batch.
MAX_TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> scratch.Measured:
    """Compute ``(vertex, component)`` labels for the undirected edges ``(src, dst)``.

    A component is identified by its root vertex, which is omitted from the labels;
    :func:`with_component` fills it in.

    Each task first reduces its edges to a spanning forest before any shuffle (Lattanzi, Moseley,
    Suri and Vassilvitskii, SPAA 2011). The forests are then contracted until the edge count is
    low enough to merge them the same way in one task. Each contraction maps every vertex to its
    minimum neighbour in a new random order, which removes at least a quarter of the vertices on
    average regardless of graph diameter (Bögeholz, Brand and Todor, 2020).
    """
    forests = scratch.checkpoint_with_metrics(_build_spanning_forests(edges))

    # Save edges and labels as tables: a checkpoint inherits the size estimate of its upstream
    # joins, which would grow without bound across contractions.
    graph = forests.frame
    n_edges = forests.rows
    contractions = []
    while n_edges > MAX_TASK_EDGES:
        contractions.append(
            scratch.checkpoint_with_metrics(
                _find_min_neighbours(graph, seed=len(contractions))
            )
        )
        graph = _contract_edges(graph, contractions[-1])
        n_edges = graph.count()

    labels = _build_spanning_forests(graph.coalesce(1)).toDF("vertex", "component")
    for mapping in reversed(contractions):
        relabelled = with_component(
            mapping.frame,
            "component",
            scratch.checkpoint_with_metrics(labels),
            "component",
        )
        labels = scratch.save(relabelled.select("vertex", "component"), "components")
    return scratch.checkpoint_with_metrics(labels.filter("vertex != component"))


def add_edges(labels: scratch.Measured, edges: DataFrame) -> scratch.Measured:
    """Update labels incrementally with new edges, searching only the graph of components."""
    edges = scratch.checkpoint(_build_spanning_forests(edges))
    for endpoint in ("src", "dst"):
        edges = with_component(edges, endpoint, labels, endpoint)
    new_labels = connected_components(edges.select("src", "dst"))
    if not new_labels.rows:
        return labels
    relabelled = with_component(labels.frame, "component", new_labels, "component")
    return scratch.checkpoint_with_metrics(new_labels.frame.unionByName(relabelled))


def with_component(
    frame: DataFrame, vertex_column: str, labels: scratch.Measured, name: str
) -> DataFrame:
    """Look up the component ID of ``vertex_column`` and add it as column ``name``."""
    labels = labels.select(f"vertex AS {vertex_column}", "component AS _component")
    return (
        lookup_join(frame, labels, vertex_column, "left")
        .withColumn(name, F.coalesce("_component", vertex_column))
        .drop("_component")
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    src, dst = (
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS id)"
        for endpoint in ("src", "dst")
    )
    return (
        edges.selectExpr(
            "explode(array(src, dst)) AS vertex", f"least({src}, {dst}) AS lower_end"
        )
        .groupBy("vertex")
        .agg(F.min("lower_end")["id"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: scratch.Measured) -> DataFrame:
    """Return the edges between contracted vertices. Star centres are hot keys in both joins."""
    edges = scratch.save(with_component(edges, "src", mapping, "src"), "edges")
    contracted = with_component(edges, "dst", mapping, "dst").filter("src != dst")
    ordered = contracted.select(F.least("src", "dst"), F.greatest("src", "dst")).toDF(
        "src", "dst"
    )
    return scratch.save(ordered.distinct(), "edges")


def _build_spanning_forests(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            n_edges += len(batch)
            if n_edges > MAX_TASK_EDGES:
                yield _build_star_edges(buffer)
                buffer, n_edges = [], 0
        if buffer:
            yield _build_star_edges(buffer)

    return edges.mapInArrow(reduce_partition, edges.schema.toNullable())


def _build_star_edges(edges: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """Run vectorized union-find and return an edge from each non-root vertex to its root."""
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in ("src", "dst") for batch in edges]
    )
    encoded = pc.dictionary_encode(endpoints)
    vertices = encoded.dictionary
    src, dst = np.split(encoded.indices.to_numpy(), 2)
    parent = np.arange(len(vertices), dtype=src.dtype)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    leaves = np.flatnonzero(parent != np.arange(len(vertices)))
    return pa.record_batch(
        {"src": vertices.take(leaves), "dst": vertices.take(parent[leaves])}
    )
