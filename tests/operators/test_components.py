import random
from collections import defaultdict

import pytest

from pagesieve.operators import components
from pagesieve.operators.components import (
    add_edges,
    connected_components,
    with_component,
)
from tests.helpers import frame

NUM_VERTICES = 1500
SCHEMA = "src bigint, dst bigint"


def make_mixed_graph():
    """Build a long path, a star, sparse random edges, self-loops and duplicates, with shuffled vertex IDs."""
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(400)]
    edges += [(500, n) for n in range(501, 900)]
    edges += [(rng.randrange(900, 1450), rng.randrange(900, 1450)) for _ in range(250)]
    edges += [(1490, 1490), *edges[:50]]
    vertex_ids = rng.sample(range(NUM_VERTICES), NUM_VERTICES)
    return rng.sample(
        [(vertex_ids[src], vertex_ids[dst]) for src, dst in edges], len(edges)
    )


def compute_reference_components(edges):
    component_by_vertex = {
        vertex: frozenset([vertex]) for vertex in range(NUM_VERTICES)
    }
    for src, dst in edges:
        merged = component_by_vertex[src] | component_by_vertex[dst]
        component_by_vertex.update(dict.fromkeys(merged, merged))
    return set(component_by_vertex.values())


def compute_spark_components(spark, edges, incremental_edges=()):
    labels = connected_components(frame(spark, edges, SCHEMA).repartition(3))
    if incremental_edges:
        labels = add_edges(labels, frame(spark, incremental_edges, SCHEMA))
    vertices_by_label = defaultdict(set)
    for vertex, label in with_component(
        spark.range(NUM_VERTICES), "id", labels, "label"
    ).collect():
        vertices_by_label[label].add(vertex)
    assert all(label in members for label, members in vertices_by_label.items())
    assert sum(map(len, vertices_by_label.values())) == NUM_VERTICES
    return set(map(frozenset, vertices_by_label.values()))


@pytest.mark.parametrize(
    "edges", [make_mixed_graph(), [(3, 3)], []], ids=["mixed", "loop", "empty"]
)
def test_components_match_reference(spark, edges):
    assert compute_spark_components(spark, edges) == compute_reference_components(edges)


def test_adds_edges_incrementally(spark):
    edges = make_mixed_graph()
    assert compute_spark_components(
        spark, edges[::2], edges[1::2]
    ) == compute_reference_components(edges)


def test_contracts_graph_exceeding_task_edge_limit(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 40)
    assert compute_spark_components(
        spark, make_mixed_graph()
    ) == compute_reference_components(make_mixed_graph())
