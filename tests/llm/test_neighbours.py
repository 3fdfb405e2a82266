from math import inf, nan

import numpy as np
import pytest

from pagesieve.llm.neighbours import (
    CollisionCountingConfig,
    ShardIndex,
    find_nearest_neighbours,
)
from tests.helpers import to_multiset
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<float>"


def generate_clustered_vectors(rng, count: int, dimension: int) -> np.ndarray:
    scales = 10.0 ** rng.integers(-3, 3, (20, 1))
    cluster_ids = rng.integers(0, 20, count)
    centres = rng.normal(size=(20, dimension)) * 300
    return centres[cluster_ids] + scales[cluster_ids] * rng.normal(
        size=(count, dimension)
    )


@pytest.mark.parametrize(
    "dimension, in_clusters", [(64, False), (3, False), (200, True)]
)
def test_recall_against_brute_force(spark, dimension, in_clusters):
    rng = np.random.default_rng(1)
    vectors = (
        generate_clustered_vectors(rng, 2000, dimension)
        if in_clusters
        else rng.normal(size=(2000, dimension))
    )
    vectors = vectors.astype(np.float32).astype(float)
    df = corpus.documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    config = CollisionCountingConfig(shard_vectors=1000, block_queries=25)
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 40 = 0"), 10, config
    ).collect()
    assert len(neighbours) == 500
    hits = 0
    for row in neighbours:
        distances = np.linalg.norm(vectors - vectors[row.query_id], axis=1)
        assert row.distance == pytest.approx(distances[row.neighbour_id], rel=1e-12)
        hits += row.neighbour_id in distances.argsort()[1:11]
    assert hits >= 0.95 * len(neighbours)


def test_search_prunes_most_vectors_before_verification():
    vectors = np.random.default_rng(2).normal(size=(8000, 32))
    index = ShardIndex(np.arange(len(vectors)), vectors, CollisionCountingConfig())
    for query_id in range(10):
        index.search(query_id, vectors[query_id], 10)
    assert index.n_verified < 0.1 * 10 * len(vectors)


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [nan, 1], [-inf, 1]]
    rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (9, [1, 1]),
        (4, [1, 1]),
        (4, [1, 1]),
        (5, [4, 5]),
    ]
    rows += [
        (6, [-2, 5]),
        (None, [1, 1]),
        (7, [1, 1, 1]),
        (8, [1, 1, 3]),
        *enumerate(invalid_vectors, 20),
    ]
    df = corpus.with_conflicting_columns(corpus.documents(spark, rows, SCHEMA))
    assert to_multiset(
        find_nearest_neighbours(df, df.filter("vec_id IN (0, 7) OR vec_id >= 20"), 3)
    ) == to_multiset([(0, 1, 4, 0.0), (0, 2, 9, 0.0), (0, 3, 5, 5.0), (7, 1, 8, 2.0)])


def test_handles_identical_vectors_and_empty_input(spark):
    df = corpus.documents(spark, [(n, [0.1, 0.2, 0.3]) for n in range(300)], SCHEMA)
    assert to_multiset(
        find_nearest_neighbours(df, df.filter("vec_id = 1"), 2)
    ) == to_multiset([(1, 1, 0, 0.0), (1, 2, 2, 0.0)])
    assert (
        find_nearest_neighbours(df.limit(0), df, 2).count()
        == find_nearest_neighbours(df, df.limit(0), 2).count()
        == 0
    )
