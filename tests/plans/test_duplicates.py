"""Test the near-duplicate plans whose output cannot be specified by a single SQL query."""

import math
from collections import Counter
from hashlib import md5
from itertools import combinations
from statistics import mean

import pytest

from pagesieve.plans import dedup, similarity
from tests import brute_force
from tests.helpers import to_multiset


def get_token_sets(tables):
    labelled = (row for row in tables.documents if row.language is not None)
    return {
        (row.language, frozenset(brute_force.tokens(row.raw_text))) for row in labelled
    }


def get_survivors_with_urls(tables):
    return to_multiset(
        (*rows[0], sorted(row.url for row in rows)) for rows, _ in tables.clusters
    )


def test_dedup_corpus(spark, tables):
    result = dedup.dedup_corpus(spark, tables.folder).toArrow()
    assert len(result["component_id"].unique().drop_null()) == len(result)
    survivors = to_multiset(result.drop_columns("component_id"))
    assert survivors == to_multiset(tables.sql(dedup.SURVIVORS_WITH_URLS_SQL))
    assert survivors == get_survivors_with_urls(tables)


def test_dedup_corpus_approx(spark, tables):
    approx = to_multiset(dedup.dedup_corpus_approx(spark, tables.folder))
    exact = get_survivors_with_urls(tables)
    n_multi_url_clusters = sum(len(hops) > 1 for _, hops in tables.clusters)
    assert len(exact - approx) <= math.ceil(0.02 * n_multi_url_clusters)
    actual_urls = sorted(url for row in approx for url in row[-1])
    assert actual_urls == sorted(url for row in exact for url in row[-1])


def test_near_dup_pairs_approx(spark, tables):
    approx = to_multiset(similarity.near_dup_pairs_approx(spark, tables.folder))
    exact = to_multiset(tables.sql(similarity.NEAR_DUP_PAIRS_SQL))
    assert approx <= exact
    assert len(exact - approx) <= math.ceil(0.02 * len(exact))


def test_paired_urls(spark, tables):
    result = similarity.paired_urls(spark, tables.folder).toArrow()
    assert to_multiset(result.drop_columns("vertex_id")) == to_multiset(
        tables.sql(similarity.CLOSEST_PARTNERS_SQL)
    )
    vertex_counts = Counter(result["language"].to_pylist())
    expected_ids = [
        (language, i) for language, n in vertex_counts.items() for i in range(n)
    ]
    assert to_multiset(result.select(["language", "vertex_id"])) == to_multiset(
        expected_ids
    )


def test_incremental_dedup(spark, tables):
    latest_date = max(
        (row.processed_at.date() for row in tables.documents), default=None
    )
    existing_docs = [
        row for row in tables.documents if row.processed_at.date() < latest_date
    ]
    existing_survivors = {rows[0] for rows, _ in brute_force.clusters(existing_docs)}
    expected = [
        (
            rows[0].language,
            rows[0].url,
            len(rows),
            sum(row.processed_at.date() == latest_date for row in rows),
            len(existing_survivors.intersection(rows)),
        )
        for rows, _ in tables.clusters
    ]
    assert to_multiset(dedup.incremental_dedup(spark, tables.folder)) == to_multiset(
        expected
    )


def test_minhash_signatures(spark, tables):
    result = similarity.minhash_signatures(spark, tables.folder).collect()
    texts = {
        md5((d.raw_text or "").encode()).hexdigest(): d.raw_text
        for d in tables.documents
    }
    assert sorted(row.text_md5 for row in result) == sorted(texts)
    signatures = {
        (frozenset(brute_force.tokens(texts[key])), tuple(sig)) for key, sig in result
    }

    errors = []
    for (a, sig_a), (b, sig_b) in combinations(
        sorted(signatures, key=lambda s: len(s[0])), 2
    ):
        estimated_jaccard = sum(x == y for x, y in zip(sig_a, sig_b, strict=True)) / 5
        assert a != b
        if a < b:
            assert all(x >= y for x, y in zip(sig_a, sig_b))
        if a.isdisjoint(b):
            assert estimated_jaccard == 0
        elif len(a) > 0.8 * len(b) and (distance := brute_force.distance(a, b)) < 0.2:
            errors.append(estimated_jaccard - (1 - distance))
    assert len(errors) < 200 or abs(mean(errors)) < 0.08


def test_minhash_table_recall(spark, tables):
    pairs = combinations(get_token_sets(tables), 2)
    distances = (
        brute_force.distance(a, b)
        for (lang_a, a), (lang_b, b) in pairs
        if lang_a == lang_b
    )
    near_dup_distances = [d for d in distances if d < 0.1]
    result = sorted(similarity.minhash_table_recall(spark, tables.folder).collect())
    assert [row.n_tables for row in result] == [1, 2, 3, 4, 5]
    assert [row.n_found for row in result] == sorted(row.n_found for row in result)
    for row in result:
        assert row.n_found <= row.n_pairs == len(near_dup_distances)
        assert row.n_expected == pytest.approx(
            sum(1 - d**row.n_tables for d in near_dup_distances)
        )
        assert abs(row.n_found - row.n_expected) <= 0.1 * row.n_pairs + 10


def test_minhash_bucket_load(spark, tables):
    token_set_counts = Counter(language for language, _ in get_token_sets(tables))
    result = similarity.minhash_bucket_load(spark, tables.folder).collect()
    assert {row.language: row.table_sets for row in result} == token_set_counts
    for row in result:
        assert row.bucket_pairs == math.comb(row.bucket_sets, 2) <= row.table_pairs
        assert row.bucket_sets + row.table_buckets - 1 <= row.table_sets
        assert row.rank > 1 or row.bucket_sets * row.table_buckets >= row.table_sets
