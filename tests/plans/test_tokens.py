"""Test the feature hashing and approximate token plans against exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache

from pagesieve.operators.features import FEATURE_COUNTS
from pagesieve.operators.vocabulary import PERCENTILES
from pagesieve.plans import tokens
from tests import brute_force
from tests.helpers import to_multiset


@cache
def hash_token(token):
    return brute_force.murmur3(token.encode())


def group_by_language(tables):
    groups = defaultdict(list)
    for row in tables.documents:
        groups[row.language].append(row)
    return groups


def count_words(rows):
    return Counter(
        token for row in rows for token in brute_force.tokens(row.raw_text) if token
    )


def test_reference_murmur3_matches_published_test_vector():
    assert brute_force.murmur3(b"Hello, world!", 1234) == 0xFAF6CDB3


def test_hashed_term_vectors(spark, tables):
    expected = []
    for row in tables.documents:
        vector = Counter(
            hash_token(t) % 262_144 for t in brute_force.tokens(row.raw_text)
        )
        expected.append(
            (row.url, row.file_path, row.language, *zip(*sorted(vector.items())))
        )
    assert to_multiset(tokens.hashed_term_vectors(spark, tables.folder)) == to_multiset(
        expected
    )


def test_hash_collision_report(spark, tables):
    expected = []
    for language, rows in group_by_language(tables).items():
        vocabulary = {
            token for row in rows for token in brute_force.tokens(row.raw_text)
        }
        for n_features in FEATURE_COUNTS if language is not None else ():
            bucket_sizes = Counter(
                hash_token(token) % n_features for token in vocabulary
            ).values()
            n_colliding = sum(size for size in bucket_sizes if size > 1)
            stats = len(vocabulary), len(bucket_sizes), n_colliding, max(bucket_sizes)
            expected.append((language, n_features, *stats))
    assert to_multiset(
        tokens.hash_collision_report(spark, tables.folder)
    ) == to_multiset(expected)


def test_token_count_quantiles_approx(spark, tables):
    result = tokens.token_count_quantiles_approx(spark, tables.folder).collect()
    estimates = {(row.language, row.percent): row for row in result}
    assert len(result) == len(group_by_language(tables)) * len(PERCENTILES)
    for language, rows in group_by_language(tables).items():
        lengths = sorted(len(brute_force.tokens(row.raw_text)) for row in rows)
        for percent in PERCENTILES:
            _, _, n_docs, estimate = estimates[language, percent]
            min_rank = bisect_left(lengths, estimate) + 1
            max_rank = bisect_right(lengths, estimate)
            tolerance = 0.005 * n_docs + 1
            assert n_docs == len(rows) and min_rank <= max_rank
            assert (
                min_rank - tolerance <= n_docs * percent / 100 <= max_rank + tolerance
            )


def test_distinct_counts_approx(spark, tables):
    groups = {
        ("language", language): rows
        for language, rows in group_by_language(tables).items()
    }
    groups["all", None] = tables.documents
    result = tokens.distinct_counts_approx(spark, tables.folder).collect()
    assert Counter(row[:2] for row in result) == Counter(groups.keys())
    for row in result:
        rows = groups[row.scope, row.language]
        n_tokens = len(count_words(rows))
        n_urls = len({r.url for r in rows})
        assert row.n_docs == len(rows)
        assert abs(row.n_tokens - n_tokens) <= 0.05 * n_tokens
        assert abs(row.n_urls - n_urls) <= 0.05 * n_urls


def test_frequent_tokens_approx(spark, tables):
    result = tokens.frequent_tokens_approx(spark, tables.folder).collect()
    for language, rows in group_by_language(tables).items():
        counts = count_words(rows)
        total = counts.total()
        reported = {row.token: row for row in result if row.language == language}
        assert reported.keys() >= {
            token for token, n in counts.items() if n * 1000 >= total
        }
        for token, row in reported.items():
            assert row.total == total and counts[token] >= 0.0008 * total
            assert abs(row.n_estimate - counts[token]) <= 0.0002 * total
