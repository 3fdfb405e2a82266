import random
from itertools import combinations

import pytest

from pagesieve.llm import simhash
from tests.helpers import to_multiset, frame
from tests.llm import brute_force, corpus


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "Ä b c",
        "ä B c",
        "a\x0bb\x0cc d e",
    ]
    for _ in range(4):
        words = corpus.generate_prose(rng, 500).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    edge_cases = [
        (70, corpus.generate_prose(rng, 50_000)),
        (71, "x y z"),
        (71, "x y z"),
        (71, "p q r"),
    ]
    return [*enumerate(texts), *edge_cases, (None, "x y z"), (None, "without any id")]


def test_clusters_match_brute_force(spark, rows):
    reference = brute_force.cluster_by_simhash(rows)
    assert len({row[3] for row in reference}) < len({row[2] for row in reference})
    clusters_df = simhash.cluster_near_duplicates(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    )
    assert to_multiset(clusters_df) == to_multiset(
        (doc_id, *fields) for doc_id, _, *fields in reference
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark, rows, no_broadcast):
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    deduplicated = simhash.drop_near_copies(docs_df)
    assert deduplicated.columns == docs_df.columns
    corpus.assert_conflicting_columns_preserved(deduplicated := deduplicated.collect())
    reference = brute_force.cluster_by_simhash(rows)
    expected = {
        (doc_id, text)
        for doc_id, text, _, min_doc_id in reference
        if doc_id == min_doc_id
    }
    assert to_multiset((row.doc_id, row.text) for row in deduplicated) == to_multiset(
        expected
    )


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_finds_all_pairs_in_oversized_buckets(spark, monkeypatch, max_distance):
    monkeypatch.setattr(simhash, "MAX_BUCKET", 16)
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [0, 63, *rng.sample(range(1, 63), 16)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
        for _ in range(900)
    )
    fingerprints = sorted(
        {brute_force.to_signed_int64(base_fingerprint ^ mask) for mask in flip_masks}
    )
    fingerprints_df = frame(
        spark, [[fingerprint] for fingerprint in fingerprints], "fingerprint long"
    )
    pairs = combinations(fingerprints, 2)
    expected = {
        pair for pair in pairs if brute_force.hamming_distance(*pair) <= max_distance
    }
    assert (
        set(to_multiset(simhash.find_similar_pairs(fingerprints_df, max_distance)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.cluster_near_duplicates(corpus.documents(spark, [])).count() == 0
