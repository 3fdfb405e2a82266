import random

import pytest

from pagesieve.llm import chunking
from pagesieve.llm.chunking import ChunkingConfig, remove_repeated_chunks
from tests.helpers import to_multiset
from tests.llm import brute_force, corpus


@pytest.mark.parametrize("capacity", [3, chunking.REMEMBERED_DIGESTS])
def test_chunk_removal_matches_brute_force_on_edge_cases(
    spark, tiny_batches, monkeypatch, capacity
):
    monkeypatch.setattr(chunking, "REMEMBERED_DIGESTS", capacity)
    rng = random.Random(5)
    passage = corpus.generate_prose(rng, 90)
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        "a" * 3000,
        "€" * 999,
        "😀x" * 300,
        corpus.generate_prose(rng, 25_000),
    ]
    texts += [
        f"{corpus.generate_prose(rng, n)} {passage} {corpus.generate_prose(rng, 9)}"
        for n in range(40)
    ]
    rows = [
        *enumerate(texts),
        (90, duplicate_text := corpus.generate_prose(rng, 50)),
        (90, duplicate_text),
        (None, passage),
    ]
    df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    result = remove_repeated_chunks(df).collect()
    corpus.assert_conflicting_columns_preserved(result)
    actual = (
        (row.doc_id, list(map(tuple, row.removed)), row.kept_bytes) for row in result
    )
    assert to_multiset(actual) == to_multiset(brute_force.deduplicate_chunks(rows))
    assert all(row.kept_bytes.decode() is not None for row in result)


def test_detects_shifted_passages_and_keeps_first_occurrence(spark, no_broadcast):
    rng = random.Random(6)
    passages = [corpus.generate_prose(rng, 51) for _ in range(500)]
    texts = [
        f"{corpus.generate_prose(rng, rng.randint(1, 80))} {passage} {corpus.generate_prose(rng, 30)}"
        for passage in passages * 2
    ]
    result_df = remove_repeated_chunks(corpus.documents(spark, list(enumerate(texts))))
    assert {row.doc_id for row in result_df.collect() if row.removed} == set(
        range(500, 1000)
    )


def test_frequent_chunks_are_deduplicated_within_each_partition(spark, tiny_batches):
    text = corpus.generate_prose(random.Random(7), 200)
    rows = [(n, text) for n in range(300)] + [(7, text)] * 300
    texts_df = corpus.documents(spark, rows).selectExpr(
        "doc_id AS key", "binary(text) AS data"
    )
    chunks = chunking.chunk_texts(texts_df, ChunkingConfig()).collect()
    digest_counts = to_multiset((row.high, row.low) for row in chunks if not row.seen)
    assert set(digest_counts.values()) == {texts_df.rdd.getNumPartitions()}
    seen_spans = [(row.start, row.end) for row in chunks if row.seen]
    assert set(seen_spans) == {(0, len(text.encode()))} and len(seen_spans) < 300


def test_null_and_empty_texts_return_empty_bytes(spark):
    result_df = remove_repeated_chunks(corpus.documents(spark, [(1, None), (2, "")]))
    assert to_multiset(result_df.select("doc_id", "kept_bytes")) == to_multiset(
        [(1, b""), (2, b"")]
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert remove_repeated_chunks(corpus.documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        ChunkingConfig(radius=300)
