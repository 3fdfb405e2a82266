import random
from dataclasses import replace

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from pagesieve.llm import plans, tokenizer
from pagesieve.llm.vocabulary import Vocabulary
from tests.helpers import to_multiset, frame
from tests.llm import brute_force, corpus

FRAGMENTS = [
    "word",
    " the",
    "'ll",
    "'",
    "l",
    "s",
    " ",
    "  ",
    "\n",
    "\t ",
    "123",
    "!?",
    "é",
    "日本語",
    "😀",
    "\x1c",
    "\x85",
    " ",
    "\x00",
    "<|endoftext|>",
    "aaaa",
]


@pytest.fixture(scope="module")
def bpe():
    return plans.load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def published():
    return brute_force.build_tiktoken_encoder()


@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=8)), st.integers(1, 40))
def test_piece_encoding_matches_tiktoken(bpe, published, fragments, repeat_count):
    text = "".join(
        fragment * (repeat_count if index % 3 else 1)
        for index, fragment in enumerate(fragments)
    )
    pieces = pa.array(regex.findall(bpe.pattern, text), pa.string())
    token_ids = bpe.vocabulary.encode(pieces)
    assert token_ids.flatten().to_pylist() == published(text)
    assert bpe.vocabulary.decode(token_ids) == pieces.cast(pa.binary())


@pytest.mark.parametrize("letters", ["a", "\n", "ab", "etaoinsé"])
def test_encoding_large_piece_uses_bounded_memory(bpe, published, letters):
    pieces = pa.array([text := "".join(random.Random(3).choices(letters, k=20_001))])
    assert bpe.vocabulary.encode(pieces).to_pylist() == [published(text)]
    assert (
        corpus.measure_peak_memory(bpe.vocabulary.encode, pieces) < 100 * pieces.nbytes
    )


@pytest.mark.parametrize("sizes", [{}, {"chunk_chars": 61, "overlap_chars": 40}])
def test_chunked_encoding_matches_full_text_encoding(spark, bpe, published, sizes):
    rng = random.Random(7)
    texts = ["".join(rng.choices(FRAGMENTS, k=count)) for count in range(0, 300, 2)]
    texts += [
        None,
        "x" * 70_000 + " end",
        " " * 500 + "a",
        long_text := corpus.generate_prose(rng, 12_000),
    ]
    rows = [*enumerate(texts), (None, long_text), (None, long_text)]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    encoded_df = tokenizer.encode(docs_df, replace(bpe, **sizes))
    result = encoded_df.withColumn(
        "back", tokenizer.decode("token_ids", bpe.vocabulary)
    ).collect()
    corpus.assert_conflicting_columns_preserved(result)
    assert to_multiset(
        (row.doc_id, row.token_ids, row.back.decode()) for row in result
    ) == to_multiset(
        (doc_id, published(text or ""), text or "") for doc_id, text in rows
    )


def test_duplicate_long_texts_are_distributed_across_partitions(
    spark, bpe, published, no_broadcast, unmerged_tasks
):
    text = corpus.generate_prose(random.Random(9), 100)
    docs_df = corpus.documents(spark, [(n, text) for n in range(200)])
    docs_df = docs_df.selectExpr("*", "map(1, 2) AS extra", "0 AS extra")
    encoded_df = tokenizer.encode(
        docs_df, replace(bpe, chunk_chars=100, overlap_chars=50)
    )
    result = encoded_df.selectExpr(
        "token_ids", "spark_partition_id() AS task"
    ).collect()
    assert [row.token_ids for row in result] == [published(text)] * 200
    assert max(to_multiset([row.task] for row in result).values()) < 150


def test_chunk_merging_succeeds_for_prose_and_skips_unsplittable_text(
    spark, bpe, published
):
    rows = [(1, text := corpus.generate_prose(random.Random(8), 900)), (2, "x" * 900)]
    small_chunk_bpe = replace(bpe, chunk_chars=100, overlap_chars=50)
    merged_df = tokenizer._encode_in_chunks(
        frame(spark, rows, "key long, text string"), small_chunk_bpe
    )
    assert to_multiset(merged_df) == to_multiset([(1, published(text))])


def test_decoding_preserves_partial_characters_and_nulls(bpe, published):
    token_ids = pa.array([published("𐍈")[:1], None, []], pa.list_(pa.int32()))
    partial, *rest = bpe.vocabulary.decode(token_ids).to_pylist()
    assert (
        0 < len(partial) < 4
        and "𐍈".encode().startswith(partial)
        and rest == [None, b""]
    )


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark, bpe):
    assert tokenizer.encode(corpus.documents(spark, []), bpe).collect() == []
    with pytest.raises(ValueError):
        Vocabulary([b"a", b"b", b"ab"])
