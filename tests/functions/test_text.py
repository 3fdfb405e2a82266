"""Check that Spark expressions and Arrow helpers produce the same tokens and trigrams."""

import sys
import unicodedata
from collections import Counter
from datetime import date

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagesieve.functions import text, token_sets, trigrams
from pagesieve.functions.dates import utc_date
from pagesieve.functions.paths import chunk_name, crawl_name
from tests import brute_force
from tests.helpers import at, to_multiset, frame, make_word_sequence

texts = st.none() | st.text(
    "aAbßΣςİé😀\x00\x1c\u00a0\u3000 \t\n\x0b\x0c\r", max_size=40
)


def evaluate_column(spark, values, column, data_type="string"):
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(column).toArrow().column(0).to_pylist()


def test_tokens_split_on_each_whitespace_character(spark):
    expected = {
        "A b  c": ["a", "b", "", "c"],
        "  lead": ["", "", "lead"],
        "x\vy \r\n": ["x", "y"],
        "no\u00a0break": ["no\u00a0break"],
        " \t": [""],
        "": [""],
        None: [""],
    }
    assert evaluate_column(spark, expected, text.tokens("value")) == list(
        expected.values()
    )
    assert evaluate_column(spark, expected, text.token_count("value")) == [
        4,
        3,
        2,
        1,
        1,
        1,
        1,
    ]


def test_arrow_lowercasing_matches_spark_for_all_characters(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = "".join(
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    )
    samples = [assigned[start : start + 50] for start in range(0, len(assigned), 50)]
    samples += ["ΟΔΟΣ", "ΟΔΟΣ. Σ ΣΑ", "İSTANBUL"]
    lowered = text.lower_batch(pa.array(samples)).to_pylist()
    assert (
        lowered
        == evaluate_column(spark, samples, F.lower("value"))
        == [s.lower() for s in samples]
    )


@given(st.lists(texts, min_size=1, max_size=8))
def test_hashing_preserves_token_set_intersection_sizes(batch):
    hashes, sizes = token_sets.hash_texts(
        pa.array(batch, pa.string()), np.zeros(len(batch), "u8")
    )
    hashed_sets = [
        set(row_hashes) for row_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    reference_sets = [set(brute_force.tokens(value)) for value in batch]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_token_set_includes_last_token_of_long_text(spark):
    long_text = make_word_sequence(0, 150_000)
    sizes = evaluate_column(
        spark,
        ["a", long_text, f"{long_text} end", "b"],
        F.size(token_sets.token_set("value")),
    )
    assert sizes == [1, 150_000, 150_001, 1]


def test_decoded_trigram_counts_match_brute_force(spark):
    rows = [
        (1, "\ufeffab\x00\x00"),
        (1, "AAAA"),
        (2, "😀\U0010ffff\ufffe😀x"),
        (2, None),
        (3, "ab"),
    ]
    counts = trigrams.partial_counts(
        frame(spark, rows, "key int, text string"), "text", ["key"]
    )
    actual = counts.groupBy("key", trigrams.trigram_text("code")).sum("n")
    expected = Counter(
        (key, t) for key, value in rows for t in brute_force.trigrams(value)
    )
    assert to_multiset(actual) == to_multiset(
        (*pair, n) for pair, n in expected.items()
    )


def test_extracts_chunk_and_crawl_names_from_paths(spark):
    paths = [
        "crawls/c1/wet/a.gz",
        "x/crawls/c2/b.gz//",
        "c.gz ",
        "wet/crawls",
        "//",
        "",
    ]
    names = ["a.gz", "b.gz", "c.gz ", "crawls", None, None]
    assert evaluate_column(spark, paths, chunk_name("value")) == names
    assert evaluate_column(spark, paths, crawl_name("value")) == [
        "c1",
        "c2",
        None,
        None,
        None,
        None,
    ]


def test_utc_date_rolls_over_at_midnight_utc(spark):
    dates = evaluate_column(spark, [at(23.99), at(24)], utc_date("value"), "timestamp")
    assert dates == [date(2025, 3, 3), date(2025, 3, 4)]
