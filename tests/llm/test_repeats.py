import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagesieve.llm import repeats
from pagesieve.llm.induced_sorting import permuted_lcp_array, suffix_array
from tests.helpers import to_multiset
from tests.llm import brute_force, corpus


def removals_to_multiset(rows) -> Counter:
    return to_multiset(
        (row.doc_id, list(map(tuple, row.removed)), row.kept_bytes) for row in rows
    )


@given(st.lists(st.integers(1, 4), max_size=400), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_brute_force(symbols, repeat_count):
    text = bytes(symbols * repeat_count + [0])
    order = sorted(range(len(text)), key=lambda offset: text[offset:])
    array = np.frombuffer(text, np.uint8).astype(np.int16)
    suffixes = suffix_array(array)
    assert suffixes.tolist() == order
    lcp_lengths = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])
    ]
    assert permuted_lcp_array(array, suffixes)[order].tolist() == [0, *lcp_lengths]


def test_suffix_array_is_sorted_for_large_text():
    text = (
        corpus.generate_prose(random.Random(0), 1500) + "a" * 500
    ).encode() * 2 + b"\0"
    order = suffix_array(np.frombuffer(text, np.uint8).astype(np.int16)).tolist()
    assert all(text[a:] < text[b:] for a, b in zip(order, order[1:])) and len(
        order
    ) == len(text)


def test_removals_match_brute_force_on_edge_cases(spark):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh", k=200))
    random_prose = lambda: corpus.generate_prose(rng, 80)
    texts = [
        None,
        "",
        "short",
        passage,
        f"<{passage}>",
        f"({passage[:199]})",
        passage[:120],
        passage[120:],
        "a" * 200,
        "b" * 201,
        "é" * 40_000,
        random_prose() + "xyz" * 68 + random_prose(),
        f"{(repeated := random_prose())}|{repeated}",
        corpus.generate_prose(rng, 15_000) + passage + random_prose(),
    ]
    rows = [
        *enumerate(texts),
        (20, duplicate_text := random_prose()),
        (20, duplicate_text),
        (20, random_prose()),
    ]
    rows += [(None, random_prose() + passage), *[(None, random_prose())] * 700]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    result = repeats.remove_repeated_substrings(docs_df).collect()
    corpus.assert_conflicting_columns_preserved(result)
    assert removals_to_multiset(result) == to_multiset(
        brute_force.remove_repeated_spans(rows, 200)
    )


@pytest.mark.parametrize("window", [12, 60])
def test_finds_all_repeats_with_skewed_anchors(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "ANCHOR_LOAD_BYTES", 30 * window)
    monkeypatch.setattr(repeats, "_ARRAY_BYTES", 1)
    rng = random.Random(window)
    common_substring = "".join(rng.choices("cdefgh", k=window - 9))

    def make_padding() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 14)))

    rows = [
        (n, make_padding() + common_substring * (1 + (n % 3 == 0)) + make_padding())
        for n in range(300)
    ]
    result = repeats.remove_repeated_substrings(
        corpus.documents(spark, rows), window
    ).collect()
    assert removals_to_multiset(result) == to_multiset(
        brute_force.remove_repeated_spans(rows, window)
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeated_substrings(corpus.documents(spark, [])).count() == 0
