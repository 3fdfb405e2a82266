from itertools import accumulate, product

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from pagesieve.llm import pretokens

PATTERNS = [pretokens.SPLIT_PATTERN, r"\p{N}{1,3}|\P{N}+"]
FRAGMENTS = [
    "'",
    "'s",
    "t",
    "re",
    "v",
    "e",
    "m",
    "l",
    "d",
    "S",
    " ",
    "\n",
    "　",
    "7",
    "?",
    "😀",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


def assert_split_matches_regex(texts, pattern=pretokens.SPLIT_PATTERN):
    batch = pa.array(["not part of the slice", *texts], pa.string())[1:]
    expected = list(map(regex.compile(pattern).findall, texts))
    assert pretokens.make_splitter(pattern)(batch).to_pylist() == expected


@pytest.mark.parametrize("pattern", PATTERNS)
@given(texts=st.lists(TEXTS))
def test_batched_texts_are_split_independently(pattern, texts):
    assert_split_matches_regex(texts, pattern)


@pytest.mark.parametrize("length", range(7))
def test_split_matches_regex_on_all_short_texts(length):
    assert_split_matches_regex(list(map("".join, product("'sl \n٣!", repeat=length))))


def test_unicode_character_classes_match_regex():
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_split_matches_regex(["".join(characters), "!".join(characters)])


@given(st.lists(TEXTS))
def test_boundary_offsets_round_trip(texts):
    batch = pa.array(texts, pa.string())
    pieces = pretokens.make_splitter(pretokens.SPLIT_PATTERN)(batch)
    offsets = pretokens.boundary_offsets(pieces)
    assert offsets.to_pylist() == [
        [0, *accumulate(map(len, text_pieces))] for text_pieces in pieces.to_pylist()
    ]
    assert pretokens.split_at_offsets(batch, offsets) == pieces
