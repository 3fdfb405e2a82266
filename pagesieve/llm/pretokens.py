"""Split texts into pre-tokens, the units within which byte-level BPE merges are applied."""

from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from pagesieve.functions import ragged
from pagesieve.llm import buffers

# Pre-tokens of common byte-level vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Components of SPLIT_PATTERN: contraction suffixes and character classes.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}
_N_CODE_POINTS = 0x110000


def make_splitter(pattern: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that maps each non-null text to its list of ``pattern`` matches.

    ``SPLIT_PATTERN`` uses a vectorized fast path that avoids creating an object per pre-token. Any
    other pattern falls back to the regex engine. The input array must not contain nulls.
    """
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_char_class, _build_char_class_table())
    return partial(_split_by_regex, regex.compile(pattern))


def boundary_offsets(pretokens: pa.ListArray) -> pa.ListArray:
    """Return each text's boundaries as character offsets: 0, then the end of every pre-token."""
    offsets = (
        np.cumsum(np.append(0, pc.utf8_length(row.values)), dtype=np.int32)
        for row in pretokens
    )
    return pa.array(offsets, pa.list_(pa.int32()))


def split_at_offsets(texts: pa.Array, offsets: pa.ListArray) -> pa.ListArray:
    """Return the substrings between character offsets. Each text needs at least one offset."""
    pretokens = []
    for text, char_offsets in zip(texts, offsets):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        byte_offsets = np.flatnonzero(np.append(_is_char_start(data), True))[
            char_offsets.values.to_numpy()
        ]
        pretokens.append(
            buffers.to_binary(
                data[byte_offsets[0] : byte_offsets[-1]], np.diff(byte_offsets)
            )
        )
    values = pa.chunked_array(pretokens, pa.binary()).combine_chunks().view(pa.string())
    return ragged.to_list_array(values, np.fromiter(map(len, pretokens), np.int64))


def _split_by_regex(pattern: regex.Pattern, texts: pa.Array) -> pa.ListArray:
    return pa.array(map(pattern.findall, texts.to_pylist()), pa.list_(pa.string()))


def _split_by_char_class(class_table: np.ndarray, texts: pa.Array) -> pa.ListArray:
    data, sizes = buffers.flatten(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.append(0, np.cumsum(pc.utf8_length(texts)))] = True

    is_start = _is_char_start(data)
    is_start[is_start.copy()] = _is_pretoken_start(
        code_points, class_table.take(code_points), is_text_start
    )
    starts = np.flatnonzero(is_start)
    pretokens = buffers.to_binary(data, np.diff(starts, append=len(data))).view(
        pa.string()
    )
    return ragged.to_list_array(
        pretokens, np.diff(starts.searchsorted(np.cumsum(sizes)), prepend=0)
    )


def _is_pretoken_start(
    code_points: np.ndarray, char_classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts. ``is_text_start`` also marks the end of the batch."""
    is_space = char_classes == _SPACE
    is_start = is_text_start.copy()
    # A pre-token is a run of one character class with an optional leading space.
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split before the last character of a whitespace run, unless the run ends the text.
    is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
    # A leading apostrophe followed by a contraction suffix forms a pre-token of its own.
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[:-1]


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data >> 6 != 0b10


@cache
def _build_char_class_table() -> np.ndarray:
    characters = "".join(map(chr, range(_N_CODE_POINTS)))
    class_table = np.full(_N_CODE_POINTS, _SIGN, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for run in regex.finditer(pattern, characters):
            class_table[run.start() : run.end()] = char_class
    return class_table
