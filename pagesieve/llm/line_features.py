"""Per-line features for the quality model. No feature depends on a language's vocabulary."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pagesieve.functions import ragged
from pagesieve.functions.hashing import splitmix64
from pagesieve.llm import buffers

_BYTE_CLASSES = (
    _SIGN,
    _SPACE,
    _LOWER,
    _UPPER,
    _DIGIT,
    _STOP,
    _PAUSE,
    _SHOUT,
    _BAR,
    _FOREIGN,
) = range(10)
_BYTES_BY_CLASS = {
    _SPACE: b" \t\n\x0b\x0c\r",
    _LOWER: b"abcdefghijklmnopqrstuvwxyz",
    _UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _STOP: b".?",
    _PAUSE: b",;:'\"()-",
    _SHOUT: b"!",
    _BAR: b"|",
    _FOREIGN: bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTES_BY_CLASS.items()
            if byte in members
        ),
        _SIGN,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3
_BLOCK_BYTES = 1 << 19
# Per-line overhead: a line's features use as much memory as processing this many input bytes.
_LINE_COST_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

N_FEATURES = len(_BYTE_CLASSES) + 11


class Lines(NamedTuple):
    """A batch of lines: bytes including newlines, sizes excluding them, and line count per text."""

    data: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray


def split_lines(texts: pa.Array) -> Lines:
    """Split UTF-8 texts on line feeds. An empty text produces one empty line."""
    data, text_sizes = buffers.flatten(texts)
    data = np.insert(data, np.cumsum(text_sizes), ord("\n"))
    line_ends = np.flatnonzero(data == ord("\n"))
    line_counts = np.diff(line_ends.searchsorted(np.cumsum(text_sizes + 1)), prepend=0)
    return Lines(data, np.diff(line_ends, prepend=-1) - 1, line_counts)


def extract_features(lines: Lines) -> Iterator[np.ndarray]:
    """Yield one feature row per line, in blocks because a text may have millions of lines."""
    start = 0
    for block in ragged.blocks(lines.sizes + _LINE_COST_BYTES, _BLOCK_BYTES):
        sizes = lines.sizes[block]
        end = start + sizes.sum() + len(sizes)
        yield _features(lines.data[start:end], sizes)
        start = end


def _features(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    line_ends = np.cumsum(sizes + 1) - 1
    starts, ends = buffers.find_true_runs(byte_classes != _SPACE)
    n_words = np.diff(starts.searchsorted(line_ends), prepend=0)
    line_indices = ragged.row_indices(n_words)
    word_lengths = ends - starts
    word_hashes = _word_hashes(data, starts, ends)
    prev_hashes = np.where(
        np.diff(line_indices, prepend=-1) == 0, np.roll(word_hashes, 1), 0
    )

    def word_fraction(matching_line_indices: np.ndarray) -> np.ndarray:
        return np.bincount(matching_line_indices, minlength=len(sizes)) / (n_words + 1)

    features = [
        ragged.histograms(byte_classes, sizes + 1, len(_BYTE_CLASSES))
        / (sizes + 1)[:, None],
        np.log1p(sizes),
        np.log1p(
            np.bincount(line_indices, word_lengths, len(sizes)) / np.maximum(n_words, 1)
        ),
        byte_classes[line_ends - sizes] == _UPPER,
        byte_classes[line_ends - 1] == _STOP,
        word_fraction(line_indices[word_lengths <= _SHORT_WORD_BYTES]),
        word_fraction(line_indices[byte_classes[starts] == _UPPER]),
        word_fraction(line_indices[byte_classes[ends - 1] == _STOP]),
        word_fraction(line_indices[byte_classes[ends - 1] == _SIGN]),
        word_fraction(line_indices[word_hashes == prev_hashes]),
        word_fraction(_duplicate_hash_lines(line_indices, word_hashes)),
        word_fraction(
            _duplicate_hash_lines(line_indices, word_hashes + 3 * prev_hashes)
        ),
    ]
    return np.column_stack(features).astype(np.float32)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word using only its first and last eight bytes."""
    windows = buffers.sliding_uint64(data)
    n_bytes = np.minimum(ends - starts, 8)
    masks = _BYTE_MASKS[n_bytes]
    return splitmix64(
        splitmix64(windows[starts] & masks) + (windows[ends - n_bytes] & masks)
    )


def _duplicate_hash_lines(line_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the line index of each hash that duplicates an earlier hash in the same line."""
    sorted_keys = np.sort(line_indices << 32 | (hashes >> 32).view(np.int64))
    return sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32
