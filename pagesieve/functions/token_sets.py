"""Token sets represented as sorted hashes, and the Jaccard distance between them.

Tokenisation matches :func:`pagesieve.functions.text.tokens` exactly, but tokens are hashed in place
in an Arrow batch without allocating a string for each. This is about three times as fast as the
built-in functions, in the step that dominates deduplication runtime.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pagesieve.functions import ragged
from pagesieve.functions.hashing import group_hash, splitmix64
from pagesieve.functions.text import WHITESPACE, lower_batch

# The row index is packed into the high bits of each hash to form the sort key for a block.
_ROW_BITS = 8
_HASH_BITS = 64 - _ROW_BITS
_BLOCK_BYTES = 1 << 19
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_TO_SPACES = bytes.maketrans(WHITESPACE.encode(), b" " * len(WHITESPACE))


class TokenSets(NamedTuple):
    """A block of token sets: a flat array of hashes, sorted within each set, and the set sizes."""

    hashes: np.ndarray
    sizes: np.ndarray


class Summary(NamedTuple):
    """An Arrow result type and a function that computes one value per token set in a block."""

    type: pa.DataType
    compute: Callable[[TokenSets], pa.Array]


def _set_ids(sets: TokenSets) -> pa.Array:
    hash_pairs = splitmix64(np.column_stack([sets.hashes, ~sets.hashes]))
    sums = np.add.reduceat(hash_pairs, ragged.row_offsets(sets.sizes))
    return pa.Array.from_buffers(
        pa.binary(16), len(sums), [None, pa.py_buffer(sums.tobytes())]
    )


TOKENS = Summary(
    pa.list_(pa.int64()),
    lambda s: ragged.to_list_array(s.hashes.view(np.int64), s.sizes),
)
SIZE = Summary(pa.int64(), lambda sets: pa.array(sets.sizes))
SET_ID = Summary(pa.binary(), _set_ids)
"""A 128-bit token set fingerprint; 64 bits would collide across billions of documents."""


def summarise_token_sets(
    text: Column | str, within: Sequence[str] = (), **summaries: Summary
) -> Column:
    """Return a struct column with the named ``summaries`` of each text's token set.

    Token hashes are seeded with the ``within`` columns. Sets from different groups are therefore
    disjoint, so downstream steps do not need the grouping key to separate them.
    """
    result_type = pa.struct({name: summary.type for name, summary in summaries.items()})

    @F.arrow_udf(from_arrow_type(result_type))
    def summarise_tokens(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        weights = np.maximum(ragged.byte_sizes(texts), _BLOCK_BYTES >> _ROW_BITS)
        results = []
        for block in ragged.blocks(weights, _BLOCK_BYTES):
            sets = hash_texts(texts[block], seeds[block].to_numpy().view(np.uint64))
            fields = [
                summary.compute(sets).cast(summary.type)
                for summary in summaries.values()
            ]
            results.append(pa.StructArray.from_arrays(fields, list(summaries)))
        return pa.concat_arrays(results)

    return summarise_tokens(F.make_valid_utf8(text), group_hash(within))


def summarise_stored_sets(tokens: Column | str, summary: Summary) -> Column:
    """Compute a summary of token sets stored in the :data:`TOKENS` format."""

    @F.arrow_udf(from_arrow_type(summary.type))
    def summarise_sets(sets: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        return summary.compute(
            TokenSets(sets.flatten().to_numpy().view(np.uint64), sizes)
        )

    return summarise_sets(tokens)


def token_set(text: Column | str, within: Sequence[str] = ()) -> Column:
    """Return the sorted, distinct hashes of a text's tokens."""
    return summarise_token_sets(text, within, tokens=TOKENS)["tokens"]


def jaccard_distance(left: str, right: str) -> Column:
    """Return ``1 - |intersection| / |union|`` as a double for two columns of non-empty sets."""
    distance_lambda = f"shared -> 1D - shared / (size({left}) + size({right}) - shared)"
    return F.expr(
        f"transform(array(size(array_intersect({left}, {right}))), {distance_lambda})[0]"
    )


def hash_texts(texts: pa.Array, seeds: np.ndarray) -> TokenSets:
    """Build token sets for at most ``2 ** _ROW_BITS`` texts, hashing each with its own seed."""
    stripped = pc.ascii_rtrim(lower_batch(texts), WHITESPACE)
    data = (
        b" ".join(stripped.cast(pa.binary()).to_pylist()).translate(_TO_SPACES) + b" "
    )
    token_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    text_ends = np.cumsum(ragged.byte_sizes(stripped) + 1)
    row_ids = ragged.row_indices(
        np.diff(np.searchsorted(token_ends, text_ends), prepend=0)
    )

    hashes = splitmix64(
        _hash_slices(data, np.append(0, token_ends[:-1] + 1), token_ends)
        + seeds[row_ids]
    )
    sort_keys = np.sort(row_ids.view(np.uint64) << _HASH_BITS | hashes >> _ROW_BITS)
    sort_keys = sort_keys[np.append(True, sort_keys[1:] != sort_keys[:-1])]
    sizes = np.bincount((sort_keys >> _HASH_BITS).view(np.int64))
    return TokenSets(sort_keys & ((1 << _HASH_BITS) - 1), sizes)


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``: its length and tail bytes, then its full 8-byte words."""
    word_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    sizes = ends - starts
    tail_sizes = sizes & 7
    hashes = splitmix64(
        word_view[ends - tail_sizes] & _BYTE_MASKS[tail_sizes]
        | sizes.view(np.uint64) << 56
    )

    long_slice_ids = np.flatnonzero(sizes >= 8)
    n_words = sizes[long_slice_ids] >> 3
    slice_ids = np.repeat(long_slice_ids, n_words)
    word_indices = ragged.concat_ranges(0, n_words)
    words = word_view[starts[slice_ids] + 8 * word_indices] ^ splitmix64(
        word_indices.view(np.uint64)
    )
    np.add.at(hashes, slice_ids, splitmix64(words))
    return hashes
