"""Token set signatures and sketches for finding candidate pairs in similarity joins.

They are computed with :func:`pagesieve.functions.token_sets.summarise_token_sets`, because Spark's
array functions would need one pass over a set per signature.

A signature consists of a ``bucket`` id and a ``spare`` count. Among a set's signatures with the
same count, any similar set that must be found through them shares more than ``spare``. Up to
``spare`` of them can therefore be pruned from the candidate search.
"""

import numpy as np
import pyarrow as pa

from pagesieve.functions import ragged
from pagesieve.functions.hashing import splitmix64
from pagesieve.functions.token_sets import Summary, TokenSets

SKETCH_WORDS = 4

# Relax each bound slightly so floating-point error cannot drop pairs right at the threshold.
TOLERANCE = 1e-9

_SIGNATURES = pa.list_(pa.struct({"bucket": pa.int64(), "spare": pa.int32()}))
_LONGS = pa.list_(pa.int64())

# Allowed numbers of parts per set. Sets of similar size get the same part count.
_PART_COUNTS = np.unique(np.ceil(1.5 ** np.arange(53)).astype(np.int64))
# Use 25% more parts than required so each set's most frequent parts can be pruned.
_PART_COUNT_FACTOR = 1.25


def part_signatures(threshold: float) -> Summary:
    """Build signatures guaranteed to overlap for sets with Jaccard distance below ``threshold``.

    Such a pair differs in at most ``k`` tokens. When both sets are hash-partitioned into more than
    ``k`` parts, at most ``k`` of the parts differ (Arasu, Ganti and Kaushik, VLDB 2006).
    Each part contains several tokens, so unrelated sets rarely collide, even in a huge corpus.
    """

    def get_max_differences(sizes: np.ndarray) -> np.ndarray:
        return (sizes * (threshold / (1 - threshold) + TOLERANCE)).astype(np.int64)

    def get_level(sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            _PART_COUNTS, (get_max_differences(sizes) + 1) * _PART_COUNT_FACTOR
        )

    def compute_signatures(sets: TokenSets) -> pa.Array:
        # A pair is matched at the level (index into _PART_COUNTS) of its smaller set, so split each
        # set at every level from its smallest possible match to its own: usually one, sometimes two.
        min_levels = get_level(_min_overlap(sets.sizes, threshold))
        n_levels = get_level(sets.sizes) - min_levels + 1
        row_ids = ragged.row_indices(n_levels)
        n_parts = _PART_COUNTS[ragged.concat_ranges(min_levels, n_levels)]
        sizes = sets.sizes[row_ids]

        hashes = splitmix64(sets.hashes)[
            ragged.concat_ranges(ragged.row_offsets(sets.sizes)[row_ids], sizes)
        ]
        part_ids = ((hashes >> 32).view(np.int64) * np.repeat(n_parts, sizes)) >> 32
        buckets = splitmix64(
            ragged.concat_ranges(n_parts << 32, n_parts).view(np.uint64)
        )
        np.add.at(
            buckets, np.repeat(ragged.row_offsets(n_parts), sizes) + part_ids, hashes
        )

        spare = np.maximum(n_parts - get_max_differences(sizes) - 1, 0)
        signatures_per_set = np.add.reduceat(n_parts, ragged.row_offsets(n_levels))
        return _signature_lists(buckets, np.repeat(spare, n_parts), signatures_per_set)

    return Summary(_SIGNATURES, compute_signatures)


def token_signatures(threshold: float) -> Summary:
    """Build one signature per token, for thresholds so high that most parts would be empty."""

    def compute_signatures(sets: TokenSets) -> pa.Array:
        spare = _min_overlap(sets.sizes, threshold) - 1
        return _signature_lists(sets.hashes, np.repeat(spare, sets.sizes), sets.sizes)

    return Summary(_SIGNATURES, compute_signatures)


def band_signatures(n_bands: int, band_size: int, n_features: int) -> Summary:
    """Build one signature per LSH band of ``band_size`` MinHash values over hashed features."""

    def compute_signatures(sets: TokenSets) -> pa.Array:
        # The feature space is small enough for 32-bit hashes, which benefit from SIMD.
        feature_hashes = splitmix64(sets.hashes % np.uint64(n_features)).astype(
            np.uint32
        )
        min_values = _min_hashes(feature_hashes, sets.sizes, n_bands * band_size)
        salted_hashes = splitmix64(
            min_values | np.arange(n_bands * band_size, dtype=np.uint64)[:, None] << 32
        )
        buckets = salted_hashes.reshape(n_bands, band_size, -1).sum(axis=1).T.ravel()
        return _signature_lists(
            buckets, np.zeros(len(buckets)), np.full(len(sets.sizes), n_bands)
        )

    return Summary(_SIGNATURES, compute_signatures)


def min_hashes(n_hashes: int) -> Summary:
    """Build a MinHash signature from ``n_hashes`` fixed, independent hash functions."""

    def compute_signatures(sets: TokenSets) -> pa.Array:
        min_values = _min_hashes(
            splitmix64(sets.hashes).view(np.int64), sets.sizes, n_hashes
        )
        return ragged.to_list_array(
            min_values.T.ravel(), np.full(len(sets.sizes), n_hashes)
        )

    return Summary(_LONGS, compute_signatures)


def parity_sketch() -> Summary:
    """Build a bitmap of ``SKETCH_WORDS`` longs in which each token flips one bit.

    The Hamming distance between two sketches is a lower bound on the number of differing tokens,
    which prunes most candidate pairs without fetching tokens (Sandes, Teodoro and Melo, 2020).
    """
    n_bits = 64 * SKETCH_WORDS

    def compute_sketches(sets: TokenSets) -> pa.Array:
        bit_indices = ragged.row_indices(sets.sizes) * n_bits + (
            sets.hashes % n_bits
        ).view(np.int64)
        flip_counts = np.bincount(
            bit_indices, minlength=len(sets.sizes) * n_bits
        ).astype(np.uint8)
        words = np.packbits(flip_counts & 1).view(np.int64)
        return ragged.to_list_array(words, np.full(len(sets.sizes), SKETCH_WORDS))

    return Summary(_LONGS, compute_sketches)


def _min_overlap(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Return the minimum number of shared tokens required for a match, for each set size."""
    return np.maximum(np.ceil(sizes * (1 - threshold - TOLERANCE)), 1)


def _min_hashes(hashes: np.ndarray, sizes: np.ndarray, n_hashes: int) -> np.ndarray:
    """Return an ``(n_hashes, n_sets)`` MinHash matrix, using odd multipliers with wraparound."""
    multipliers = (
        splitmix64(np.arange(n_hashes, dtype=np.uint64)).astype(hashes.dtype) | 1
    )
    starts = ragged.row_offsets(sizes)
    return np.stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )


def _signature_lists(
    buckets: np.ndarray, spare: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    fields = [buckets.view(np.int64), spare.astype(np.int32)]
    return ragged.to_list_array(
        pa.StructArray.from_arrays(fields, ["bucket", "spare"]), sizes
    )
