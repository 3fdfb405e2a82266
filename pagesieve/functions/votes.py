"""Score texts against a small lookup table that maps features, such as trigrams, to languages.

On Arrow batches this is a map-only operation. Built-ins would require exploding to one row per
feature occurrence, aggregating and joining back to the texts. This step dominates ingest runtime.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pagesieve.functions import ragged

_BLOCK_BYTES = 1 << 16
_CELL_BITS = 17
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class VoteTable:
    """Lookup table built from (integer feature, language index) pairs.

    Features that map to the same languages share a language bitmask (a *ballot*). There are few
    distinct masks, so scoring counts a text's masks first, then expands them to per-language votes.
    """

    def __init__(self, features: np.ndarray, languages: np.ndarray, n_languages: int):
        unique_features, slots = np.unique(features, return_inverse=True)
        # Append a sentinel slot with no languages so mask id 0 is always the empty mask.
        self._features = np.append(unique_features, np.iinfo(np.int64).max)
        language_masks = np.zeros(
            (len(self._features), (n_languages + 7) // 8), np.uint8
        )
        np.bitwise_or.at(
            language_masks, (slots, languages // 8), np.uint8(128 >> languages % 8)
        )
        unique_masks, self._ballot_of_slot = np.unique(
            language_masks, axis=0, return_inverse=True
        )
        self._votes = np.unpackbits(unique_masks, axis=1, count=n_languages)

        # Index feature slots by hash; buckets with collisions are marked -1.
        buckets = _hash_to_slots(unique_features)
        self._slot_of_cell = np.zeros(1 << _CELL_BITS, np.int32)
        self._slot_of_cell[buckets] = np.where(
            np.bincount(buckets)[buckets] > 1, -1, range(len(buckets))
        )

    def blocks(self, texts: pa.Array) -> Iterator[slice]:
        """Split a batch into slices whose texts and mask counts fit in the CPU cache."""
        return ragged.blocks(ragged.byte_sizes(texts) + len(self._votes), _BLOCK_BYTES)

    def count(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return an ``(n_rows, n_languages)`` matrix of matching feature counts."""
        slots = self._slot_of_cell.take(_hash_to_slots(features)).astype(np.intp)
        collisions = np.flatnonzero(slots < 0)
        slots[collisions] = np.searchsorted(self._features, features[collisions])
        mask_ids = self._ballot_of_slot.take(slots)
        mask_ids *= self._features.take(slots) == features
        return ragged.histograms(mask_ids, sizes, len(self._votes)) @ self._votes


def _hash_to_slots(features: np.ndarray) -> np.ndarray:
    buckets = features.view(np.uint64) * _GOLDEN_RATIO
    buckets >>= 64 - _CELL_BITS
    return buckets.view(np.int64)
