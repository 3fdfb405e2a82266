"""Byte-level BPE vocabulary with vectorised encoding and decoding over Arrow arrays."""

import base64
import heapq
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pagesieve.functions import ragged
from pagesieve.llm import buffers

_NO_TOKEN = np.iinfo(np.int32).max
# Vectorised merging is quadratic in pre-token length, so longer pre-tokens use a heap.
_SHORT_PIECE_BYTES = 64


class Vocabulary:
    """BPE tokens ordered by rank. A token's rank is also its id."""

    def __init__(self, tokens: Sequence[bytes]):
        ids = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        merges = {
            ids[token[:split_index]] * len(tokens) + ids[token[split_index:]]: rank
            for token, rank in ids.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ids and token[split_index:] in ids
        }
        self._ids = ids
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_TOKEN], np.int32)

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Ranks must be contiguous from 0."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens[rank] for rank in range(len(tokens))])

    def encode(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token, encoding duplicates only once.

        A pre-token found in the vocabulary maps directly to its id. Others are split into bytes,
        then the lowest-ranked adjacent pair is merged, leftmost first, until no merges remain.
        """
        dictionary_encoded = pc.dictionary_encode(pretokens.cast(pa.binary()))
        distinct = dictionary_encoded.dictionary
        exact_ids = pc.index_in(distinct, self._tokens).fill_null(-1).to_numpy()
        is_long = ragged.byte_sizes(distinct) > _SHORT_PIECE_BYTES
        group_masks = (
            exact_ids >= 0,
            (exact_ids < 0) & ~is_long,
            (exact_ids < 0) & is_long,
        )
        exact_indices, short_indices, long_indices = map(np.flatnonzero, group_masks)
        long_ids = map(self._merge_by_heap, distinct.take(long_indices).to_pylist())
        results = [
            ragged.to_list_array(
                exact_ids[exact_indices], np.ones(len(exact_indices), np.int64)
            ),
            self._merge_in_step(distinct.take(short_indices)),
            pa.array(long_ids, pa.list_(pa.int32())),
        ]
        result_indices = np.argsort(
            np.concatenate([exact_indices, short_indices, long_indices])
        )
        return pa.concat_arrays(results).take(
            result_indices[dictionary_encoded.indices.to_numpy()]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it is null or contains a null."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = pc.binary_join(
            ragged.to_list_array(self._tokens.take(ids.flatten()), sizes), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _token_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * len(self._tokens) + right
        return self._merged[self._pairs.get_indexer(pair_keys)]

    def _merge_in_step(self, pretokens: pa.Array) -> pa.ListArray:
        """Run vectorised BPE, applying one merge to every unfinished pre-token per iteration."""
        data, sizes = buffers.flatten(pretokens)
        pretoken_offsets = ragged.row_offsets(sizes)
        # Each final token id is stored at the offset of the token's first byte.
        result = np.full(len(data), -1, np.int32)
        ids = self._byte_ids[data]
        byte_offsets = np.arange(len(data), dtype=np.int32)
        ranks = self._token_of(ids, np.roll(ids, -1))
        while len(ids):
            starts = ragged.row_offsets(sizes)
            ranks[starts + sizes - 1] = _NO_TOKEN
            best_merges = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ids)), starts
            )
            has_merge = best_merges >> 32 != _NO_TOKEN
            is_active = np.repeat(has_merge, sizes)
            finished_indices = np.flatnonzero(~is_active)
            result[byte_offsets[finished_indices]] = ids[finished_indices]

            merge_indices = best_merges[has_merge] & 0xFFFFFFFF
            ids[merge_indices], is_active[merge_indices + 1] = (
                ranks[merge_indices],
                False,
            )
            active_indices = np.flatnonzero(is_active)
            sizes = sizes[has_merge] - 1
            ids = ids[active_indices]
            byte_offsets = byte_offsets[active_indices]
            ranks = ranks[active_indices]
            merge_indices += ragged.row_offsets(sizes) - starts[has_merge]
            stale_indices = np.append(merge_indices - 1, merge_indices)
            ranks[stale_indices] = self._token_of(
                ids[stale_indices], ids.take(stale_indices + 1, mode="clip")
            )
        token_offsets = np.flatnonzero(result >= 0)
        n_tokens = np.diff(
            token_offsets.searchsorted(pretoken_offsets), append=len(token_offsets)
        )
        return ragged.to_list_array(result[token_offsets], n_tokens)

    def _merge_by_heap(self, pretoken: bytes) -> list[int]:
        """Run BPE on a pre-token of any length, using a heap and a linked list of token offsets."""
        size, ids = len(pretoken), self._ids
        next_start = array("i", range(1, size + 2))
        prev_start = array("i", range(-1, size))
        # Rank of merging each token with the next. Heap entries with a different rank are stale.
        ranks, heap = array("i", [_NO_TOKEN]) * size, []

        def push_candidate(start: int) -> None:
            end = next_start[next_start[start]]
            ranks[start] = rank = (
                ids.get(pretoken[start:end], _NO_TOKEN) if end <= size else _NO_TOKEN
            )
            if rank != _NO_TOKEN:
                heapq.heappush(heap, rank * size + start)

        for start in range(size):
            push_candidate(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if ranks[start] == rank:
                right = next_start[start]
                next_start[start], prev_start[next_start[right]], ranks[right] = (
                    next_start[right],
                    start,
                    _NO_TOKEN,
                )
                push_candidate(start)
                if start:
                    push_candidate(prev_start[start])
        token_ids, start = [], 0
        while start < size:
            token_ids.append(ids[pretoken[start : next_start[start]]])
            start = next_start[start]
        return token_ids
