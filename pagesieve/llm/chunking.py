"""Substring deduplication using content-defined chunking.

Each text is split at the local minima (Bjørner, Blass and Gurevich, 2010) of a rolling gear hash
(Xia et al., 2014). A chunk boundary depends only on the surrounding bytes, so an insertion affects
only nearby boundaries, and duplicate passages produce the same chunks at any offset. Chunks are
deduplicated by 128-bit digest, keeping the first occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesieve.functions import ragged
from pagesieve.functions.hashing import splitmix64
from pagesieve.llm import buffers
from pagesieve.llm.rows import (
    utf8_bytes,
    keyed_schema,
    limit_arrow_batch_bytes,
    row_key,
)
from pagesieve.llm.spans import remove_spans, merge

# With one shift per byte, a 16-bit gear hash depends only on the last 16 bytes.
_GEAR_BITS = 16
_GEAR = splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)
_HASH_BLOCK_BYTES = 1 << 17
_BLOCK_BYTES = 8 << 20
# Maximum number of digests cached per task, at 16 bytes each.
REMEMBERED_DIGESTS = 1 << 20


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunk size and the minimum duplicate span to remove.

    A boundary has the lowest hash within ``radius`` bytes, so chunks average twice that size. Texts
    with no local minimum, such as runs of one letter, are split every ``max_bytes``. Duplicate
    chunks are removed only if they form a contiguous span of at least ``min_span_bytes``, which
    preserves common phrases. The defaults detect a repeated passage of fifty words.
    """

    radius: int = 20
    max_bytes: int = 256
    min_span_bytes: int = 64

    def __post_init__(self) -> None:
        if not 4 <= self.radius < self.max_bytes:
            raise ValueError("the radius must be at least 4 and below max_bytes")


def remove_repeated_chunks(
    documents: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove chunks that already occur earlier in the same text or in a text with a smaller id.

    Adds ``removed`` (the removed UTF-8 byte ranges) and ``kept_bytes`` (the remainder). Boundaries
    fall between words where possible and never split a character. Null text is treated as empty,
    and null ids sort first. Duplicate rows count as one document and all get the same result.
    """
    key = row_key(id_column, text_column)
    texts = documents.select(key.alias("key"), utf8_bytes(text_column).alias("data"))
    chunks = chunk_texts(texts, config)
    # Chunks already seen by their task are known duplicates, so salt them to avoid skew.
    # Even for a hot digest, only about one row per task reaches the unsalted window partition.
    salt = F.when(F.col("seen"), F.hash("key"))
    digest_window = Window.partitionBy("high", "low", salt).orderBy("key", "start")
    dupes = chunks.withColumn("rank", F.rank().over(digest_window)).where(
        "seen OR rank > 1"
    )
    spans = merge(dupes, ["key"]).where(
        F.col("end") - F.col("start") >= config.min_span_bytes
    )
    return remove_spans(documents, key, text_column, spans)


def chunk_texts(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Split ``(key, data)`` rows into ``[start, end)`` chunks with digests in ``high`` and ``low``.

    Adjacent chunks that the task has already seen are merged into one row with ``seen`` set.
    Each key is chunked only once per task.
    """
    radius = config.radius
    max_bytes = config.max_bytes
    capacity = REMEMBERED_DIGESTS

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _DigestCache(capacity)
        for batch in _deduplicate_sorted_batches(batches):
            for block in ragged.blocks(ragged.byte_sizes(batch["data"]), _BLOCK_BYTES):
                yield _chunk_block(batch[block], radius, max_bytes, cache)

    fields = "start int, end int, high long, low long, seen boolean"
    # Sort for determinism: a retried task must form the same blocks and flag the same chunks.
    ordered = texts.withColumn("key_hash", F.xxhash64("key")).sortWithinPartitions(
        "key"
    )
    return limit_arrow_batch_bytes(ordered).mapInArrow(
        chunk_partition, keyed_schema(texts, fields)
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` after each byte, using a doubling prefix scan."""
    hashes, covered = _GEAR.take(data), 1
    while covered < _GEAR_BITS:
        hashes[covered:] += hashes[:-covered] << covered
        covered *= 2
    return hashes


class _DigestCache:
    """A fixed-size digest cache. Duplicates missed due to eviction are caught after the shuffle."""

    def __init__(self, capacity: int):
        self._table = np.zeros((capacity, 2), np.int64)

    def meet(self, digests: np.ndarray) -> np.ndarray:
        """Cache the digests and return a mask of those already cached or repeated in this call."""
        slots = digests[:, 0] % len(self._table)
        seen = (self._table[slots] == digests).all(axis=1)
        seen |= pd.DataFrame(digests).duplicated().to_numpy()
        self._table[slots] = digests
        # Write duplicates last so that rare digests do not evict them.
        self._table[slots[seen]] = digests[seen]
        return seen


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first row for each key. The batches must be sorted by key."""
    prev_hash = None
    for batch in filter(len, batches):
        hashes = batch["key_hash"].to_numpy()
        is_new = np.append(hashes[0] != prev_hash, hashes[1:] != hashes[:-1])
        prev_hash = hashes[-1]
        if is_new.any():
            yield batch.filter(is_new)


def _chunk_block(
    batch: pa.RecordBatch, radius: int, max_bytes: int, cache: _DigestCache
) -> pa.RecordBatch:
    # Pad between texts so that cut points do not depend on adjacent texts in the batch.
    padding = b"\x80" * (radius + _GEAR_BITS)
    joined = padding.join([b"", *batch["data"].to_pylist(), b""])
    data = np.frombuffer(joined, np.uint8)
    sizes = ragged.byte_sizes(batch["data"])
    offsets = ragged.row_offsets(sizes + len(padding)) + len(padding)

    cuts = np.sort(
        np.concatenate([_find_cut_points(data, radius), offsets, offsets + sizes])
    )
    cuts = _split_long_chunks(data, cuts, max_bytes)
    rows = np.searchsorted(offsets, cuts[:-1], "right") - 1
    is_valid = (cuts[:-1] < cuts[1:]) & (cuts[1:] <= (offsets + sizes)[rows])
    rows = rows[is_valid]
    starts = cuts[:-1][is_valid]
    ends = cuts[1:][is_valid]

    chunks = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, chunks)), np.int64
    ).reshape(-1, 2)
    seen = cache.meet(digests)
    is_span_start = ~(seen & np.roll(seen, 1) & (starts == np.roll(ends, 1)))
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    columns = {
        "key": batch["key"].take(rows),
        "start": (starts - offsets[rows]).astype(np.int32),
        "end": (ends - offsets[rows]).astype(np.int32),
        "high": digests[is_span_start, 0],
        "low": digests[is_span_start, 1],
        "seen": seen[is_span_start],
    }
    return pa.record_batch(columns)


def _find_cut_points(data: np.ndarray, radius: int) -> np.ndarray:
    """Return the positions whose cost is a strict local minimum within ``radius`` bytes.

    The cost is the gear hash, with a penalty for splitting a word and a larger one for a character.
    """
    cuts, margin = [], radius + _GEAR_BITS
    for offset in range(0, len(data) - 2 * margin + 1, _HASH_BLOCK_BYTES):
        block = data[offset : offset + _HASH_BLOCK_BYTES + margin + radius]
        in_word = block[_GEAR_BITS - 1 : -1] > ord(" ")
        costs = (
            gear_hashes(block)[_GEAR_BITS - 1 : -1]
            | in_word.astype(np.uint32) << _GEAR_BITS
        )
        costs[block[_GEAR_BITS:] >> 6 == 0b10] = np.iinfo(np.uint32).max
        window_min = buffers.sliding_minimum(costs, radius)
        neighbour_min = np.minimum(window_min[: -radius - 1], window_min[radius + 1 :])
        cuts.append(
            offset + margin + np.flatnonzero(costs[radius:-radius] < neighbour_min)
        )
    return np.concatenate(cuts)


def _split_long_chunks(
    data: np.ndarray, cuts: np.ndarray, max_bytes: int
) -> np.ndarray:
    """Split oversized chunks every ``max_bytes``, moving new cuts back to a character boundary."""
    n_splits = np.maximum(np.diff(cuts) - 1, 0) // max_bytes
    forced_cuts = np.repeat(cuts[:-1], n_splits) + max_bytes * ragged.concat_ranges(
        1, n_splits
    )
    for _ in range(3):
        forced_cuts -= data[forced_cuts] >> 6 == 0b10
    return np.sort(np.append(cuts, forced_cuts))
