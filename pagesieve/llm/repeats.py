"""Exact substring deduplication using sharded suffix arrays.

A *window* is a byte string of the minimum match length. Equal windows are adjacent in a suffix
array, so they only need to be routed to the same shard:

1. A window's *anchor* is its minimizer, the smallest hash of its k-grams (Schleimer, Wilkerson and
   Aiken, 2003). Equal windows have equal anchors, and runs of windows share one, so there are far
   fewer anchors than bytes. Windows whose anchor occurs once cannot be duplicates and are pruned.
2. All windows with the same anchor go to a shard keyed by one of the anchor's locations. Adjacent
   anchors select the same location, so a duplicated passage is shuffled as one contiguous range.
3. Each shard builds its suffix array and emits the windows that equal an adjacent entry.

Hot anchors are salted across several shards. Each of those shards forwards its distinct windows to
another pass with longer anchors, until the anchors cover whole windows. This keeps shards small
without missing duplicates. Hashes are used only for routing; matches are confirmed on the bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions import ragged
from pagesieve.llm import buffers
from pagesieve.llm.induced_sorting import permuted_lcp_array, suffix_array
from pagesieve.llm.rows import (
    utf8_bytes,
    keyed_schema,
    limit_arrow_batch_bytes,
    row_key,
    task_count,
)
from pagesieve.llm.spans import remove_spans, merge
from pagesieve.operators.skew import skewed_join

# Maximum bytes one anchor may send to a shard, and the size of a block whose anchors share a shard.
ANCHOR_LOAD_BYTES = 128 << 10
_PLACE_BYTES = 4 << 10
# Small shards are combined into one suffix array, up to about this size.
_ARRAY_BYTES = 1 << 20
_HASH_BLOCK_BYTES = 1 << 15
_PASSAGE_KEY = ["key", "origin"]


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Adds ``removed``, the maximal removed ranges of the UTF-8 text, and ``kept_bytes``, the
    remainder, which may be split mid-character. All occurrences are removed, including the first.
    They may overlap or be in the same document, but never span two. Null texts and texts shorter
    than ``min_bytes`` are unaffected. Duplicate rows count as repeats. Ids may be null.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    key = row_key(id_column, text_column)
    passages = limit_arrow_batch_bytes(documents).select(
        key.alias("key"),
        F.lit(0).alias("origin"),
        utf8_bytes(text_column).alias("data"),
    )
    repeated_spans = []
    for iteration in count():
        anchor_bytes = max(min_bytes - (3 * min_bytes // 4 >> 4 * iteration), 8)
        anchor_runs = scratch.save(
            _find_anchor_runs(passages, min_bytes, anchor_bytes, iteration), "anchors"
        )
        shards = _extract_route_bytes(
            passages, _route_to_shards(anchor_runs, min_bytes, iteration), min_bytes
        )
        ranges = scratch.save(_find_repeated_ranges(shards, min_bytes), "repeats")
        repeated_spans.append(
            ranges.filter("data IS NULL").select("key", "start", "end")
        )
        passages = ranges.filter("data IS NOT NULL").selectExpr(
            "key", "start AS origin", "data"
        )
        if passages.isEmpty():
            break
    return remove_spans(
        documents,
        key,
        text_column,
        merge(reduce(DataFrame.union, repeated_spans), ["key"]),
    )


def _find_anchor_runs(
    passages: DataFrame, window: int, anchor_bytes: int, seed: int
) -> DataFrame:
    """Split each passage's window offsets into ``[start, end)`` runs that share an ``anchor``."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_cap_duplicate_rows, batches):
            data, sizes = buffers.flatten(batch["data"])
            if len(data) < window:
                continue
            run_starts, anchors = _find_anchor_changes(data, window, anchor_bytes, seed)
            offsets = ragged.row_offsets(sizes)
            limits = offsets + np.maximum(sizes - window + 1, 0)
            bounds = np.sort(np.concatenate([run_starts, offsets, limits]))
            rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
            is_valid = (bounds[:-1] < bounds[1:]) & (bounds[1:] <= limits[rows])
            rows, starts, ends = (
                rows[is_valid],
                bounds[:-1][is_valid],
                bounds[1:][is_valid],
            )
            columns = {
                **{name: batch[name].take(rows) for name in _PASSAGE_KEY},
                "start": pa.array(starts - offsets[rows], pa.int32()),
                "end": pa.array(ends - offsets[rows], pa.int32()),
                "anchor": anchors[
                    np.searchsorted(run_starts, starts, "right") - 1
                ].view(np.int64),
                "periodic": _may_have_duplicate_windows(data, starts, ends, window),
            }
            yield pa.record_batch(columns)

    fields = "origin int, start int, end int, anchor long, periodic boolean"
    return passages.mapInArrow(find_runs, keyed_schema(passages, fields))


def _route_to_shards(anchor_runs: DataFrame, window: int, seed: int) -> DataFrame:
    """Return each passage's ``routes``: its candidate window ranges and their target shards."""
    location_hash = F.xxhash64(
        F.lit(seed), *_PASSAGE_KEY, F.expr(f"start DIV {_PLACE_BYTES}")
    )
    # Round up the load and the salt count so all anchors of a frequent passage are salted alike.
    load_bytes = F.sum(
        F.greatest(F.col("end") - F.col("start"), F.lit(window)) + window
    )
    min_shards = F.ceil(load_bytes / max(ANCHOR_LOAD_BYTES, 16 * window))
    n_salts = F.pow(F.lit(2), F.ceil(F.log2(min_shards))).cast("long")
    candidates = (
        anchor_runs.groupBy("anchor")
        .agg(
            F.min(location_hash).alias("home"),
            n_salts.alias("parts"),
            F.expr("count(*) > 1 OR any(periodic) AS suspect"),
        )
        .filter("suspect")
        .drop("suspect")
    )
    # The number of candidates grows with corpus size, so always use a shuffle join.
    routed = skewed_join(
        anchor_runs, scratch.save(candidates, "suspects"), "anchor"
    ).withColumns(
        {
            "shard": F.xxhash64("home", F.pmod(location_hash, "parts")),
            "partial": F.col("parts") > 1,
        }
    )
    routes = F.collect_list(F.struct("start", "end", "shard", "partial")).alias(
        "routes"
    )
    return (
        merge(routed, _PASSAGE_KEY, "shard", "partial")
        .groupBy(*_PASSAGE_KEY)
        .agg(routes)
    )


def _extract_route_bytes(
    passages: DataFrame, routes: DataFrame, window: int
) -> DataFrame:
    """Extract the bytes of each route, with their document offset as ``origin``."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_cap_duplicate_rows, batches):
            data, sizes = buffers.flatten(batch["data"])
            rows = batch["routes"].value_parent_indices().to_numpy()
            start, end, shard, partial = batch["routes"].flatten().flatten()
            starts = start.to_numpy()
            ends = end.to_numpy()
            offsets = ragged.row_offsets(sizes)[rows]
            columns = {
                "key": batch["key"].take(rows),
                "origin": batch["origin"].to_numpy()[rows] + starts,
                "shard": shard,
                "partial": partial,
                "data": buffers.extract_slices(
                    data, offsets + starts, offsets + ends + window - 1
                ),
            }
            yield pa.record_batch(columns)

    schema = keyed_schema(
        passages, "origin int, shard long, partial boolean, data binary"
    )
    return passages.join(routes.hint("shuffle_hash"), _PASSAGE_KEY).mapInArrow(
        extract_segments, schema
    )


def _find_repeated_ranges(shards: DataFrame, window: int) -> DataFrame:
    """Return document byte ranges: repeats (null ``data``) and next-pass input (with ``data``)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batch in _rebatch_by_shard(batches):
            yield from _search_shards(shard_batch, window)

    sorted_shards = shards.repartition(
        task_count(shards), "shard"
    ).sortWithinPartitions("shard")
    return sorted_shards.mapInArrow(
        search, keyed_schema(shards, "start int, end int, data binary")
    )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by shard into batches of whole shards, one batch per suffix array."""
    pending = []
    for batch in batches:
        batch = _cap_duplicate_rows(pa.concat_batches([*pending, batch]))
        shards = batch["shard"].to_numpy()
        offsets = np.flatnonzero(np.append(True, shards[1:] != shards[:-1]))
        sizes = np.add.reduceat(ragged.byte_sizes(batch["data"]), offsets)
        *complete_blocks, last_block = ragged.blocks(sizes, _ARRAY_BYTES)
        yield from (
            batch[offsets[block.start] : offsets[block.stop]]
            for block in complete_blocks
        )
        pending = [batch[offsets[last_block.start] :]]
    yield from pending


def _cap_duplicate_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two copies of a row. Salting cannot spread them, and two prove a repeat."""
    fields = [*batch["key"].flatten(), batch["origin"]]
    codes = np.stack(
        [pc.dictionary_encode(field, "encode").indices for field in fields]
    )
    order = np.lexsort(codes)
    excess_rows = order[2:][(codes[:, order[2:]] == codes[:, order[:-2]]).all(axis=0)]
    return (
        batch.take(np.delete(np.arange(len(batch)), excess_rows))
        if len(excess_rows)
        else batch
    )


def _search_shards(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    data, sizes = buffers.flatten(batch["data"])
    # Sentinel 1 terminates each segment and 0 the whole text, so no window matches across segments.
    text = np.pad(np.insert(data.astype(np.int16) + 2, np.cumsum(sizes), 1), (0, 1))
    suffixes = suffix_array(text)
    equals_previous = permuted_lcp_array(text, suffixes) >= window
    is_repeated = equals_previous.copy()
    is_repeated[suffixes[:-1][equals_previous[suffixes[1:]]]] = True

    offsets = ragged.row_offsets(sizes + 1)
    run_lengths = np.column_stack(
        [sizes - window + 1, np.full(len(sizes), window)]
    ).ravel()

    def build_ranges(
        flags: np.ndarray, row_mask: np.ndarray, with_data: bool
    ) -> pa.RecordBatch:
        is_window = np.repeat(
            np.column_stack([row_mask, np.zeros_like(row_mask)]), run_lengths
        )
        starts, ends = buffers.find_true_runs(flags[:-1] & is_window)
        ends = ends + window - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = batch["origin"].to_numpy()[rows] - offsets[rows]
        if with_data:
            content = buffers.extract_slices(data, starts - rows, ends - rows)
        else:
            content = pa.nulls(len(rows), pa.binary())
        bounds = [pa.array(bound + shift, pa.int32()) for bound in (starts, ends)]
        names = ["key", "start", "end", "data"]
        return pa.record_batch([batch["key"].take(rows), *bounds, content], names)

    yield build_ranges(is_repeated, np.ones(len(sizes), bool), with_data=False)
    yield build_ranges(
        ~equals_previous,
        batch["partial"].to_numpy(zero_copy_only=False),
        with_data=True,
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows that share an anchor."""
    run_starts, anchors = [], []
    for offset in range(0, len(data) - window + 1, _HASH_BLOCK_BYTES):
        block = data[offset : offset + _HASH_BLOCK_BYTES + window - 1]
        hashes = _rolling_hashes(block, anchor_bytes, seed)
        min_hashes = buffers.sliding_minimum(hashes, window - anchor_bytes + 1)
        local_starts = np.flatnonzero(
            np.append(True, min_hashes[1:] != min_hashes[:-1])
        )
        run_starts.append(offset + local_starts)
        anchors.append(min_hashes[local_starts])
    return np.concatenate(run_starts), np.concatenate(anchors)


def _rolling_hashes(data: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes by combining the hashes of shorter substrings."""
    hashes = buffers.sliding_uint64(data)[:-7] + np.uint64(seed)
    hashed_bytes = 8
    while True:
        mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
        if hashed_bytes == size:
            return mixed
        mixed ^= mixed >> 29
        step = min(hashed_bytes, size - hashed_bytes)
        hashes = mixed[:-step] + hashes[step:]
        hashed_bytes = hashed_bytes + step


def _may_have_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int
) -> np.ndarray:
    """Flag runs that may contain equal windows, which makes even a unique anchor a candidate.

    All windows in a short run overlap in a common substring. If two windows are equal, that
    substring occurs again at a higher offset in the later window.
    """
    text = data.tobytes()
    bounds = zip((ends - 1).tolist(), (starts + window).tolist())
    match_offsets = [
        text.find(text[start:end], start + 1, start + window) for start, end in bounds
    ]
    return np.array(match_offsets) >= 0
