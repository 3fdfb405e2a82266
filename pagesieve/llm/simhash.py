"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

When split into blocks, fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks.
Each distinct fingerprint is bucketed by every combination of blocks that could match. A self-join
on the bucket key produces candidate pairs, which are then filtered by Hamming distance. Oversized
buckets are split the same way on the bits that still vary within them, which bounds the number of
comparisons per fingerprint without missing any pairs.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.llm.rows import (
    utf8_bytes,
    limit_arrow_batch_bytes,
    row_key,
    resample_documents,
)
from pagesieve.operators.components import connected_components, with_component
from pagesieve.operators.skew import lookup_join

MAX_BUCKET = 128
# Three matching blocks give 38-bit keys at distance 2, which stay sparse even for 10^11 documents.
_MATCHING_BLOCKS = 3
_BLOCK_BYTES = 1 << 18
_SPACE = re.compile(rb"\s|\Z")


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash parameters: words per shingle, maximum Hamming distance and XXH64 seed."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 7:
            raise ValueError(
                "shingles need a word, and the distance must be from 0 to 7"
            )


def cluster_near_duplicates(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Null, empty and blank texts have fingerprint 0 and are clustered like any other text. The
    minimum ignores null ids, so ``component_id`` is null only if every id in the cluster is null.
    Duplicate rows each get the same result, and other columns are ignored.
    """
    members = _members(documents, row_key(id_column, text_column), text_column, config)
    return members.withColumn("row", F.expr("explode(sequence(1, rows))")).select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("first.key.id").alias("component_id"),
    )


def drop_near_copies(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`cluster_near_duplicates` cluster."""
    key = row_key(id_column, text_column)
    members = _members(documents, key, text_column, config)
    return resample_documents(
        documents, key, members.withColumn("copies", F.expr("int(key = first.key)"))
    )


def fingerprint(data: Column, config: SimHashConfig) -> Column:
    """Compute the SimHash of UTF-8 text: the bits set in more than half of its word shingle hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Every occurrence of a
    shingle counts. A text shorter than the shingle size is treated as a single shingle.
    """
    shingle_words = config.shingle_words
    seed = config.seed

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _bitwise_majority(_shingle_hashes(text.as_py(), shingle_words, seed))
            for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(data)


def find_similar_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(src, dst)`` edges for all fingerprint pairs within ``max_distance`` bits.

    The ``fingerprint`` values must be distinct and cheap to recompute. The result may contain
    duplicate edges.
    """
    bucket_keys = ["mask", "bits"]
    is_similar = F.expr(f"src < dst AND bit_count(src ^ dst) <= {max_distance}")
    # Any bucket above this size has enough varying bits to assign at least one to each sub-block.
    max_bucket_size = max(MAX_BUCKET, 1 << max_distance)
    initial_masks = F.lit(_block_masks(max_distance))
    masked_df = fingerprints.select(
        "fingerprint", F.explode(initial_masks).alias("mask")
    )
    edges = []
    while True:
        bucketed_df = masked_df.withColumn("bits", F.expr("fingerprint & mask"))
        bucket_stats = bucketed_df.groupBy(*bucket_keys).agg(
            F.expr("count(*) AS size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS free"),
        )
        oversized = scratch.checkpoint_with_metrics(
            bucket_stats.filter(F.col("size") > max_bucket_size).select(
                *bucket_keys, _sub_block_masks(max_distance)
            )
        )
        small_bucket_rows = (
            bucketed_df.join(oversized.lookup, bucket_keys, "anti")
            if oversized.rows
            else bucketed_df
        )
        left, right = (
            small_bucket_rows.withColumnRenamed("fingerprint", name)
            for name in ("src", "dst")
        )
        edges.append(
            left.join(right.hint("merge"), bucket_keys)
            .filter(is_similar)
            .select("src", "dst")
        )
        if not oversized.rows:
            return reduce(DataFrame.union, edges)
        oversized_bucket_rows = bucketed_df.join(oversized.lookup, bucket_keys)
        refined_df = oversized_bucket_rows.selectExpr(
            "fingerprint", "explode(masks) AS mask"
        )
        masked_df = scratch.save(refined_df.distinct(), "crowds")


def _members(
    documents: DataFrame, key: Column, text_column: str, config: SimHashConfig
) -> DataFrame:
    """Return each key's ``rows`` count, ``fingerprint`` and cluster representative (``first``)."""
    fingerprint_expr = fingerprint(utf8_bytes(text_column), config)
    hashed_df = limit_arrow_batch_bytes(documents).select(
        key.alias("key"), fingerprint_expr.alias("fingerprint")
    )
    members = scratch.save(
        hashed_df.groupBy("key", "fingerprint").agg(F.count("*").alias("rows")),
        "fingerprints",
    )
    sort_key = F.struct(F.col("key.id").isNull().alias("nameless"), "key")
    aggregates = F.min(sort_key).alias("first"), F.count("*").alias("n")
    distinct_fingerprints = scratch.save(
        members.groupBy("fingerprint").agg(*aggregates), "values"
    )
    labels = connected_components(
        find_similar_pairs(distinct_fingerprints, config.max_distance)
    )
    # Most documents are singletons, which represent themselves and need no lookup entry.
    duplicate_clusters = (
        with_component(distinct_fingerprints, "fingerprint", labels, "component")
        .groupBy("component")
        .agg(F.min("first").alias("first"), F.sum("n").alias("n"))
        .filter("n > 1")
    )
    members = with_component(members, "fingerprint", labels, "component")
    members = lookup_join(
        members,
        scratch.checkpoint_with_metrics(duplicate_clusters),
        "component",
        "left",
    )
    return members.withColumn("first", F.coalesce("first", sort_key))


def _block_masks(max_distance: int) -> np.ndarray:
    """Build one bitmask per combination of blocks on which similar fingerprints may match."""
    n_blocks = max_distance + _MATCHING_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, _MATCHING_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64)


def _sub_block_masks(max_distance: int) -> Column:
    """Split a bucket's ``free`` bits round-robin into ``max_distance + 1`` sub-block masks."""
    free_bits_sql = "filter(sequence(0, 63), bit -> getbit(free, bit) = 1)"
    block_sql = (
        f"filter({free_bits_sql}, (bit, place) -> place % {max_distance + 1} = number)"
    )
    mask_sql = (
        f"aggregate({block_sql}, ~free, (so_far, bit) -> so_far | shiftleft(1L, bit))"
    )
    return F.expr(
        f"transform(sequence(0, {max_distance}), number -> {mask_sql}) AS masks"
    )


def _shingle_hashes(text: bytes, shingle_words: int, seed: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, one block of text at a time."""
    words: list[bytes] = []
    start = n_words = 0
    while start < len(text):
        end = _SPACE.search(text, start + _BLOCK_BYTES).start()
        block_words = text[start:end].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + block_words
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        yield np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64
        )
        start, n_words = end, n_words + len(block_words)
    if 0 < n_words < shingle_words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), seed)], np.uint64)


def _bitwise_majority(hash_blocks: Iterator[np.ndarray]) -> int:
    bit_votes = np.zeros(64, np.int64)
    for hashes in hash_blocks:
        set_bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        bit_votes += 2 * set_bit_counts - len(hashes)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])
