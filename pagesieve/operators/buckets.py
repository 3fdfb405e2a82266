"""Assign token sets to buckets for near-duplicate candidate generation.

A *posting* assigns one set to one bucket. Matching sets always share at least one bucket, and these
functions prune as many postings as possible while preserving that guarantee.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.signatures import SKETCH_WORDS, TOLERANCE
from pagesieve.operators.skew import sample_frequent_keys

# Buckets with more sets than this are *hot* and are never self-joined directly.
MAX_BUCKET_SETS = 512

SKETCH_COLUMNS = [f"sketch{word}" for word in range(SKETCH_WORDS)]

POSTING_COLUMNS = ["set_id", "side", "size", "slack", *SKETCH_COLUMNS]
"""Set attributes stored in each posting. Two postings in a bucket form a candidate pair only if
their ``side`` values differ and the sum of their ``slack`` values is non-negative."""


def max_difference_ratio(threshold: float) -> float:
    """Return the maximum symmetric difference of matching sets, relative to their summed sizes."""
    return threshold / (2 - threshold) + TOLERANCE


def select_rarest_buckets(signatures: DataFrame) -> DataFrame:
    """Return each set's candidate ``buckets`` and the estimated size of the largest (``fullest``).

    Given ``signatures(set_id, side, bucket, spare)``, drop buckets that contain only one side, then
    drop each set's ``spare`` most frequent buckets. All sets use the same ordering, so a matching
    pair still shares a bucket (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006). Most
    sets are left with no buckets.

    Sets are keyed using :func:`with_set_key`. Signatures in frequent buckets are counted without
    being shuffled by bucket; the rest are shuffled once for counting.
    """
    signatures = with_set_key(signatures).select("bucket", "set_key", "side", "spare")
    frequent_buckets = sample_frequent_keys(signatures, "bucket")
    rare_signatures = (
        signatures.join(frequent_buckets.lookup, "bucket", "anti")
        if frequent_buckets.rows
        else signatures
    )
    shared_signatures = rare_signatures.withColumn(
        "load", _estimate_bucket_size("OVER (PARTITION BY bucket)")
    ).filter("load > 0")
    if frequent_buckets.rows:
        bucket_sizes = (
            signatures.join(frequent_buckets.lookup, "bucket", "semi")
            .groupBy("bucket")
            .agg(_estimate_bucket_size())
        )
        bucket_sizes = scratch.checkpoint_with_metrics(bucket_sizes.filter("load > 0"))
        shared_signatures = shared_signatures.unionByName(
            signatures.join(bucket_sizes.lookup, "bucket")
        )
    return (
        shared_signatures.select("set_key", "spare", "load", "bucket")
        .repartition("set_key")
        .groupBy("set_key", "spare")
        .agg(F.expr("sort_array(collect_set(struct(load, bucket))) AS ranked"))
        .filter("size(ranked) > spare")
        .selectExpr(
            "set_key",
            "slice(ranked.bucket, 1, size(ranked) - spare) AS buckets",
            "element_at(ranked, -1 - spare).load AS fullest",
        )
    )


def with_set_key(sets: DataFrame) -> DataFrame:
    """Add ``set_key``, a 64-bit hash of ``set_id``. Sets with colliding keys share buckets."""
    return sets.withColumn("set_key", F.xxhash64("set_id"))


def signature_postings(sets: DataFrame) -> DataFrame:
    """Explode ``sets(set_id, side, size, sketch, buckets)`` into one posting per set and bucket."""
    return _postings(sets, slack="0D")


def token_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Build postings that re-bucket each set by its rarest tokens.

    Pages generated from the same template create hot signature buckets. Their rarest tokens come
    from page-specific content, which separates them. This requires shuffling tokens, so it is only
    used for hot buckets.

    A pair is found through its rarest shared token, so it differs in all rarer tokens (Xiao, Wang,
    Lin and Yu, WWW 2008). ``slack`` is a set's allowed difference minus its number of rarer tokens.
    """
    suffix_length_sql = (
        f"int(greatest(ceil(size(tokens) * {1 - threshold - TOLERANCE}D), 1) - 1)"
    )
    tokens = sets.selectExpr(
        "set_id", "side", "tokens", f"{suffix_length_sql} AS spare"
    )
    rarest_buckets = select_rarest_buckets(
        tokens.withColumn("bucket", F.explode("tokens"))
    )
    rarer_token_count_sql = (
        f"size(tokens) - {suffix_length_sql} - size(buckets) + place"
    )
    return _postings(
        with_set_key(sets.drop("buckets")).join(rarest_buckets, "set_key"),
        slack=f"{max_difference_ratio(threshold)}D * size(tokens) - ({rarer_token_count_sql})",
    )


def split_hot_buckets(postings: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split postings into those in sparse buckets and those in hot buckets (None if none remain).

    Hot-bucket postings are dropped if their slack is too low to pair with any other in the bucket.
    """
    hot_buckets = scratch.checkpoint_with_metrics(
        postings.groupBy("bucket")
        .agg(F.count("*").alias("n_sets"), F.max("slack").alias("most_slack"))
        .filter(F.col("n_sets") > MAX_BUCKET_SETS),
        promising=F.count_if(F.col("most_slack") >= 0),
    )
    if not hot_buckets.rows:
        return postings, None
    sparse_postings = postings.join(hot_buckets.lookup, "bucket", "anti")
    if not hot_buckets.metrics["promising"]:
        return sparse_postings, None
    hot_postings = postings.join(hot_buckets.lookup, "bucket").filter(
        "slack + most_slack >= 0"
    )
    return sparse_postings, hot_postings.select("bucket", *POSTING_COLUMNS)


def _estimate_bucket_size(over_clause: str = "") -> Column:
    """Estimate the number of distinct sets in a bucket, or return 0 if it has no candidate pair."""
    # Exact duplicates must not make a bucket look hot. Hash each set to one bit of a 64-bit bitmap
    # and fall back to the row count only when the bitmap is nearly saturated.
    bit_count_sql = f"bit_count(bit_or(shiftleft(1L, int(set_key & 63))) {over_clause})"
    has_pairs_sql = " AND ".join(
        f"min({key}) {over_clause} != max({key}) {over_clause}"
        for key in ("side", "set_key")
    )
    return F.expr(
        f"if({has_pairs_sql}, if({bit_count_sql} < 56, {bit_count_sql}, count(*) {over_clause}), 0)"
    ).alias("load")


def _postings(sets: DataFrame, slack: str) -> DataFrame:
    return sets.select(
        "*", F.posexplode("buckets").alias("place", "bucket")
    ).selectExpr(
        "bucket",
        "set_id",
        "side",
        "size",
        f"{slack} AS slack",
        *(f"sketch[{word}] AS {name}" for word, name in enumerate(SKETCH_COLUMNS)),
    )
