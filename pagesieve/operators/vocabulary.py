"""Exact and approximate document length and token frequency statistics per language."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesieve.functions.text import token_count, tokens
from pagesieve.operators.skew import top_rows

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Theta sketches with 2^14 entries are exact up to that cardinality, with about 0.8% error above it.
_SKETCH_BITS = 14


def with_token_counts(documents: DataFrame) -> DataFrame:
    """Add each document's total (``token_count``) and distinct (``n_distinct``) token counts."""
    return documents.withColumn("_tokens", tokens("raw_text")).select(
        *documents.columns,
        F.size("_tokens").cast("long").alias("token_count"),
        F.size(F.array_distinct("_tokens")).cast("long").alias("n_distinct"),
    )


def explode_tokens(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a row per non-empty ``token`` occurrence, with ``language`` and ``extra_columns``."""
    token = F.explode(tokens("raw_text")).alias("token")
    return documents.select("language", *extra_columns, token).filter("token != ''")


def token_occurrences(documents: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each ``token`` per language."""
    return (
        explode_tokens(documents)
        .groupBy("language", "token")
        .agg(F.count("*").alias("n"))
    )


def frequencies(documents: DataFrame) -> DataFrame:
    """Return :func:`token_occurrences` counts plus each token's document frequency, ``n_docs``."""
    # Each row emits its distinct tokens followed by all its tokens, so a single pass with map-side
    # aggregation computes both counts without shuffling a document ID.
    return (
        documents.select("language", tokens("raw_text").alias("words"))
        .withColumn("different", F.array_distinct("words"))
        .selectExpr(
            "language",
            "size(different) AS n_different",
            "posexplode(concat(different, words)) AS (position, token)",
        )
        .filter("token != ''")
        .groupBy("language", "token")
        .agg(
            F.expr("count_if(position >= n_different) AS n"),
            F.expr("count_if(position < n_different) AS n_docs"),
        )
    )


def top_tokens(documents: DataFrame, count: int = 20) -> DataFrame:
    """Return the most frequent tokens per language, with their ``rank`` and ``share``."""
    counts = token_occurrences(documents)
    totals = counts.groupBy(F.col("language").alias("of")).agg(
        F.sum("n").alias("total")
    )
    return (
        top_rows(counts, ["language"], [F.desc("n"), "token"], count)
        .join(totals, F.expr("language <=> of"))
        .selectExpr("language", "rank", "token", "n", "n / total AS share")
    )


def length_summary(documents: DataFrame) -> DataFrame:
    """Compute the count, sum, min, max, mean and exact median of document lengths per language.

    The median is computed from a histogram, so each window partition has one row per distinct
    length rather than one per document.
    """
    language_window = Window.partitionBy("language")
    is_median_bin = "up_to >= n_docs / 2 AND up_to - count <= n_docs / 2"
    return (
        documents.groupBy("language", token_count("raw_text").alias("length"))
        .count()
        .withColumn("n_docs", F.sum("count").over(language_window))
        .withColumn("up_to", F.sum("count").over(language_window.orderBy("length")))
        .groupBy("language", "n_docs")
        .agg(
            F.expr("sum(length * count) AS total_tokens"),
            F.expr("min(length) AS min_tokens"),
            F.expr("max(length) AS max_tokens"),
            F.expr("sum(length * count) / n_docs AS mean_tokens"),
            F.expr(f"avg(length) FILTER (WHERE {is_median_bin}) AS median_tokens"),
        )
    )


def length_quantiles(
    documents: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate document length quantiles per language, within a relative ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        token_count("raw_text"), fractions, math.ceil(1 / rank_error)
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    return (
        documents.groupBy("language")
        .agg(F.count("*").alias("n_docs"), estimates.alias("estimates"))
        .select("language", "n_docs", by_percentile.alias("percent", "token_count"))
        .select("language", "percent", "n_docs", "token_count")
    )


def estimate_distinct_counts(documents: DataFrame) -> DataFrame:
    """Estimate distinct token and URL counts per language and for the whole corpus.

    The corpus row is the union of the per-language sketches, so the texts are scanned only once.
    """
    exploded_tokens = F.posexplode(tokens("raw_text")).alias("position", "token")
    language_sketches = (
        documents.select("language", F.xxhash64("url").alias("url"), "raw_text")
        .select("language", "url", exploded_tokens)
        .selectExpr(
            "language",
            "if(position = 0, url, NULL) AS url",
            "if(token != '', xxhash64(token), NULL) AS token",
        )
        .groupBy("language")
        .agg(
            F.count("url").alias("n_docs"),
            F.theta_sketch_agg("token", _SKETCH_BITS).alias("n_tokens"),
            F.theta_sketch_agg("url", _SKETCH_BITS).alias("n_urls"),
        )
    )
    sketch_columns = ("n_tokens", "n_urls")
    corpus_sketches = language_sketches.agg(
        F.expr("coalesce(sum(n_docs), 0) AS n_docs"),
        *(F.theta_union_agg(name, _SKETCH_BITS).alias(name) for name in sketch_columns),
    )
    return (
        language_sketches.selectExpr("'language' AS scope", "*")
        .union(corpus_sketches.selectExpr("'all'", "NULL", "*"))
        .withColumns({name: F.theta_sketch_estimate(name) for name in sketch_columns})
    )


def frequent_tokens(
    documents: DataFrame, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find heavy hitters: tokens with at least ``share`` of their language's ``total`` occurrences.

    ``n_estimate`` is accurate to within ``error * total``, and tokens with a true share below
    ``share - error`` are never reported. Each task shuffles one bounded-size sketch per language
    instead of individual tokens.
    """
    if not 0 < error < share:
        raise ValueError("the error must be above 0 and below the share")
    # A sketch that tracks m items overestimates by less than 3.5 / m of the total.
    top_k_sql = f"approx_top_k(token, {math.ceil(1 / (share - error))}, {math.ceil(3.5 / error)})"
    return (
        explode_tokens(documents)
        .groupBy("language")
        .agg(F.expr(f"{top_k_sql} AS frequent"), F.count("*").alias("total"))
        .selectExpr("language", "inline(frequent) AS (token, n_estimate)", "total")
        .filter(F.col("n_estimate") / F.col("total") >= share)
    )
