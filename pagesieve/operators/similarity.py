"""The set-similarity join used for all near-duplicate detection.

It runs on fingerprints (see :mod:`pagesieve.operators.matching`) and compares distinct token sets,
so exact duplicates add no comparisons. The steps are:

1. Index each set in the buckets of its rarest shared signatures. Most sets have none.
2. Re-index the sets in hot buckets by their rarest tokens.
3. Generate candidate pairs per bucket, filtering on sizes and sketches inside the join. Buckets that
   are still hot are split into tiles, and clustering compares only as many of their sets as it needs.
4. Fetch the tokens of the remaining candidates and compute their distance.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.token_sets import jaccard_distance
from pagesieve.operators import buckets
from pagesieve.operators.buckets import POSTING_COLUMNS, SKETCH_COLUMNS, with_set_key
from pagesieve.operators.components import (
    add_edges,
    connected_components,
    with_component,
)
from pagesieve.operators.skew import lookup_join, tiled_join

# Sizes of the random groups in which a hot bucket's sets are compared before the full comparison.
TRIAL_GROUP_SIZES = (8, 128, 2048)

# Up to this many within-bucket pairs, comparing them all is cheaper than a second pass.
MAX_DIRECT_COMPARISONS = 100_000_000


@dataclass(frozen=True)
class SimilarityIndex:
    """An inverted index of the token ``sets`` that may have a near-duplicate.

    The larger the corpus, the more sets share signatures by chance. Tokens therefore stay in the
    stored ``rows`` and are fetched only for the sets that are actually compared.
    """

    threshold: float
    rows: DataFrame
    sets: scratch.Measured
    sparse: DataFrame
    crowded: DataFrame | None = None

    @classmethod
    def build(
        cls,
        fingerprints: DataFrame,
        threshold: float,
        side: Column | str = "set_id",
        known: DataFrame | None = None,
    ) -> "SimilarityIndex":
        """Build an index from stored fingerprints that were computed for this threshold.

        Two sets are not compared if all their rows share the same value of ``side``.
        ``known`` holds the fingerprints of a reference corpus. Its signatures are scanned once and
        filtered to those that also occur in ``fingerprints``.
        """
        side = F.xxhash64(side).alias("side")
        rows = fingerprints.select("set_id", side, "tokens", "sketch")
        if known is not None:
            rows = rows.union(known.select("set_id", side, "tokens", "sketch"))
        sets = _sets_with_buckets(rows, _explode_signatures(fingerprints, known, side))
        index = cls(threshold, rows, sets, buckets.signature_postings(sets.frame))
        if sets.metrics["fullest"] <= buckets.MAX_BUCKET_SETS:
            return index

        sparse_postings, hot_postings = buckets.split_hot_buckets(index.sparse)
        if hot_postings is None:
            return replace(index, sparse=sparse_postings)

        hot_sets = scratch.save(
            sets.frame.join(index.tokens_of(hot_postings), "set_id"), "crowd"
        )
        token_postings = scratch.save(
            buckets.token_postings(hot_sets, threshold), "postings"
        )
        sparse_token_postings, hot_postings = buckets.split_hot_buckets(token_postings)
        return replace(
            index,
            sparse=sparse_postings.unionByName(sparse_token_postings),
            crowded=hot_postings,
        )

    def tokens_of(self, sets: DataFrame) -> DataFrame:
        """Return one ``set_id, tokens`` row for each distinct set in ``sets(set_id)``."""
        set_keys = scratch.checkpoint_with_metrics(
            with_set_key(sets).select("set_key").distinct()
        )
        rows = lookup_join(with_set_key(self.rows), set_keys, "set_key", "semi")
        return rows.select("set_id", "tokens").dropDuplicates(["set_id"])

    def matches(self) -> DataFrame:
        """Return ``set_a, set_b, distance`` once per pair of distinct sets below the threshold."""
        candidates = self._sparse_candidates(self.sparse)
        if self.crowded is not None:
            candidates = candidates.union(self._crowd_candidates(self.crowded))
        return self._verify(candidates)

    def sparse_matches(self) -> DataFrame:
        """Return the matches outside hot buckets; their number per set is bounded."""
        return self._verify(self._sparse_candidates(self.sparse))

    def crowd_matches(self, sides: DataFrame) -> DataFrame:
        """Return the matches in hot buckets between sets on different ``sides(set_id, side)``."""
        postings = self.crowded.drop("side").join(sides, "set_id")
        return self._verify(self._crowd_candidates(scratch.checkpoint(postings)))

    def components(self, extra_edges: DataFrame) -> scratch.Measured:
        """Compute the connected components of all matches plus ``extra_edges(src, dst)``.

        Only a few matches are needed to connect a group of near-duplicates. Unless the total pair
        count is small, each bucket's sets are therefore first compared with its pivot (the most
        typical set), and with each other only if they remain disconnected. The result is exact.
        """
        if (
            self.crowded is None
            and self.sets.metrics["encounters"] <= MAX_DIRECT_COMPARISONS
        ):
            matches = self._edges(self._sparse_candidates(self.sparse))
            return connected_components(matches.union(extra_edges))

        postings = (
            self.sparse
            if self.crowded is None
            else self.sparse.unionByName(self.crowded)
        )
        labels = connected_components(
            self._edges(self._pivot_candidates(postings)).union(extra_edges)
        )
        labelled_postings = scratch.checkpoint(
            _with_component_side(self.sparse, labels)
        )
        labels = add_edges(
            labels, self._edges(self._sparse_candidates(labelled_postings))
        )
        return labels if self.crowded is None else self._connect_crowds(labels)

    def _connect_crowds(self, labels: scratch.Measured) -> scratch.Measured:
        """Compare disconnected sets in hot buckets, in increasingly large random groups, then in full."""
        postings = self.crowded
        for group_size in (*TRIAL_GROUP_SIZES, math.inf):
            postings = _with_component_side(postings, labels)
            unresolved_buckets = scratch.checkpoint_with_metrics(
                postings.groupBy("bucket")
                .agg(
                    F.expr("count(*) AS n_sets"),
                    F.expr("min(side) != max(side) AS mixed"),
                )
                .filter("mixed"),
                fullest=F.max("n_sets"),
            )
            if not unresolved_buckets.rows:
                break
            unresolved_postings = scratch.save(
                lookup_join(postings, unresolved_buckets, "bucket"), "postings"
            )
            postings = unresolved_postings.select("bucket", *POSTING_COLUMNS)
            if unresolved_buckets.metrics["fullest"] <= group_size:
                return add_edges(labels, self._edges(self._crowd_candidates(postings)))
            candidates = self._crowd_candidates(
                _split_buckets_randomly(unresolved_postings, group_size)
            )
            labels = add_edges(labels, self._edges(candidates))
        return labels

    def _sparse_candidates(self, postings: DataFrame) -> DataFrame:
        pairs = _suffix_columns(postings, "a").join(
            _suffix_columns(postings, "b").hint("merge"), "bucket"
        )
        return self._plausible(pairs.filter("side_a < side_b"))

    def _pivot_candidates(self, postings: DataFrame) -> DataFrame:
        """Pair the sets in each bucket with its pivot, the set with the most slack."""
        pivot = F.max_by(
            F.struct("bucket", *POSTING_COLUMNS), F.struct("slack", "set_id")
        )
        pivots = postings.groupBy("bucket").agg(pivot.alias("pivot")).select("pivot.*")
        pivots = scratch.checkpoint_with_metrics(_suffix_columns(pivots, "b"))
        pairs = lookup_join(_suffix_columns(postings, "a"), pivots, "bucket")
        return self._plausible(pairs.filter("side_a != side_b"))

    def _crowd_candidates(self, postings: DataFrame) -> DataFrame:
        """Pair the sets outside each bucket's largest side with the whole bucket.

        The largest side is never self-joined, so the join visits at most twice the number of
        cross-side pairs.
        """
        largest_sides = scratch.checkpoint_with_metrics(
            postings.groupBy("bucket", "side")
            .count()
            .groupBy("bucket")
            .agg(
                F.expr("max_by(side, count) AS largest"), F.expr("count(*) AS n_sides")
            )
            .filter("n_sides > 1")
        )
        annotated_postings = lookup_join(postings, largest_sides, "bucket")
        pairs = tiled_join(
            _suffix_columns(
                annotated_postings.filter("side != largest"), "a", "largest"
            ),
            _suffix_columns(annotated_postings, "b"),
            "bucket",
            ids=("set_id_a", "set_id_b"),
        )
        return self._plausible(pairs.filter("side_b = largest OR side_a < side_b"))

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs whose sizes, slack and sketches allow a distance below the threshold."""
        hamming_distance = " + ".join(
            f"bit_count({word}_a ^ {word}_b)" for word in SKETCH_COLUMNS
        )
        max_difference = (
            f"{buckets.max_difference_ratio(self.threshold)}D * (size_a + size_b)"
        )
        return pairs.filter(
            f"slack_a + slack_b >= 0 AND greatest({hamming_distance}, abs(size_a - size_b)) <= {max_difference}"
        ).selectExpr(
            "least(set_id_a, set_id_b) AS set_a",
            "greatest(set_id_a, set_id_b) AS set_b",
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        pairs = candidates.distinct()
        tokens = self._few_tokens
        if tokens is None:
            pairs = scratch.checkpoint(pairs)
            set_ids = pairs.selectExpr("explode(array(set_a, set_b)) AS set_id")
            tokens = scratch.checkpoint_with_metrics(self.tokens_of(set_ids))
        for suffix in "ab":
            token_lookup = tokens.select(
                f"set_id AS set_{suffix}", f"tokens AS tokens_{suffix}"
            )
            pairs = lookup_join(pairs, token_lookup, f"set_{suffix}")
        # Wrap the distance in a generator so that filter pushdown does not evaluate it twice.
        distance = F.explode(F.array(jaccard_distance("tokens_a", "tokens_b")))
        scored_pairs = pairs.select("set_a", "set_b", distance.alias("distance"))
        return scored_pairs.filter(F.col("distance") < self.threshold)

    @cached_property
    def _few_tokens(self) -> scratch.Measured | None:
        """The tokens of all indexed sets, or ``None`` if they are too large to broadcast."""
        if self.sets.metrics["token_bytes"] > scratch.MAX_BROADCAST_BYTES:
            return None
        rows = self.rows.join(self.sets.select("set_id").lookup, "set_id", "semi")
        return scratch.checkpoint_with_metrics(
            rows.select("set_id", "tokens").dropDuplicates(["set_id"])
        )

    def _edges(self, candidates: DataFrame) -> DataFrame:
        return self._verify(candidates).selectExpr("set_a AS src", "set_b AS dst")


def _explode_signatures(
    fingerprints: DataFrame, known: DataFrame | None, side: Column
) -> DataFrame:
    """Return one row per signature in ``fingerprints``, plus those of ``known`` in the same buckets."""
    signatures = fingerprints.select("set_id", side, F.inline("signatures"))
    if known is None:
        return signatures
    bucket_keys = scratch.checkpoint_with_metrics(
        signatures.select("bucket").distinct()
    )
    known_signatures = known.select("set_id", side, F.inline("signatures"))
    return signatures.unionByName(
        scratch.checkpoint(lookup_join(known_signatures, bucket_keys, "bucket", "semi"))
    )


def _sets_with_buckets(rows: DataFrame, signatures: DataFrame) -> scratch.Measured:
    """Return one row per distinct set that must be indexed in at least one bucket."""
    grouped = with_set_key(rows).groupBy(
        "set_key", "set_id", F.size("tokens").alias("size")
    )
    sets = grouped.agg(
        F.expr("if(min(side) = max(side), min(side), xxhash64(set_id)) AS side"),
        F.array(
            *(F.min(F.col("sketch")[word]) for word in range(len(SKETCH_COLUMNS)))
        ).alias("sketch"),
    )
    rarest_buckets = (
        buckets.select_rarest_buckets(signatures)
        .groupBy("set_key")
        .agg(
            F.expr("flatten(collect_list(buckets)) AS buckets"),
            F.max("fullest").alias("fullest"),
        )
    )
    return scratch.checkpoint_with_metrics(
        sets.join(rarest_buckets.hint("merge"), "set_key").drop("set_key"),
        fullest=F.expr("coalesce(max(fullest), 0)"),
        encounters=F.expr("coalesce(sum(size(buckets) * fullest / 2), 0)"),
        token_bytes=F.expr("coalesce(sum(48L + 8L * size), 0)"),
    )


def _with_component_side(postings: DataFrame, labels: scratch.Measured) -> DataFrame:
    return with_component(postings, "set_id", labels, "side").withColumn(
        "side", F.xxhash64("side")
    )


def _split_buckets_randomly(postings: DataFrame, target_size: int) -> DataFrame:
    """Split every bucket of ``n_sets`` sets into smaller buckets of about ``target_size``."""
    salt = f"pmod(xxhash64(bucket, set_id), ceil(n_sets / {target_size}))"
    return postings.selectExpr(f"xxhash64(bucket, {salt}) AS bucket", *POSTING_COLUMNS)


def _suffix_columns(
    postings: DataFrame, suffix: str, *passthrough_cols: str
) -> DataFrame:
    renamed = (f"{column} AS {column}_{suffix}" for column in POSTING_COLUMNS)
    return postings.selectExpr("bucket", *passthrough_cols, *renamed)
