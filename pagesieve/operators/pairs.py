"""Near-duplicate page pairs.

Matches are found between distinct token sets and only then expanded to the pages that have those
sets. Reports that only count pairs skip this expansion for exact duplicates and for dense groups
of near-duplicates, except for pages that have multiple versions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.hashing import digest
from pagesieve.operators.clusters import materialize_fingerprints, build_version_edges
from pagesieve.operators.components import connected_components, with_component
from pagesieve.operators.crowds import Crowd, split_matches
from pagesieve.operators.matching import JaccardMatching, compute_fingerprints
from pagesieve.operators.similarity import SimilarityIndex
from pagesieve.operators.skew import lookup_join, number_rows, tiled_join, top_rows

SWEEP_PERCENTS = (5, 10, 15, 20)

_PAGE_KEY = ["language", "url"]


def find_url_pairs(
    documents: DataFrame, matching: JaccardMatching = JaccardMatching()
) -> DataFrame:
    """Return ``language, url_a, url_b, distance`` for distinct URLs that have matching documents.

    ``url_a`` sorts before ``url_b``, and ``distance`` is the minimum between their documents.
    """
    index, members = _build_index_and_members(
        materialize_fingerprints(documents, matching), matching
    )
    return _aggregate_url_pairs(members, _build_links(index.matches(), members))


def find_paired_urls(
    documents: DataFrame, matching: JaccardMatching = JaccardMatching()
) -> DataFrame:
    """Return each page that is in a pair, numbered per language, with its nearest neighbor."""
    index, members = _build_index_and_members(
        materialize_fingerprints(documents, matching), matching
    )
    links, dense_counts, _ = _build_links_and_counts(
        index, members, [matching.threshold]
    )
    pages, representatives = _select_representatives(members, links)
    symmetrize_expr = (
        "stack(2, url_a, weight_a, url_b, weight_b, url_b, weight_b, url_a, weight_a)"
        " AS (stand_in, weight, partner, partner_weight)"
    )
    neighbor_stats = scratch.checkpoint_with_metrics(
        _aggregate_url_pairs(representatives, links, "weight")
        .selectExpr("language", "distance", symmetrize_expr)
        .groupBy("language", "stand_in", "weight")
        .agg(
            F.expr("sum(partner_weight) + weight - 1 AS n_partners"),
            F.expr("min(struct(distance, partner AS name)) AS nearest"),
        )
    )
    columns = [*_PAGE_KEY, "n_partners", "nearest"]
    paired = lookup_join(pages, neighbor_stats, ["language", "stand_in"]).select(
        columns
    )
    if dense_counts is not None:
        paired = (
            paired.union(dense_counts.select(columns))
            .groupBy(_PAGE_KEY)
            .agg(
                F.sum("n_partners").alias("n_partners"),
                F.min("nearest").alias("nearest"),
            )
        )
    return number_rows(paired, "language", "url", "vertex_id").selectExpr(
        *_PAGE_KEY,
        "vertex_id",
        "n_partners",
        "nearest.name AS nearest_url",
        "nearest.distance AS nearest_distance",
    )


def threshold_sweep(
    documents: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Return the pair count, cluster count and largest cluster size per language and threshold.

    The similarity join runs once, at the largest threshold. Connected components also runs once,
    on a graph that has a separate copy of every vertex per threshold.
    """
    matching = JaccardMatching(max(percents) / 100)
    fingerprints = materialize_fingerprints(documents, matching)
    index, members = _build_index_and_members(fingerprints, matching)
    thresholds = [percent / 100 for percent in percents]
    links, dense_counts, dense_group = _build_links_and_counts(
        index, members, thresholds
    )

    def explode_thresholds(df: DataFrame) -> DataFrame:
        df = df.withColumn("threshold_percent", F.explode(F.lit(list(percents))))
        return df.filter("distance < threshold_percent / 100")

    def hash_with_threshold(vertex_col: str) -> Column:
        return digest("threshold_percent", vertex_col).alias(vertex_col)

    _, representatives = _select_representatives(members, links)
    inter_group_counts = _aggregate_url_pairs(
        representatives, links, "weight"
    ).selectExpr("language", "distance", "weight_a * weight_b AS n_pairs")
    intra_group_counts = (
        representatives.select(*_PAGE_KEY, "weight")
        .distinct()
        .selectExpr("language", "0D", "weight * (weight - 1) div 2")
    )
    keys = ["language", "threshold_percent"]
    pair_counts = explode_thresholds(
        inter_group_counts.union(intra_group_counts)
    ).select(*keys, "n_pairs")
    edges = (
        build_version_edges(fingerprints)
        .withColumn("distance", F.lit(0.0))
        .union(links.frame)
    )
    if dense_group is not None:
        grouped_counts = dense_counts.groupBy(
            "language", F.expr("int(round(threshold * 100))")
        )
        pair_counts = pair_counts.union(
            grouped_counts.agg(F.expr("sum(n_partners) div 2"))
        )
        edges = edges.union(dense_group.connections(thresholds))
    pair_counts = pair_counts.groupBy(keys).agg(F.sum("n_pairs").alias("n_pairs"))

    labels = connected_components(
        explode_thresholds(edges).select(
            hash_with_threshold("src"), hash_with_threshold("dst")
        )
    )
    pages = members.groupBy(_PAGE_KEY).agg(
        F.min("set_id").alias("vertex"), F.lit(0).alias("distance")
    )
    vertices = explode_thresholds(scratch.checkpoint(pages.drop("url"))).select(
        *keys, hash_with_threshold("vertex")
    )
    return (
        with_component(vertices, "vertex", labels, "cluster")
        .groupBy(*keys, "cluster")
        .count()
        .groupBy(keys)
        .agg(F.count("*").alias("n_clusters"), F.max("count").alias("max_urls"))
        .join(pair_counts, keys, "left")
        .selectExpr(*keys, "coalesce(n_pairs, 0) AS n_pairs", "n_clusters", "max_urls")
    )


def find_cross_language_pairs(
    documents: DataFrame, matching: JaccardMatching = JaccardMatching()
) -> DataFrame:
    """Return matching pages in different languages; ``language_a`` sorts before ``language_b``."""
    fingerprints = _fingerprint_across_languages(documents, matching)
    matches = SimilarityIndex.build(
        fingerprints, matching.threshold, side="language"
    ).matches()
    members = scratch.checkpoint(fingerprints.select("set_id", *_PAGE_KEY).distinct())

    # Pair languages before URLs to avoid expanding duplicates within the same language.
    set_languages = scratch.checkpoint_with_metrics(
        members.select("set_id", "language").distinct()
    )
    links = scratch.checkpoint(
        _symmetrize_matches(matches).union(
            _build_self_links(set_languages.frame, "language")
        )
    )
    for suffix in "ab":
        languages = set_languages.select(
            f"set_id AS set_{suffix}", f"language AS language_{suffix}"
        )
        links = lookup_join(links, languages, f"set_{suffix}")
    join_keys = (
        digest(f"set_{suffix}", f"language_{suffix}").alias(f"set_{suffix}")
        for suffix in "ab"
    )
    links = scratch.checkpoint_with_metrics(
        links.filter("language_a < language_b").select(*join_keys, "distance")
    )
    return (
        _expand_member_pairs(
            members.withColumn("set_id", digest("set_id", "language")), links, _PAGE_KEY
        )
        .groupBy("language_a", "url_a", "language_b", "url_b")
        .agg(F.min("distance").alias("distance"))
    )


def find_closest_stored_match(
    pages: DataFrame,
    documents: DataFrame,
    matching: JaccardMatching = JaccardMatching(),
) -> DataFrame:
    """Return each new page's closest match in any language and whether its URL is already stored."""
    incoming = scratch.save(
        compute_fingerprints(pages, matching, ["url", "file_path"], within=[]), "pages"
    )
    stored = _fingerprint_across_languages(documents, matching)
    index = SimilarityIndex.build(
        incoming.withColumn("is_new", F.lit(True)),
        matching.threshold,
        side="is_new",
        known=stored.withColumn("is_new", F.lit(False)),
    )
    self_links = incoming.selectExpr(
        "set_id AS set_a", "set_id AS set_b", "0D"
    ).distinct()
    matches, dense_group = split_matches(index)
    links = scratch.checkpoint(_symmetrize_matches(matches).union(self_links))
    # Among the stored duplicates of a set, only the first in sort order can be a closest match.
    first_pages = stored.groupBy("set_id").agg(
        F.expr("min(struct(url, language)) AS name")
    )
    linked_pages = first_pages.toDF("set_b", "name").join(
        links.select("set_b").distinct(), "set_b", "semi"
    )
    candidates = lookup_join(
        links, scratch.checkpoint_with_metrics(linked_pages), "set_b"
    ).selectExpr("set_a AS set_id", "struct(distance, name) AS nearest")
    if dense_group is not None:
        weighted = first_pages.withColumn("weight", F.lit(1).cast("long"))
        neighbor_stats = dense_group.partners(
            incoming.select("set_id").distinct(), weighted, [matching.threshold]
        )
        candidates = candidates.union(neighbor_stats.select("set_id", "nearest"))
    closest = scratch.checkpoint_with_metrics(
        candidates.groupBy("set_id").agg(F.min("nearest").alias("best"))
    )
    known_urls = scratch.checkpoint_with_metrics(
        incoming.selectExpr("url", "true AS is_new")
        .union(stored.selectExpr("url", "false"))
        .groupBy("url")
        .agg(F.expr("min(is_new) != max(is_new) AS url_known"))
        .filter("url_known")
    )
    return (
        incoming.transform(lookup_join, closest, "set_id", "left")
        .transform(lookup_join, known_urls, "url", "left")
        .selectExpr(
            "url",
            "file_path",
            "url_known IS NOT NULL AS url_known",
            "best.name.url AS match_url",
            "best.name.language AS match_language",
            "best.distance",
        )
    )


def _fingerprint_across_languages(
    documents: DataFrame, matching: JaccardMatching
) -> DataFrame:
    labelled = documents.filter("language IS NOT NULL")
    return scratch.save(
        compute_fingerprints(labelled, matching, _PAGE_KEY, within=[]), "fingerprints"
    )


def _build_index_and_members(
    fingerprints: DataFrame, matching: JaccardMatching
) -> tuple[SimilarityIndex, DataFrame]:
    """Return an index that only matches sets from different pages, and the set-to-page mapping."""
    index = SimilarityIndex.build(fingerprints, matching.threshold, side="url")
    return index, scratch.checkpoint(
        fingerprints.select("set_id", *_PAGE_KEY).distinct()
    )


def _build_links(matches: DataFrame, members: DataFrame) -> scratch.Measured:
    """Return the set pairs that link different pages, including self-links for shared sets."""
    return scratch.checkpoint_with_metrics(
        matches.union(_build_self_links(members, "url"))
    )


def _build_links_and_counts(
    index: SimilarityIndex, members: DataFrame, thresholds: Sequence[float]
) -> tuple[scratch.Measured, DataFrame | None, Crowd | None]:
    """Split page pairs into explicit links and aggregated counts for dense groups.

    Two pages with one set each match at most once, so their matches can be summed without double
    counting. The counts are the rows of :meth:`Crowd.partners` for every such page.
    """
    matches, dense_group = split_matches(index)
    if dense_group is None:
        return _build_links(matches, members), None, None

    multi_version_pages = scratch.checkpoint_with_metrics(
        members.groupBy(_PAGE_KEY).count().filter("count > 1")
    )
    set_stats = scratch.checkpoint(
        lookup_join(members, multi_version_pages, _PAGE_KEY, "left")
        .groupBy("set_id")
        .agg(
            F.expr("count(*) AS weight"),
            F.expr("min(url) AS name"),
            F.expr("every(count IS NULL) AS plain"),
        )
    )
    explicit_matches = dense_group.matches_of(
        set_stats.filter("NOT plain").select("set_id")
    )
    single_version = set_stats.filter("plain")
    counts = scratch.checkpoint_with_metrics(
        dense_group.partners(single_version, single_version, thresholds)
    )
    return (
        _build_links(matches.union(explicit_matches), members),
        lookup_join(members, counts, "set_id"),
        dense_group,
    )


def _build_self_links(members: DataFrame, member_col: str) -> DataFrame:
    """Return a self-link at distance 0 for every set with multiple members."""
    shared_sets = (
        members.groupBy("set_id")
        .agg(F.count(member_col).alias("holders"))
        .filter("holders > 1")
    )
    return shared_sets.selectExpr(
        "set_id AS set_a", "set_id AS set_b", "0D AS distance"
    )


def _symmetrize_matches(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "stack(2, set_a, set_b, set_b, set_a) AS (set_a, set_b)", "distance"
    )


def _expand_member_pairs(
    members: DataFrame, links: scratch.Measured, columns: Sequence[str]
) -> DataFrame:
    """Expand each link to one row per pair of members of its two sets, suffixing ``columns``."""

    def suffix_members(suffix: str) -> DataFrame:
        renamed = (f"{column} AS {column}_{suffix}" for column in columns)
        return members.selectExpr(f"set_id AS set_{suffix}", *renamed)

    member_links = lookup_join(suffix_members("a"), links, "set_a")
    return tiled_join(
        member_links, suffix_members("b"), "set_b", ids=("url_a", "url_b")
    )


def _aggregate_url_pairs(
    members: DataFrame, links: scratch.Measured, *extra_cols: str
) -> DataFrame:
    columns = ["url", *extra_cols]
    ordered_cols = [
        F.expr(
            f"if(url_a < url_b, {column}_{suffix}, {column}_{other_suffix}) AS {column}_{suffix}"
        )
        for column in columns
        for suffix, other_suffix in ("ab", "ba")
    ]
    return (
        _expand_member_pairs(members, links, ["language", *columns])
        .filter("url_a < url_b OR (url_a > url_b AND set_a != set_b)")
        .groupBy(F.col("language_a").alias("language"), *ordered_cols)
        .agg(F.min("distance").alias("distance"))
    )


def _select_representatives(
    members: DataFrame, links: scratch.Measured
) -> tuple[DataFrame, DataFrame]:
    """Select at most two representatives for each group of pages with the same linked sets.

    Such pages have the same neighbors. The smallest URL represents itself and the second smallest
    represents the rest, so each page's nearest neighbor is still a representative. Returns every
    linked page with its representative (``stand_in``), and the representatives' member rows with
    the number of pages they represent (``weight``).
    """
    endpoints = links.frame.selectExpr("explode(array(set_a, set_b)) AS set_id")
    linked_members = lookup_join(
        members, scratch.checkpoint_with_metrics(endpoints.distinct()), "set_id", "semi"
    )
    # An order-independent 128-bit hash of all of a page's sets, regardless of their number.
    sets_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "set_id")) for seed in (1, 2))
    )
    pages = scratch.checkpoint(
        linked_members.groupBy(_PAGE_KEY).agg(sets_hash.alias("holdings"))
    )
    second_urls = scratch.checkpoint_with_metrics(
        top_rows(pages, ["holdings"], ["url"], 2)
        .filter("rank = 2")
        .join(pages.groupBy("holdings").count(), "holdings")
        .selectExpr("holdings", "url AS second", "count - 1 AS rest")
    )
    pages = lookup_join(pages, second_urls, "holdings", "left").selectExpr(
        *_PAGE_KEY,
        "least(url, second) AS stand_in",
        "if(url >= second, rest, 1) AS weight",
    )
    representatives = linked_members.join(
        pages.filter("url = stand_in").drop("stand_in"), _PAGE_KEY
    )
    return pages.drop("weight"), scratch.checkpoint(representatives)
