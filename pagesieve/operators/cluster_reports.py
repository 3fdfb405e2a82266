"""Reports on duplicate clusters and the rows that deduplication keeps and removes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.dates import utc_date
from pagesieve.functions.token_sets import jaccard_distance, token_set
from pagesieve.operators.clusters import Clustering
from pagesieve.operators.matching import JaccardMatching
from pagesieve.operators.skew import first_rows, lookup_join, top_rows
from pagesieve.operators.vocabulary import explode_tokens

_PAGE_KEY = ["language", "url"]


def page_components(
    documents: DataFrame, matching: JaccardMatching = JaccardMatching()
) -> DataFrame:
    """Return each page with its cluster's minimum URL and URL count."""
    membership = Clustering.of(documents, matching).membership()
    return membership.selectExpr(
        *_PAGE_KEY, "smallest AS component_url", "n_pages AS n_urls"
    )


def map_pages_to_survivors(
    documents: DataFrame, matching: JaccardMatching = JaccardMatching()
) -> DataFrame:
    """Return each page's survivor URL, dropped row count and maximum distance to the survivor."""
    clustering = Clustering.of(documents, matching)
    duplicate_clusters = scratch.checkpoint_with_metrics(
        clustering.rows.groupBy("language", "cluster")
        .agg(
            F.expr("min(struct(processed_at, url)).url AS url"),
            F.expr("count(*) AS n_rows"),
        )
        .filter("n_rows > 1")
    )
    candidates = lookup_join(clustering.documents, duplicate_clusters, _PAGE_KEY)
    survivors = scratch.checkpoint_with_metrics(
        first_rows(candidates, ["cluster"], clustering.roles.row_order).select(
            "cluster",
            F.col("url").alias("survivor"),
            token_set("raw_text", within=["language"]).alias("kept"),
        )
    )
    return (
        lookup_join(clustering.rows, survivors, "cluster", "left")
        .withColumn(
            "distance", F.when(F.isnotnull("kept"), jaccard_distance("tokens", "kept"))
        )
        .groupBy(*_PAGE_KEY, F.coalesce("survivor", "url").alias("survivor_url"))
        .agg(F.count("*").alias("n_rows"), F.max("distance").alias("distance"))
        .selectExpr(
            *_PAGE_KEY,
            "survivor_url",
            "n_rows - int(url = survivor_url) AS n_dropped",
            "coalesce(distance, 0) AS max_distance",
        )
    )


def summarize_dedup_savings(
    documents: DataFrame, matching: JaccardMatching = JaccardMatching()
) -> DataFrame:
    """Report row counts and text bytes per language, before and after deduplication."""
    sized_documents = documents.withColumn(
        "n_bytes", F.expr("coalesce(octet_length(raw_text), 0)")
    )
    sort_columns = ["processed_at", "url", "file_path"]
    clusters = scratch.checkpoint(
        Clustering.of(sized_documents, matching, keep=["file_path", "n_bytes"])
        .rows.groupBy("language", "cluster")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("url").alias("n_urls"),
            F.sum("n_bytes").alias("bytes_before"),
            F.min(F.struct(*sort_columns, "n_bytes")).alias("shortest"),
            F.min_by("n_bytes", F.struct(*sort_columns, -F.col("n_bytes"))).alias(
                "longest"
            ),
        )
    )
    # Text is only a tie-breaker, so re-read it only for tied rows that differ in size.
    tied_clusters = scratch.checkpoint_with_metrics(
        clusters.filter("shortest.n_bytes < longest")
        .select("language", "cluster", "shortest.*")
        .drop("n_bytes")
    )
    candidates = lookup_join(
        sized_documents, tied_clusters, ["language", *sort_columns]
    )
    resolved_ties = first_rows(candidates, ["cluster"], ["raw_text"]).select(
        "cluster", "n_bytes"
    )
    return (
        clusters.join(resolved_ties, "cluster", "left")
        .groupBy("language")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_urls) AS n_urls"),
            F.expr("count(*) AS n_survivors"),
            F.expr("(sum(n_rows) - count(*)) / sum(n_rows) AS removed_share"),
            F.expr("sum(bytes_before) AS bytes_before"),
            F.expr("sum(coalesce(n_bytes, shortest.n_bytes)) AS bytes_after"),
        )
    )


def yield_by_day(
    documents: DataFrame, matching: JaccardMatching = JaccardMatching()
) -> DataFrame:
    """Report ingested rows, new clusters and cumulative corpus size per language and UTC day."""
    first_day = F.min("day").over(Window.partitionBy("cluster"))
    running_total = F.sum("n_new").over(Window.partitionBy("language").orderBy("day"))
    return (
        Clustering.of(documents, matching)
        .rows.groupBy("language", "cluster", utc_date("processed_at").alias("day"))
        .count()
        .withColumn("is_new", F.col("day") == first_day)
        .groupBy("language", "day")
        .agg(F.sum("count").alias("n_rows"), F.count_if("is_new").alias("n_new"))
        .withColumns(
            {"new_share": F.expr("n_new / n_rows"), "corpus_size": running_total}
        )
    )


def size_distribution(
    documents: DataFrame, matching: JaccardMatching = JaccardMatching()
) -> DataFrame:
    """Count clusters and rows by language and cluster ``size`` (number of distinct URLs)."""
    return (
        _summarize_clusters(Clustering.of(documents, matching))
        .groupBy("language", F.col("n_urls").alias("size"))
        .agg(F.count("*").alias("n_clusters"), F.sum("n_rows").alias("n_rows"))
    )


def largest_clusters(
    documents: DataFrame, matching: JaccardMatching = JaccardMatching(), count: int = 10
) -> DataFrame:
    """Return the top ``count`` clusters per language, ranked by row count."""
    clusters = _summarize_clusters(Clustering.of(documents, matching))
    return top_rows(
        clusters, ["language"], [F.desc("n_rows"), "survivor_url"], count
    ).select(
        "language", "rank", "survivor_url", "n_rows", "n_urls", "first_at", "last_at"
    )


def token_inflation(
    documents: DataFrame, matching: JaccardMatching = JaccardMatching()
) -> DataFrame:
    """Count each token's occurrences per language, before and after deduplication."""
    clustering = Clustering.of(documents, matching)
    before_dedup = clustering.documents.selectExpr(
        "language", "raw_text", "false AS after"
    )
    after_dedup = clustering.survivors().selectExpr(
        "language", "raw_text", "true AS after"
    )
    return (
        explode_tokens(before_dedup.union(after_dedup), "after")
        .groupBy("language", "token")
        .agg(
            F.expr("count_if(NOT after) AS n_before"),
            F.expr("count_if(after) AS n_after"),
        )
    )


def _summarize_clusters(clustering: Clustering) -> DataFrame:
    return clustering.rows.groupBy("language", "cluster").agg(
        F.expr("min(struct(processed_at, url)).url AS survivor_url"),
        F.count("*").alias("n_rows"),
        F.count_distinct("url").alias("n_urls"),
        F.min("processed_at").alias("first_at"),
        F.max("processed_at").alias("last_at"),
    )
