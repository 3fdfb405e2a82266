"""Corpus statistics aggregated by website."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LABELLED_FILTER = "FILTER (WHERE language IS NOT NULL)"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has none."""
    authority = F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))
    host = F.regexp_replace(F.substring_index(authority, "@", -1), r":[0-9]+\z", "")
    return F.nullif(host, F.lit(""))


def summarize_sites(documents: DataFrame) -> DataFrame:
    """Return document, URL, text byte and language counts and the main language for each host.

    The null host is included. Rows are pre-aggregated by language and by URL before grouping by
    host, so large sites do not cause skew.
    """
    host = extract_host("url").alias("host")
    language_stats = documents.groupBy(host, "language").agg(
        F.count("*").alias("n_docs"),
        F.sum(F.octet_length("raw_text")).alias("text_bytes"),
    )
    urls = documents.select("url").distinct().select(host, F.lit(1).alias("n_urls"))
    most_frequent = F.expr(f"min(struct(-n_docs, language)) {_LABELLED_FILTER}")
    return (
        language_stats.unionByName(urls, allowMissingColumns=True)
        .groupBy("host")
        .agg(
            F.expr("sum(n_docs) AS n_docs"),
            F.expr("sum(n_urls) AS n_urls"),
            F.expr("coalesce(sum(text_bytes), 0) AS text_bytes"),
            F.expr("count(language) AS n_languages"),
            most_frequent["language"].alias("main_language"),
            F.expr(f"coalesce(max(n_docs) {_LABELLED_FILTER}, 0) AS n_main"),
        )
    )
