"""Find exact duplicates and re-crawled pages without a similarity join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.hashing import digest
from pagesieve.functions.token_sets import (
    SET_ID,
    SIZE,
    jaccard_distance,
    summarise_token_sets,
    token_set,
)
from pagesieve.operators.matching import DEFAULT_THRESHOLD
from pagesieve.operators.skew import first_rows, lookup_join

_PAGE_KEY = ["language", "url"]


def deduplicate_replays(documents: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``processed_at``, keeping the earliest.

    ``n_copies`` is the number of rows before deduplication.
    """
    return (
        documents.groupBy("url", "raw_text", "file_path", "language")
        .agg(
            F.min("processed_at").alias("processed_at"), F.count("*").alias("n_copies")
        )
        .select("url", "raw_text", "file_path", "processed_at", "language", "n_copies")
    )


def group_identical_token_sets(documents: DataFrame) -> DataFrame:
    """Summarise each group of two or more rows with the same language and token set."""
    return (
        _filter_labelled(documents)
        .withColumn(
            "summary", summarise_token_sets("raw_text", set_id=SET_ID, size=SIZE)
        )
        .select(*_PAGE_KEY, digest("raw_text").alias("text_id"), "summary.*")
        .groupBy("language", "set_id")
        .agg(
            F.min("url").alias("first_url"),
            F.count("*").alias("n_rows"),
            F.count_distinct("url").alias("n_urls"),
            F.count_distinct("text_id").alias("n_texts"),
            F.max("size").alias("n_tokens"),
        )
        .filter("n_rows > 1")
        .drop("set_id")
    )


def version_distances(
    documents: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarise Jaccard distances from the first version of each page with multiple texts.

    Reports the maximum distance and the number of versions at or above ``threshold``.
    """
    labelled = _filter_labelled(documents)
    changed_pages = scratch.checkpoint_with_metrics(
        labelled.groupBy(_PAGE_KEY)
        .agg(F.expr("min(xxhash64(raw_text)) != max(xxhash64(raw_text)) AS changed"))
        .filter("changed")
    )
    versions = scratch.checkpoint(
        lookup_join(labelled, changed_pages, _PAGE_KEY, "semi")
        .groupBy(*_PAGE_KEY, "raw_text")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(struct(processed_at, file_path)) AS since"),
        )
        .withColumn("tokens", token_set("raw_text"))
    )
    first_versions = scratch.checkpoint_with_metrics(
        first_rows(versions, _PAGE_KEY, ["since", "raw_text"]).selectExpr(
            *_PAGE_KEY, "tokens AS first"
        )
    )
    return (
        lookup_join(versions, first_versions, _PAGE_KEY)
        .withColumn("distance", jaccard_distance("tokens", "first"))
        .groupBy(_PAGE_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.count_if(F.col("distance") >= threshold).alias("n_changed"),
            F.max("distance").alias("max_distance"),
        )
    )


def _filter_labelled(documents: DataFrame) -> DataFrame:
    return documents.filter("language IS NOT NULL").fillna({"raw_text": ""})
