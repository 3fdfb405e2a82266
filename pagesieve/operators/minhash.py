"""MinHash signatures and reports for tuning approximate matching."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.signatures import band_signatures, min_hashes
from pagesieve.functions.token_sets import (
    SET_ID,
    summarise_token_sets,
    summarise_stored_sets,
)
from pagesieve.operators.clusters import materialize_fingerprints
from pagesieve.operators.crowds import Crowd, split_matches
from pagesieve.operators.matching import (
    DEFAULT_TABLES,
    JaccardMatching,
    MinHashMatching,
)
from pagesieve.operators.similarity import SimilarityIndex
from pagesieve.operators.skew import top_rows


def text_signatures(documents: DataFrame, tables: int = DEFAULT_TABLES) -> DataFrame:
    """Return each distinct text's ``signature``, keyed by ``text_md5``, without shuffling the text."""
    return documents.select(
        F.expr("md5(coalesce(raw_text, '')) AS text_md5"),
        summarise_token_sets("raw_text", least=min_hashes(tables))["least"].alias(
            "signature"
        ),
    ).distinct()


def table_recall(
    documents: DataFrame,
    matching: JaccardMatching = JaccardMatching(),
    tables: int = DEFAULT_TABLES,
) -> DataFrame:
    """Count the matching token set pairs found by the first 1 to ``tables`` MinHash functions.

    ``n_expected`` is the theoretical count, and ``n_found`` the count observed with these functions.
    """
    index = SimilarityIndex.build(
        materialize_fingerprints(documents, matching), matching.threshold
    )
    signature = summarise_stored_sets("tokens", min_hashes(tables)).alias("signature")
    signatures = scratch.checkpoint_with_metrics(
        index.tokens_of(index.sets.frame).select("set_id", signature)
    )
    matches, dense_group = split_matches(index)
    pairs = (
        matches.join(signatures.lookup.toDF("set_a", "a"), "set_a")
        .join(signatures.lookup.toDF("set_b", "b"), "set_b")
        .selectExpr(
            "distance",
            "array_position(zip_with(a, b, (x, y) -> x = y), true) AS found_by",
        )
    )
    # A null placeholder is not counted, but ensures one row per table even when there are no pairs.
    placeholder = documents.sparkSession.sql("SELECT NULL, NULL")
    recall = (
        pairs.union(placeholder)
        .withColumn("n_tables", F.explode(F.sequence(F.lit(1), F.lit(tables))))
        .groupBy("n_tables")
        .agg(
            F.expr("count(distance) AS n_pairs"),
            F.expr("coalesce(sum(1 - pow(distance, n_tables)), 0) AS n_expected"),
            F.expr("count_if(found_by BETWEEN 1 AND n_tables) AS n_found"),
        )
    )
    if dense_group is None:
        return recall
    sums = (F.sum(name).alias(name) for name in recall.columns[1:])
    return (
        recall.union(_dense_group_recall(dense_group, signatures.frame, tables))
        .groupBy("n_tables")
        .agg(*sums)
    )


def _dense_group_recall(
    dense_group: Crowd, signatures: DataFrame, tables: int
) -> DataFrame:
    """Compute partial :func:`table_recall` counts for each tile of a dense group."""

    def compute_tile_recall(
        left: pa.RecordBatch, right: pa.RecordBatch, distances: np.ndarray
    ):
        # Each pair appears in both orders, so count only one of them.
        pair_mask = np.isfinite(distances) & np.less.outer(left["side"], right["side"])
        flat_hashes = (
            batch["signature"].flatten().to_numpy() for batch in (left, right)
        )
        left_hashes, right_hashes = (
            values.reshape(-1, tables) for values in flat_hashes
        )
        pair_distances = distances[pair_mask]
        missed_mask = pair_mask.copy()
        rows = []
        miss_probability = np.ones(len(pair_distances))
        for table in range(tables):
            missed_mask &= np.not_equal.outer(
                left_hashes[:, table], right_hashes[:, table]
            )
            miss_probability *= pair_distances
            miss_counts = miss_probability.sum(), np.count_nonzero(missed_mask)
            rows.append(
                (
                    np.int32(table + 1),
                    len(pair_distances),
                    *(len(pair_distances) - n for n in miss_counts),
                )
            )
        names = ["n_tables", "n_pairs", "n_expected", "n_found"]
        yield pa.record_batch([np.array(column) for column in zip(*rows)], names)

    schema = "n_tables int, n_pairs long, n_expected double, n_found long"
    return dense_group.reduce(signatures, signatures, compute_tile_recall, schema)


def bucket_load(
    documents: DataFrame,
    matching: MinHashMatching = MinHashMatching(),
    fullest: int = 3,
) -> DataFrame:
    """Return the top ``fullest`` buckets by size per language and table, with candidate pair counts.

    Reports two layouts with equal recall: one MinHash per table (``band_width`` 1), and the bands
    that :class:`MinHashMatching` uses. Pairs of distinct token sets are counted from bucket sizes
    and never materialized.
    """
    layouts = {1: matching.tables, matching.band_width: matching.bands}
    signatures = {
        f"width{width}": band_signatures(tables, width, matching.features)
        for width, tables in layouts.items()
    }
    map_entries = ", ".join(
        f"{width}, summary.width{width}.bucket" for width in layouts
    )
    summary = summarise_token_sets(
        "raw_text", ["language"], set_id=SET_ID, **signatures
    )
    table_key = ["language", "band_width", "table_no"]
    bucket_counts = scratch.checkpoint(
        documents.filter("language IS NOT NULL")
        .select("language", summary.alias("summary"))
        .distinct()
        .selectExpr("language", f"explode(map({map_entries})) AS (band_width, buckets)")
        .select(
            "language",
            "band_width",
            F.posexplode("buckets").alias("table_no", "bucket"),
        )
        .withColumn("table_no", F.col("table_no") + 1)
        .groupBy(*table_key, "bucket")
        .agg(F.count("*").alias("bucket_sets"))
        .withColumn("bucket_pairs", F.expr("bucket_sets * (bucket_sets - 1) div 2"))
    )
    totals = bucket_counts.groupBy(table_key).agg(
        F.sum("bucket_sets").alias("table_sets"),
        F.count("*").alias("table_buckets"),
        F.sum("bucket_pairs").alias("table_pairs"),
    )
    return (
        top_rows(bucket_counts, table_key, [F.desc("bucket_sets"), "bucket"], fullest)
        .select(*table_key, "rank", "bucket", "bucket_sets", "bucket_pairs")
        .join(totals, table_key)
    )
