"""Token feature hashing with Spark ML's HashingTF (MurmurHash3, seed 42)."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesieve.functions.text import tokens
from pagesieve.operators.matching import DEFAULT_FEATURES

FEATURE_COUNTS = (65_536, 262_144, 1_048_576, 4_194_304)


def with_term_vectors(
    documents: DataFrame, n_features: int = DEFAULT_FEATURES
) -> DataFrame:
    """Add each document's sparse term-frequency vector as ascending ``buckets`` and their ``counts``."""
    return _with_hashed_vector(
        documents.withColumn("_terms", tokens("raw_text")), n_features
    ).select(
        *documents.columns,
        F.col("_vector.indices").alias("buckets"),
        F.col("_vector.values").cast("array<bigint>").alias("counts"),
    )


def collision_report(
    documents: DataFrame, feature_counts: Sequence[int] = FEATURE_COUNTS
) -> DataFrame:
    """Report hash collisions among distinct tokens for each language and vector size.

    Tokens are hashed once at the largest size, which must be a multiple of the others. Hashes that
    collide at any size are then equal modulo the GCD of the sizes, so one shuffle covers them all.
    """
    max_features = max(feature_counts)
    if any(max_features % count for count in feature_counts):
        raise ValueError("every feature count must divide the largest")
    vocabulary = (
        documents.filter("language IS NOT NULL")
        .select("language", F.explode(tokens("raw_text")).alias("token"))
        .distinct()
    )
    return (
        _with_hashed_vector(
            vocabulary.withColumn("_terms", F.array("token")), max_features
        )
        .selectExpr("language", "explode(_vector.indices) AS bucket")
        .withColumn("residue", F.col("bucket") % math.gcd(*feature_counts))
        .repartition("language", "residue")
        .withColumn("n_features", F.explode(F.lit(list(feature_counts))))
        .groupBy("language", "residue", "n_features", F.expr("bucket % n_features"))
        .agg(F.count("*").alias("load"))
        .groupBy("language", "n_features")
        .agg(
            F.expr("sum(load) AS n_tokens"),
            F.expr("count(*) AS n_buckets"),
            F.expr("sum(if(load > 1, load, 0)) AS n_colliding"),
            F.expr("max(load) AS max_load"),
        )
    )


def _with_hashed_vector(df: DataFrame, n_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=n_features, inputCol="_terms", outputCol="_vector"
    )
    return hashing_tf.transform(df).withColumn("_vector", F.unwrap_udt("_vector"))
