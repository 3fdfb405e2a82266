"""Plans that run each operator on a full input table, replacing long outputs with digests."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.llm import (
    chunking,
    exact,
    mixing,
    neighbours,
    quality,
    repeats,
    secrets,
    simhash,
    tokenizer,
    warc,
)
from pagesieve.llm.crf import ChainModel
from pagesieve.llm.rows import text_or_empty
from pagesieve.llm.vocabulary import Vocabulary
from pagesieve.sources.tables import read_table

TRAINING_MIX = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
NEAR_DEDUP_CONFIG = simhash.SimHashConfig(shingle_words=3, max_distance=2, seed=42)
MIN_QUALITY = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def train_quality_model(documents: DataFrame, tables: str) -> ChainModel:
    """Train the quality model on the ``labels`` table, holding out 20% of the labels."""
    labels = read_table(documents.sparkSession, tables, "labels")
    return quality.train(documents, labels.filter(f"NOT {_HOLDOUT_PREDICATE}"))


def load_multilingual_tokenizer(folder: str | None = None) -> tokenizer.Tokenizer:
    """Load the tokenizer from ``RANK_FILE`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return tokenizer.Tokenizer(Vocabulary.read(path))


def suffix_array_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and report the result per document."""
    deduplicated = repeats.remove_repeated_substrings(
        _read_documents(spark, tables), min_bytes=200
    )
    return _build_removal_report(
        deduplicated, _sha256("kept_bytes").alias("kept_sha256")
    )


def chunk_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove previously seen content-defined chunks and report the result per document."""
    deduplicated = chunking.remove_repeated_chunks(_read_documents(spark, tables))
    return _build_removal_report(
        deduplicated, F.col("kept_bytes").cast("string").alias("text")
    )


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the member to keep."""
    digest = _sha256(exact.fold_case(text_or_empty("text")))
    marked = exact.mark_duplicates(
        _read_documents(spark, tables).withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DEDUP_SQL = """
    WITH hashed AS (
        SELECT doc_id, sha256(translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )) AS text_sha256
        FROM documents
    )
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, text_sha256
    FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""


def simhash_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    clusters = simhash.cluster_near_duplicates(
        _read_documents(spark, tables), NEAR_DEDUP_CONFIG
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    plan = mixing.plan_mix(_read_documents(spark, tables), TRAINING_MIX)
    return plan.selectExpr(
        "key.id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, tables, "embeddings")
    nearest = neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    )
    return nearest.selectExpr(
        "query_id", "rank", "neighbour_id AS vec_id", "distance AS score"
    )


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of the base kinds, and all spans."""
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(matches: Column | str) -> Column:
        spans = F.transform(
            matches, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return secrets.find_secrets(_read_documents(spark, tables)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenizer.round_trip(
        _read_documents(spark, tables), load_multilingual_tokenizer()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality score and whether it belongs to the holdout set."""
    documents = _read_documents(spark, tables)
    return quality.score_documents(
        documents, train_quality_model(documents, tables)
    ).select(
        "doc_id",
        F.expr(_HOLDOUT_PREDICATE).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    folder = scratch.create_temp_folder(spark, "archive")
    warc.write_archive(read_table(spark, tables, "pages", spread=True), folder)
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents", spread=True)


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def _build_removal_report(
    deduplicated: DataFrame, retained_content: Column
) -> DataFrame:
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        retained_content,
    )
