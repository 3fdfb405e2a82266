"""From raw documents to a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last preserve the input schema, including extra columns. Null text is treated as empty,
ids may be null or duplicated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.llm import exact, mixing, plans, quality, simhash, tokenizer
from pagesieve.llm.rows import utf8_bytes
from pagesieve.session import get_session, apply_job_settings
from pagesieve.sources.tables import read_table, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty texts and those rejected by a classifier trained on the labels in ``sf_dir``."""
    return quality.filter_by_quality(
        docs, plans.train_quality_model(docs, sf_dir), plans.MIN_QUALITY
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact.drop_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    return simhash.drop_near_copies(docs, plans.NEAR_DEDUP_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its weight. Upsampled documents keep their ids."""
    return mixing.mix_sources(docs, plans.TRAINING_MIX)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``decodes_back`` round-trip flag."""
    encoded = tokenizer.round_trip(docs, plans.load_multilingual_tokenizer())
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decodes_back": F.col("decoded") == utf8_bytes("text"),
    }
    return encoded.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each result to shared scratch as Parquet."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        stage_dir = scratch.create_temp_folder(spark, name)
        with scratch.scope(), apply_job_settings(spark):
            docs = write_table(stage(spark, docs, sf_dir), stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the tokenised mix")
    options = parser.parse_args()
    run(get_session(), options.tables).write.parquet(options.output)
