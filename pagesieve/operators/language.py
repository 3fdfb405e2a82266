"""Language identification with character-trigram profiles (based on Cavnar and Trenkle, 1994).

A language's profile is the set of its most frequent trigrams. A text is assigned the language whose
profile matches the most trigram occurrences, with ties broken by smallest label. The language is
null if the text is blank or matches no profile.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.hashing import digest, group_hash
from pagesieve.functions.text import is_blank, lower_batch
from pagesieve.functions.trigrams import partial_counts, trigram_codes, trigram_text
from pagesieve.functions.votes import VoteTable
from pagesieve.operators.skew import lookup_join, top_rows

PROFILE_SIZE = 300
PROFILE_SCHEMA = "language string, rank int, trigram string, n bigint"

# Profiles up to this many rows (500 languages) ship in the UDF closure; larger ones use a join.
MAX_SHIPPED_TRIGRAMS = 150_000


class LanguageDetector(Protocol):
    def label(self, pages: DataFrame) -> DataFrame:
        """Add the ``language`` of each ``raw_text``; null if it is blank or none is detected."""


def train_profiles(samples: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Return the ``size`` most frequent trigrams per language in ``samples(language, sample_text)``."""
    return _top_trigrams(
        _count_trigrams(_filter_usable_samples(samples), ["language"]),
        ["language"],
        size,
    )


@dataclass(frozen=True)
class ProfileDetector:
    """Language detector backed by trained trigram profiles. Usually requires no shuffle.

    A page is scored only against profiles with the same values in the ``within`` columns.
    """

    profiles: DataFrame
    within: Sequence[str]
    shipped: pa.Table | None

    @classmethod
    def of(cls, profiles: DataFrame, within: Sequence[str] = ()) -> "ProfileDetector":
        profiles = profiles.select(
            group_hash(within).alias("model"), "language", "trigram"
        )
        entries = profiles.limit(MAX_SHIPPED_TRIGRAMS + 1).toArrow()
        return cls(
            profiles,
            within,
            entries if 0 < len(entries) <= MAX_SHIPPED_TRIGRAMS else None,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProfileDetector":
        return cls.of(spark.read.schema(PROFILE_SCHEMA).parquet(path))

    def label(self, pages: DataFrame) -> DataFrame:
        return self.score(pages).drop("n_trigrams", "n_hits")

    def score(self, pages: DataFrame) -> DataFrame:
        """Like :meth:`label`, but add matched (``n_hits``) and total (``n_trigrams``) counts."""
        passthrough_columns = [
            column for column in pages.columns if column != "language"
        ]
        text = F.when(~is_blank("raw_text"), F.make_valid_utf8("raw_text"))
        model = group_hash(self.within)
        if self.shipped is None:
            scored = _score_by_join(
                pages.select(passthrough_columns), text, model, self.profiles
            )
        else:
            scored = pages.withColumn(
                "_score", _best_profile(text, model, self.shipped)
            )
        return scored.select(*passthrough_columns, "_score.*")


def cross_validate(
    samples: DataFrame, n_folds: int = 5, size: int = PROFILE_SIZE
) -> DataFrame:
    """Label every usable sample with profiles trained on the other folds only.

    Adds ``fold``, ``predicted`` and ``correct``. Folds are assigned by text hash, so duplicate
    texts cannot leak between training and validation. Trigrams are counted once; each model sums
    the counts of its training folds.
    """
    fold = F.pmod(F.xxhash64("sample_text"), F.lit(n_folds)).cast("int")
    samples_with_fold = _filter_usable_samples(samples).withColumn("fold", fold)
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(n_folds - 1)), F.col("fold")
    )
    keys = ["fold", "language"]
    counts = (
        _count_trigrams(samples_with_fold, keys)
        .withColumn("fold", F.explode(other_folds))
        .groupBy(*keys, "code")
        .agg(F.sum("n").alias("n"))
    )
    detector = ProfileDetector.of(_top_trigrams(counts, keys, size), within=["fold"])
    pages = samples_with_fold.withColumnsRenamed(
        {"sample_text": "raw_text", "language": "_label"}
    )
    return (
        detector.label(pages)
        .toDF(*samples_with_fold.columns, "predicted")
        .withColumn("correct", F.expr("predicted <=> language"))
    )


def precision_and_recall(predictions: DataFrame) -> DataFrame:
    """Compute per-language precision and recall from the output of :func:`cross_validate`."""
    return (
        predictions.selectExpr(
            "stack(2, language, true, predicted, false) AS (language, is_label)",
            "correct",
        )
        .filter("language IS NOT NULL")
        .groupBy("language")
        .agg(
            F.expr("count_if(is_label) AS n_samples"),
            F.expr("count_if(NOT is_label) AS n_predicted"),
            F.expr("count_if(is_label AND correct) AS n_correct"),
        )
        .withColumn("precision", F.try_divide("n_correct", "n_predicted"))
        .withColumn("recall", F.try_divide("n_correct", "n_samples"))
    )


def _filter_usable_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("language").isNotNull() & ~is_blank("sample_text"))


def _count_trigrams(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = partial_counts(samples, "sample_text", keys)
    return counts.groupBy(*keys, "code").agg(F.sum("n").alias("n"))


def _top_trigrams(counts: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    top = top_rows(counts, keys, [F.desc("n"), "code"], size)
    return top.select(*keys, "rank", trigram_text("code").alias("trigram"), "n")


def _best_profile(text: Column, model: Column, profiles: pa.Table) -> Column:
    labels = pc.unique(profiles["language"]).sort()
    codes = trigram_codes(profiles["trigram"].combine_chunks())[0][::3]
    label_indices = pc.index_in(profiles["language"], labels).to_numpy()
    model_ids = profiles["model"].to_numpy()
    vote_tables = {
        model_id: VoteTable(
            codes[model_ids == model_id],
            label_indices[model_ids == model_id],
            len(labels),
        )
        for model_id in np.unique(model_ids)
    }

    @F.arrow_udf("struct<language: string, n_trigrams: bigint, n_hits: bigint>")
    def best_profile(texts: pa.Array, models: pa.Array) -> pa.Array:
        best_label, lengths, n_hits = np.zeros((3, len(texts)), np.int64)
        for model_id, table in vote_tables.items():
            rows = np.flatnonzero(models.to_numpy() == model_id)
            lowercased = lower_batch(texts.take(rows))
            for block in table.blocks(lowercased):
                block_codes, sizes = trigram_codes(lowercased[block])
                hits = table.count(block_codes, sizes)
                indices = rows[block]
                best_label[indices], lengths[indices], n_hits[indices] = (
                    hits.argmax(axis=1),
                    sizes,
                    hits.max(axis=1),
                )
        scores = {
            "language": labels.take(pa.array(best_label, mask=n_hits == 0)),
            "n_trigrams": np.maximum(lengths - 2, 0),
            "n_hits": n_hits,
        }
        return pa.record_batch(scores).to_struct_array()

    return best_profile(text, model)


def _score_by_join(
    pages: DataFrame, text: Column, model: Column, profiles: DataFrame
) -> DataFrame:
    """Add the same ``_score`` as :func:`_best_profile` using a join, for profiles of any size."""
    keyed = pages.withColumns({"_text": text, "_model": model})
    keyed = keyed.withColumn("_text_id", digest("_text", "_model"))
    entries = partial_counts(profiles, "trigram", ["model", "language"])
    entries = scratch.checkpoint_with_metrics(
        entries.selectExpr("model AS _model", "code", "language")
    )
    texts = keyed.select("_text_id", "_model", "_text").distinct()
    best_matches = scratch.checkpoint_with_metrics(
        partial_counts(texts, "_text", ["_text_id", "_model"])
        .transform(lookup_join, entries, ["_model", "code"])
        .groupBy("_text_id", "language")
        .agg(F.sum("n").alias("n_hits"))
        .groupBy("_text_id")
        .agg(
            F.expr(
                "min_by(struct(language, n_hits), struct(-n_hits, language)) AS _best"
            )
        )
    )
    score = F.struct(
        "_best.language",
        F.expr("greatest(char_length(lower(_text)) - 2L, 0L) AS n_trigrams"),
        F.expr("coalesce(_best.n_hits, 0L) AS n_hits"),
    )
    return lookup_join(keyed, best_matches, "_text_id", "left").withColumn(
        "_score", score
    )
