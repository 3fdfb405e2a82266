"""A quality classifier that scores each line in the context of its neighbours.

A conditional random field (CRF) labels each line of a document as good or bad. The document score
is the expected fraction of its bytes in good lines, so a navigation menu barely lowers an article's
score and one sentence of prose barely raises a low-quality page's. Scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesieve.functions import ragged
from pagesieve.llm import crf
from pagesieve.llm.line_features import N_FEATURES, extract_features, split_lines
from pagesieve.llm.rows import (
    utf8_bytes,
    limit_arrow_batch_bytes,
    unused_column_name,
    text_or_empty,
)

_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the quality model.

    Training uses a deterministic random sample of at most ``max_documents`` labels and skips
    documents with more than ``max_lines`` lines. These limits do not apply to scoring.
    """

    max_documents: int = 6000
    max_lines: int = 256
    penalty: float = 1e-4
    steps: int = 60
    seed: int = 0


def train(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> crf.ChainModel:
    """Fit a model to the documents that ``labels`` marks as good (1) or bad (0).

    Lines inherit their document's label. Documents are concatenated in pairs, since the training
    sequences would otherwise contain no label transitions. Null ids and other label values are
    ignored, and an id with both labels is treated as bad. With no training data, the model scores
    every line 0.5.
    """
    sample_key = F.xxhash64(F.lit(settings.seed), "id")
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .orderBy(sample_key, "id")
        .limit(settings.max_documents)
    )
    is_short = F.regexp_count("text", F.lit("\n")) < settings.max_lines
    text_bytes = F.when(is_short, utf8_bytes("text")).otherwise(b"")
    sample = (
        limit_arrow_batch_bytes(documents)
        .select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .select("id", "label", _features(text_bytes).alias("features"))
        # Ids may be duplicated, so reapply the limit after the join.
        .orderBy(sample_key, "id", "features")
        .limit(settings.max_documents)
        .toArrow()
        .drop_null()
    )
    if not sample.num_rows:
        zeros = np.zeros((3, N_FEATURES))
        return crf.ChainModel(zeros[0], zeros[0] + 1, zeros, 0.0, np.zeros((2, 2)))

    features = sample["features"].combine_chunks()
    n_lines = features.value_lengths().to_numpy() // N_FEATURES
    return crf.fit(
        features.flatten().to_numpy().reshape(-1, N_FEATURES).astype(np.float64),
        np.add.reduceat(n_lines, np.arange(0, len(n_lines), 2)),
        np.repeat(sample["label"].to_numpy(), n_lines),
        settings.penalty,
        settings.steps,
    )


def score_documents(
    documents: DataFrame, model: crf.ChainModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``line_scores``, each line's probability of being good.

    Null, empty and newline-only texts score 0. Only the text column is read, and duplicate rows get
    the same result.
    """
    temp_column = unused_column_name(documents, "assessment")
    scored = limit_arrow_batch_bytes(documents).withColumn(
        temp_column, _quality_scores(utf8_bytes(text_column), model)
    )
    fields = {field: F.col(temp_column)[field] for field in ("score", "line_scores")}
    return scored.withColumns(fields).drop(temp_column)


def filter_by_quality(
    documents: DataFrame,
    model: crf.ChainModel,
    threshold: float,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents, unchanged, that :func:`score_documents` scores >= ``threshold``."""
    score = _quality_scores(utf8_bytes(text_column), model)["score"]
    return limit_arrow_batch_bytes(documents).filter(score >= threshold)


def _features(text_bytes: Column) -> Column:
    """Return a text's line features as a flat array, or null if the text is empty."""

    @F.arrow_udf("array<float>")
    def extract_line_features(texts: pa.Array) -> pa.Array:
        lines = split_lines(texts)
        features = np.concatenate(list(extract_features(lines)))
        feature_lists = ragged.to_list_array(
            features.ravel(), lines.per_text * N_FEATURES
        )
        return feature_lists.take(
            pa.array(np.arange(len(feature_lists)), mask=ragged.byte_sizes(texts) == 0)
        )

    return extract_line_features(text_bytes)


def _quality_scores(text_bytes: Column, model: crf.ChainModel) -> Column:
    @F.arrow_udf("score double, line_scores array<float>")
    def score_texts(texts: pa.Array) -> pa.Array:
        blocks = ragged.blocks(ragged.byte_sizes(texts), _BLOCK_BYTES)
        return pa.concat_arrays([_score_block(texts[block], model) for block in blocks])

    return score_texts(text_bytes)


def _score_block(texts: pa.Array, model: crf.ChainModel) -> pa.Array:
    lines = split_lines(texts)
    line_scores = model.marginals(
        np.concatenate(list(map(model.votes, extract_features(lines)))), lines.per_text
    )
    offsets = ragged.row_offsets(lines.per_text)
    good_bytes, total_bytes = (
        np.add.reduceat(s, offsets) for s in (line_scores * lines.sizes, lines.sizes)
    )
    fields = [
        good_bytes / np.maximum(total_bytes, 1),
        ragged.to_list_array(line_scores.astype(np.float32), lines.per_text),
    ]
    return pa.StructArray.from_arrays(fields, ["score", "line_scores"])
