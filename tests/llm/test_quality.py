import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from pagesieve.llm import crf, quality
from tests.helpers import frame
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, quality int"


def page(rng: random.Random, is_high_quality: bool) -> str:
    generate_line = (
        corpus.generate_prose if is_high_quality else corpus.generate_corrupted_text
    )
    return "\n".join(
        generate_line(rng, rng.randint(8, 60)) for _ in range(rng.randint(1, 6))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    labels = [(n, int(n % 4 > 0)) for n in range(300)]
    rows = [(n, page(rng, label)) for n, label in labels] + [
        (300, None),
        (None, "x"),
        (301, "y"),
    ]
    labels += [(300, 1), (None, 0), (301, None), (1, 1)]
    return quality.train(
        corpus.documents(spark, rows), frame(spark, labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("stretch", [1, 2, 4, 100])
def test_forward_backward_matches_exhaustive_enumeration(monkeypatch, stretch):
    monkeypatch.setattr(crf, "STRETCH_ITEMS", stretch)
    rng = np.random.default_rng(0)
    lengths = np.array([1, 6, 2])
    scores = 3 * rng.normal(size=9)
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for chain_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(chain_scores))))
        weights = np.exp(
            paths @ chain_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ paths / weights.sum())
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = crf.forward_backward(scores, transitions, lengths)
    assert posterior.items[1] == pytest.approx(marginals)
    assert posterior.transitions == pytest.approx(transition_counts)
    assert posterior.log_partition == pytest.approx(log_partition)
    model = crf.ChainModel(
        np.zeros(1), np.full(1, 10), np.array([[0], [10], [0]]), 0, transitions
    )
    assert model.marginals(model.votes(scores[:, None]), lengths) == pytest.approx(
        marginals
    )


def test_neighbour_features_do_not_cross_chain_boundaries():
    weights = np.array([[1], [0.1], [0.01]])
    model = crf.ChainModel(np.zeros(1), np.ones(1), weights, -2, np.zeros((2, 2)))
    marginals = model.marginals(
        model.votes(np.array([[1], [2], [3], [4]])), np.array([3, 1])
    )
    assert np.log(marginals / (1 - marginals)) + 2 == pytest.approx(
        [1.12, 1.23, 2.33, 4.44]
    )


def test_scoring_many_lines_uses_bounded_memory(model):
    texts = pa.array([b"a\n" * 500_000])
    assert (
        corpus.measure_peak_memory(quality._score_block, texts, model)
        < 60 * texts.nbytes
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(10)
    docs_df = corpus.documents(spark, [(n, page(rng, n < 100)) for n in range(200)])
    result = quality.filter_by_quality(
        corpus.with_conflicting_columns(docs_df), model, 0.3
    ).collect()
    corpus.assert_conflicting_columns_preserved(result)
    assert {row.doc_id for row in result} == set(range(100))


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = random.Random(11)
    lines = [corpus.generate_prose(rng, 90) for _ in range(4)] + [
        corpus.generate_corrupted_text(rng, 20) for _ in range(4)
    ]
    [row] = quality.score_documents(
        corpus.documents(spark, [(0, "\n".join(lines))]), model
    ).collect()
    assert [score > 0.5 for score in row.line_scores] == [True] * 4 + [False] * 4
    byte_lengths = [len(line.encode()) for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=byte_lengths))


def test_edge_case_rows_get_valid_scores(spark, model):
    line = corpus.generate_prose(random.Random(12), 12)
    rows = [
        (0, None),
        (1, ""),
        (2, "\n\n"),
        (3, " "),
        (4, f"{line}\n" * 30_000),
        (None, line),
    ]
    result = quality.score_documents(corpus.documents(spark, rows * 2), model).select(
        "doc_id", "score"
    )
    scores = dict(distinct_rows := set(map(tuple, result.collect())))
    assert len(distinct_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[2] == 0 and scores[4] > 0.5
    assert quality.score_documents(corpus.documents(spark, []), model).collect() == []


def test_training_sample_is_capped_and_may_be_empty(spark, monkeypatch):
    docs_df = corpus.documents(spark, [(n % 50, "One line.") for n in range(100)])
    untrained_model = quality.train(docs_df, frame(spark, [], LABELS_SCHEMA))
    assert quality.score_documents(docs_df, untrained_model).first().score == 0.5
    monkeypatch.setattr(crf, "fit", lambda features, *_: len(features))
    labels_df = frame(spark, [(n, 1) for n in range(50)], LABELS_SCHEMA)
    assert (
        quality.train(docs_df, labels_df, quality.TrainingConfig(max_documents=7)) == 7
    )
