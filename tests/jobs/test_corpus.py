import random
from collections import Counter

import pytest

from pagesieve.jobs.corpus import IncrementalCorpus
from pagesieve.operators.matching import JaccardMatching
from pagesieve.sources import state
from tests import brute_force
from tests.helpers import (
    to_multiset,
    make_document_chain,
    make_document,
    frame,
    make_near_duplicates,
)


def assert_matches_full_recompute(corpus, documents):
    clusters = brute_force.clusters(documents)
    survivors_df = corpus.survivors()
    assert to_multiset(survivors_df.drop("cluster")) == to_multiset(
        (*rows[0], len(rows), len(hops)) for rows, hops in clusters
    )
    members_df = corpus.members().join(
        survivors_df.selectExpr("cluster", "url AS survivor"), "cluster"
    )
    expected = Counter(
        (row.language, row.url, rows[0].url) for rows, _ in clusters for row in rows
    )
    assert to_multiset(
        members_df.select("language", "url", "survivor", "n_rows")
    ) == to_multiset((*member, n_rows) for member, n_rows in expected.items())


def test_late_arriving_documents_merge_clusters_across_batches(
    spark, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr(state, "ROLL_UP", 2)
    chain = make_document_chain(8)
    near_duplicates = make_near_duplicates(seed=4, families=8, members=8)
    # Non-adjacent documents arrive first, then those that link them into two clusters,
    # then the one that connects both clusters, and finally the earliest document.
    batch_indices = [(1, 3, 5, 7, 7, 7), (2, 6), (4,), (0, 3)]
    corpus, ingested = IncrementalCorpus(spark, str(tmp_path)), []
    for batch_id, indices in enumerate(batch_indices):
        batch = [chain[i] for i in indices] + near_duplicates[batch_id::4]
        corpus.merge(frame(spark, batch), batch_id)
        ingested += batch
        assert_matches_full_recompute(corpus, ingested)
    token_sets = {
        (row.language, frozenset(brute_force.tokens(row.raw_text))) for row in ingested
    }
    assert spark.read.parquet(f"{tmp_path}/sets/versions-1-4").count() == len(
        token_sets
    )


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    first_batch = [
        make_document("a", "one", hours=5),
        make_document("b", "two", hours=6),
    ]
    second_batch = [make_document("a", "two", hours=1)]
    corpus = IncrementalCorpus(spark, str(tmp_path))
    corpus.merge(frame(spark, first_batch), "first")

    def failing_commit(commit_log, batch):
        raise ConnectionError("a made-up crash just before the commit")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(state.CommitLog, "commit", failing_commit)
        corpus.merge(frame(spark, second_batch), "second")
    assert_matches_full_recompute(corpus, first_batch)

    reopened = IncrementalCorpus(spark, str(tmp_path))
    for _ in range(2):
        reopened.merge(frame(spark, second_batch), "second")
    assert reopened.version == 2
    assert_matches_full_recompute(reopened, first_batch + second_batch)
    assert to_multiset(reopened.growth(since=1)) == to_multiset([("de", "a", 3, 1, 2)])


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_merge_and_export_do_not_shuffle_unique_documents(spark, tmp_path):
    # Use random hex tokens so that compression cannot hide shuffled text.
    rng = random.Random(1)
    unique_docs = [
        make_document(f"lone/{n}", rng.randbytes(20_000).hex(" ", 20))
        for n in range(40)
    ]
    tied_docs = [make_document("tied", text) for text in ("b", "a", "a")] + [
        make_document("late", "a", hours=1)
    ]
    corpus = IncrementalCorpus(spark, str(tmp_path / "corpus"))
    bytes_before = get_shuffle_write_bytes(spark)

    corpus.merge(frame(spark, unique_docs + tied_docs), "first")
    exported_df = corpus.export(str(tmp_path / "export"))

    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < sum(len(row.raw_text) for row in unique_docs) / 4
    )
    assert to_multiset(exported_df) == to_multiset(
        [
            *((*row, [row.url]) for row in unique_docs),
            (*tied_docs[1], ["late", "tied", "tied", "tied"]),
        ]
    )


def test_reopening_corpus_with_different_threshold_raises(spark, tmp_path):
    IncrementalCorpus(spark, str(tmp_path), JaccardMatching(0.2))
    with pytest.raises(ValueError, match="another matching"):
        IncrementalCorpus(spark, str(tmp_path))
