import random
from collections import Counter, defaultdict

import pytest

from pagesieve.llm import exact
from tests.helpers import to_multiset, get_physical_plan
from tests.llm import corpus

SHARED_PREFIX = "x" * exact.PREFIX_CHARS
LONG_TEXT = corpus.generate_prose(random.Random(0), 100_000)
ROWS = [
    (1, "Hello"),
    (2, "hELLO"),
    (3, "hello "),
    (4, "jello"),
    (5, None),
    (6, ""),
    (7, " "),
    (8, "Ärger Ab"),
    (9, "ärger ab"),
    (10, "Ärger aB"),
    (11, "K"),
    (12, "k"),
    (13, SHARED_PREFIX + "a"),
    (14, SHARED_PREFIX + "b"),
    (15, SHARED_PREFIX.upper() + "A"),
    (16, LONG_TEXT),
    (17, LONG_TEXT),
    (18, LONG_TEXT[:-1] + "#"),
    (19, "twice"),
    (19, "twice"),
    (19, "TWICE"),
    (19, "other text"),
    (None, "hello"),
    (None, "nameless"),
    (None, "Nameless"),
]


def group_duplicates(rows) -> dict[bytes, list]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append((doc_id, text))
    return groups


def compute_expected_marks(rows) -> Counter:
    marks = []
    for group in group_duplicates(rows).values():
        survivor_id = max(
            (doc_id for doc_id, _ in group if doc_id is not None), default=None
        )
        marks += [
            (doc_id, text, survivor_id, len(group), doc_id == survivor_id)
            for doc_id, text in group
        ]
    return to_multiset(marks)


def test_mark_duplicates_matches_brute_force_on_edge_cases(spark):
    assert to_multiset(
        exact.mark_duplicates(corpus.documents(spark, ROWS))
    ) == compute_expected_marks(ROWS)


def test_mark_duplicates_handles_hot_key_and_saturated_bitmap(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(exact, "BITMAP_WORDS", 1)
    rows = [(n, "Hot" if n % 3 == 0 else f"text {n % 400}") for n in range(600)]
    assert to_multiset(
        exact.mark_duplicates(corpus.documents(spark, rows))
    ) == compute_expected_marks(rows)


def test_hot_key_rows_are_spread_across_partitions(
    spark, no_broadcast, unmerged_tasks, monkeypatch
):
    # The limit is large enough to broadcast the hot key's entry, but not all entries.
    monkeypatch.setattr(exact.scratch, "MAX_BROADCAST_BYTES", 1000)
    rows = [(None, "hot")] * 300 + [(n, f"text {n % 400}") for n in range(600)]
    df = corpus.documents(spark, rows).selectExpr(
        "*", "map(1, 2) AS extra", "0 AS extra"
    )
    marked_df = exact.mark_duplicates(df).drop("extra")
    result = marked_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert to_multiset(row[:-1] for row in result) == compute_expected_marks(rows)
    assert max(Counter(row.task for row in result if row.text == "hot").values()) < 150


def test_only_duplicate_candidates_are_fully_hashed(spark, monkeypatch):
    saved_dfs, original_save = {}, exact.scratch.save
    monkeypatch.setattr(
        exact.scratch,
        "save",
        lambda *args: saved_dfs.setdefault(args[1], original_save(*args)),
    )
    rows = [(1, "same"), (2, "SAME"), (3, "four"), (4, "longer")]
    exact.mark_duplicates(corpus.documents(spark, rows))
    assert to_multiset(saved_dfs["hashes"].select("key.id")) == to_multiset(
        [(1,), (2,)]
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    df = corpus.with_conflicting_columns(corpus.documents(spark, ROWS))
    deduped_df = exact.drop_copies(df)
    assert deduped_df.columns == df.columns
    rows = deduped_df.collect()
    corpus.assert_conflicting_columns_preserved(rows)
    expected = {
        (survivor_id, (text or "").encode().lower())
        for _, text, survivor_id, *_ in compute_expected_marks(ROWS)
    }
    assert to_multiset(
        (row.doc_id, (row.text or "").encode().lower()) for row in rows
    ) == to_multiset(expected)


@pytest.mark.parametrize("operator", [exact.mark_duplicates, exact.drop_copies])
def test_uses_no_python_udfs_and_handles_empty_input(spark, operator):
    plan = get_physical_plan(
        operator(spark.range(9).selectExpr("id AS doc_id", "'a' AS text"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert operator(corpus.documents(spark, [])).count() == 0
