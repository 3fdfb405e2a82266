import random

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pagesieve.jobs.dedup import deduplicate_store, deduplicate_table, read_members
from pagesieve.operators import clusters
from pagesieve.operators.clusters import ColumnRoles
from pagesieve.operators.matching import JaccardMatching
from pagesieve.sources.store import read_store, write_store
from pagesieve.sources.tables import DOCUMENT_SCHEMA
from tests.helpers import (
    make_arrow_table,
    to_multiset,
    make_document_chain,
    make_document,
    frame,
    make_word_sequence,
)

DOCUMENTS = [
    *make_document_chain(3),
    make_document("far", make_word_sequence(7, 40, "c"), hours=9),
    *[make_document("copy", "uguale", "it", hours=n) for n in range(8)],
    make_document("other", "UGUALE", "it", hours=9),
]
EXPECTED_MEMBERS = [
    *[("de", f"c/00{n}", "c/000", 1) for n in range(3)],
    ("de", "far", "far", 1),
    ("it", "copy", "copy", 8),
    ("it", "other", "copy", 1),
]


def count_cluster_members(survivors_df):
    members_df = survivors_df.selectExpr(
        "language", "explode(all_urls) AS member", "url"
    )
    return members_df.groupBy(members_df.columns).count()


@pytest.fixture
def source(spark, tmp_path):
    write_store(frame(spark, DOCUMENTS), str(tmp_path / "source"))
    return tmp_path / "source"


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


def test_single_language_rerun_overwrites_only_its_partition(
    spark, source, target, messages
):
    deduplicate_store(spark, str(source), str(target))
    assert "Finished language de: 2 documents" in messages.text
    assert "Finished language it: 1 documents" in messages.text
    italian_mtimes = {
        file: file.stat().st_mtime_ns for file in target.glob("language=it/*")
    }

    result_df = deduplicate_store(
        spark, str(source), str(target), JaccardMatching(0.2), ["de"]
    )
    assert to_multiset(result_df.select("url", F.size("all_urls"))) == to_multiset(
        [("c/000", 4), ("copy", 9)]
    )
    assert {
        file: file.stat().st_mtime_ns for file in target.glob("language=it/*")
    } == italian_mtimes


def test_corrupt_files_are_logged_and_skipped_entirely(spark, source, target, messages):
    # Create two bad files: one is not Parquet, and the other is corrupt only in its last row group.
    (source / "language=de/junk.parquet").write_text("not Parquet")
    corrupt_path = source / "language=it/half.parquet"
    rows = [
        make_document(f"lost/{n}", random.Random(n).randbytes(40).hex())
        for n in range(200)
    ]
    table = make_arrow_table(rows, DOCUMENT_SCHEMA).drop_columns("language")
    pq.write_table(
        table,
        corrupt_path,
        row_group_size=100,
        compression="gzip",
        use_dictionary=False,
    )
    offset = pq.read_metadata(corrupt_path).row_group(1).column(1).data_page_offset
    with corrupt_path.open("r+b") as file:
        file.seek(offset + 1000)
        file.write(b"\xff" * 200)

    assert to_multiset(
        count_cluster_members(deduplicate_store(spark, str(source), str(target)))
    ) == to_multiset(EXPECTED_MEMBERS)
    skipped_files = [
        line.rpartition("/")[2]
        for line in messages.messages
        if line.startswith("Skipping")
    ]
    assert sorted(skipped_files) == ["half.parquet", "junk.parquet"]


def test_member_lists_are_complete_with_skewed_cluster(spark, target):
    df = spark.range(30_000).selectExpr(
        "id", "string(id * sign(id % 3)) AS body", "1 AS site"
    )
    roles = ColumnRoles(key="id", text="body", group="site", order=(), tie_break=())
    survivors_df = deduplicate_table(df, str(target), roles, columns=["id"])
    singletons = ((n, [n]) for n in range(30_000) if n % 3)
    assert to_multiset(survivors_df) == to_multiset(
        [(0, list(range(0, 30_000, 3))), *singletons]
    )


def test_cluster_over_row_size_limit_requires_members_table(
    spark, source, target, monkeypatch, no_broadcast
):
    monkeypatch.setattr(clusters, "MAX_ROW_BYTES", 100)
    with pytest.raises(SparkRuntimeException, match="cluster of copy do not fit"):
        deduplicate_store(spark, str(source), str(target))

    survivors_df = deduplicate_store(
        spark, str(source), str(target), members=f"{target}-members"
    )
    assert to_multiset(survivors_df.select("url")) == to_multiset(
        [("c/000",), ("far",), ("copy",)]
    )
    assert to_multiset(read_members(spark, f"{target}-members")) == to_multiset(
        EXPECTED_MEMBERS
    )


def test_full_rerun_raises_on_stale_language_partition(spark, source, target):
    existing_docs = [make_document("old", "alt"), make_document("vieux", "vieux", "fr")]
    write_store(frame(spark, existing_docs), str(target))
    with pytest.raises(FileExistsError, match=r"lacks: \['fr'\]"):
        deduplicate_store(spark, str(source), str(target))
    assert to_multiset(read_store(spark, str(target))) == to_multiset(existing_docs)


def test_rejects_overlapping_input_and_output_paths(spark, source):
    for target in (source, source / "inner", source.parent):
        with pytest.raises(ValueError, match="overlaps"):
            deduplicate_store(spark, str(source), str(target))


def test_deduplicates_with_custom_column_roles_and_task_retries(spark, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")

    rows = [
        (1, "a b", "x", 9),
        (2, "B A", "x", 3),
        (3, "a b", "y", 5),
        (4, "a b", None, 1),
    ]
    df = frame(spark, rows, "id int, body string, site string, age int")
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    roles = ColumnRoles(
        key="id", text="body", group="site", order=("age",), tie_break=()
    )
    survivors_df = deduplicate_table(flaky_df, str(target), roles)
    assert to_multiset(survivors_df) == to_multiset(
        [(*rows[1], [1, 2]), (*rows[2], [3])]
    )
