import random

import pyarrow.parquet as pq
import pytest

from pagesieve.sources.store import read_store, read_store_batch, write_store
from pagesieve.sources.tables import DOCUMENT_SCHEMA, read_table, write_table
from tests.helpers import (
    make_arrow_table,
    to_multiset,
    make_document,
    frame,
    get_physical_plan,
)

ROWS = [
    make_document("a", "eins"),
    make_document("b", None, "it"),
    make_document("c", "", None),
]


def test_store_is_gzip_parquet_partitioned_by_language(spark, tmp_path):
    write_store(frame(spark, ROWS), str(tmp_path))
    (file,) = tmp_path.glob("language=de/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "GZIP"
    assert to_multiset(read_store(spark, str(tmp_path))) == to_multiset(ROWS)


def test_language_filter_prunes_other_partitions(spark, tmp_path):
    write_store(frame(spark, ROWS), str(tmp_path))
    (tmp_path / "language=it/broken.parquet").write_text("made up: not Parquet")
    assert to_multiset(
        read_store(spark, str(tmp_path), languages=["de"])
    ) == to_multiset(ROWS[:1])
    assert read_store(spark, str(tmp_path), languages=["DE"]).isEmpty()


def test_replayed_batch_overwrites_only_its_own_rows(spark, tmp_path):
    for batch_id, rows in [(0, ROWS), (1, ROWS[:1]), (1, ROWS[:1]), (2, [])]:
        write_store(frame(spark, rows), str(tmp_path), batch_id)
    assert to_multiset(read_store(spark, str(tmp_path))) == to_multiset(
        [*ROWS, ROWS[0]]
    )
    assert to_multiset(read_store_batch(spark, str(tmp_path), 0)) == to_multiset(ROWS)
    assert read_store_batch(spark, str(tmp_path), 2).isEmpty()


def test_read_store_returns_empty_if_missing_and_rejects_non_store_table(
    spark, tmp_path
):
    assert read_store(spark, str(tmp_path / "missing")).isEmpty()
    write_table(frame(spark, ROWS), str(tmp_path))
    with pytest.raises(ValueError, match="not a store"):
        read_store(spark, str(tmp_path))


@pytest.mark.parametrize("row_groups, shuffled", [(1, True), (10, False)])
def test_read_table_repartitions_only_with_too_few_row_groups(
    spark, tmp_path, row_groups, shuffled
):
    rows = [
        make_document(str(n), random.Random(n).randbytes(2000).hex())
        for n in range(500)
    ]
    table = make_arrow_table(rows, DOCUMENT_SCHEMA)
    pq.write_table(
        table, tmp_path / "stored_docs.parquet", row_group_size=500 // row_groups
    )
    result_df = read_table(spark, str(tmp_path), "stored_docs", spread=True)
    assert ("Exchange" in get_physical_plan(result_df)) == shuffled
    assert to_multiset(result_df) == to_multiset(rows)


def test_write_table_overwrites_existing_table_but_not_unrelated_files(spark, tmp_path):
    write_table(frame(spark, ROWS), str(tmp_path))
    assert to_multiset(
        write_table(frame(spark, ROWS[:1]), str(tmp_path))
    ) == to_multiset(ROWS[:1])

    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep me")
    for path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError):
            write_table(frame(spark, ROWS), str(path))
    assert notes_file.read_text() == "keep me"
