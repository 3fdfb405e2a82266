"""Tests for the ingestion jobs. All archives are synthetic, and one is deliberately truncated."""

import json

import pytest

from pagesieve.jobs import archives, languages, manifest, outputs
from pagesieve.jobs.ingest import IngestJob
from pagesieve.sources.lines import read_lines
from tests.helpers import (
    make_archive,
    to_multiset,
    make_files_df,
    frame,
    make_warc_record,
)
from tests.odd_tables import GERMAN, GREEK, ITALIAN

VALID_ARCHIVE = make_archive(
    make_warc_record("de", GERMAN.encode()),
    make_warc_record("el", GREEK.encode()),
    make_warc_record("blank", b""),
    make_warc_record(None),
)
LATE_ARCHIVE = make_archive(make_warc_record("it", ITALIAN.encode()))
FILES = {"in/good.wet.gz": VALID_ARCHIVE, "in/later.wet.gz": LATE_ARCHIVE[:-5]}


def make_lines_df(spark, *lines):
    return frame(spark, [(line,) for line in lines], "line string")


def test_backfill_rerun_ingests_only_new_archives(spark, tmp_path, detector, messages):
    job = IngestJob(spark, str(tmp_path), detector)
    job.backfill(make_files_df(spark, FILES))
    assert (
        "3 rows from 1 archives; 1 invalid archives and 1 bad records" in messages.text
    )
    assert messages.records[-1].levelname == "WARNING"
    count_records = [json.loads(row.line) for row in job.count_lines().collect()]
    assert {record.get("language"): record["count"] for record in count_records} == {
        "de": 1,
        "el": 1,
        None: 1,
    }
    valid_entry, corrupt_entry = job.ledger().orderBy("file_path").collect()
    assert [error.reason for error in valid_entry.faults] == ["no_url"]
    assert corrupt_entry.damaged_content == LATE_ARCHIVE[:-5]

    for _ in range(2):
        job.backfill(make_files_df(spark, {**FILES, "in/later.wet.gz": LATE_ARCHIVE}))
    assert to_multiset(job.documents().select("url", "language")) == to_multiset(
        [("de", "de"), ("it", "it")]
    )
    assert job.count_lines().count() == 4
    assert to_multiset(job.disposable_archives()) == to_multiset(
        (path,) for path in FILES
    )


def test_backfill_ingests_in_batches_with_running_statistics(spark, tmp_path, detector):
    job = IngestJob(spark, str(tmp_path), detector, languages=None, statistics=True)
    job.backfill(
        make_files_df(spark, {f"{n}.wet.gz": VALID_ARCHIVE for n in range(8)}),
        batch_size=4,
    )
    assert to_multiset(job.ledger().select("batch_id")).keys() == {(-1,), (-2,)}
    assert to_multiset(job.totals()) == to_multiset([("de", 8), ("el", 8), (None, 8)])
    token_counts = [
        ("de", len(GERMAN.split())),
        ("el", len(GREEK.split())),
        ("blank", 1),
    ]
    assert to_multiset(job.documents().select("url", "token_count")) == to_multiset(
        token_counts * 8
    )


def test_chunk_is_logged_once_and_only_after_pages_are_written(
    spark, tmp_path, monkeypatch
):
    manifest_df = make_lines_df(
        spark, "c/good.wet.gz", "mirror/good.wet.gz", "c/later.wet.gz", "c/gone.wet.gz"
    )
    log_dir = str(tmp_path / "log")
    job = IngestJob(spark, str(tmp_path / "output"))

    def run_ingest():
        fetcher = manifest.make_table_fetcher(make_files_df(spark, FILES))
        return to_multiset(manifest.ingest_manifest(manifest_df, log_dir, fetcher, job))

    def failing_log_chunks(names_df, directory):
        raise ConnectionError("a made-up crash between storing and logging")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(manifest, "log_chunks", failing_log_chunks)
        run_ingest()
    assert job.pages().count() == 3
    assert read_lines(spark, log_dir, missing_ok=True).isEmpty()

    failed_chunks = [
        ("later.wet.gz", "invalid", 0, False),
        ("gone.wet.gz", "missing", 0, False),
    ]
    assert run_ingest() == to_multiset(
        [("good.wet.gz", "ingested", 3, True), *failed_chunks]
    )
    assert run_ingest() == to_multiset(failed_chunks)
    assert job.pages().count() == 3
    assert to_multiset(read_lines(spark, log_dir)) == to_multiset([("good.wet.gz",)])


def test_interrupted_batch_is_retried_first(spark, tmp_path, detector, monkeypatch):
    files = {f"{n}.wet.gz": LATE_ARCHIVE for n in range(3)}
    job = IngestJob(spark, str(tmp_path / "output"), detector)

    def failing_write_ledger(*args):
        raise ConnectionError("a made-up crash between the store and the ledger")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(IngestJob, "_write_ledger", failing_write_ledger)
        job.backfill(
            make_files_df(spark, {"a.wet.gz": VALID_ARCHIVE, "b.wet.gz": VALID_ARCHIVE})
        )

    files |= {"a.wet.gz": VALID_ARCHIVE, "b.wet.gz": VALID_ARCHIVE}
    fetcher = manifest.make_table_fetcher(make_files_df(spark, files))
    manifest.ingest_manifest(
        make_lines_df(spark, *files), f"{tmp_path}/log", fetcher, job, batch_size=2
    )
    assert to_multiset(job.documents().select("file_path")) == to_multiset(
        (name,) for name in files
    )
    assert job.documents_of(-1).filter("language = 'de'").count() == 2


def test_log_chunks_appends_only_new_names(spark, tmp_path):
    names_df = frame(spark, [("a",), ("a",), ("b ",)], "chunk_name string")
    assert to_multiset(manifest.log_chunks(names_df, str(tmp_path))) == to_multiset(
        [("a",), ("b ",)]
    )
    assert manifest.log_chunks(names_df, str(tmp_path)).isEmpty()
    assert read_lines(spark, str(tmp_path)).count() == 2


def test_all_chunks_are_pending_when_log_is_missing(spark, tmp_path, messages):
    pending_df = manifest.get_pending_chunks(
        make_lines_df(spark, "x/a", ""), str(tmp_path / "none"), "base/"
    )
    assert to_multiset(pending_df) == to_multiset([("x/a", "a", "base/x/a")])
    assert "1 manifest lines are outstanding" in messages.text


def test_validation_lists_archives_to_refetch(spark, tmp_path, messages):
    archives.validate(make_files_df(spark, FILES), str(tmp_path))
    assert to_multiset(read_lines(spark, str(tmp_path / "refetch"))) == to_multiset(
        [("in/later.wet.gz",)]
    )
    assert "2 archives, 1 of them damaged" in messages.text


def test_invalid_count_lines_are_quarantined(spark, tmp_path, messages):
    totals_df = outputs.sum_counts(
        make_lines_df(spark, '{"count":2}', '{"count":3}', '{"cou'), str(tmp_path)
    )
    assert to_multiset(totals_df) == to_multiset([(None, 5, 2)])
    assert to_multiset(spark.read.parquet(str(tmp_path / "invalid"))) == to_multiset(
        [('{"cou',)]
    )
    assert "1 invalid count lines" in messages.text


def test_restart_reuses_existing_language_profiles(spark, tmp_path):
    for label in ("first", "second"):
        samples_df = frame(
            spark, [(label, GERMAN)], "language string, sample_text string"
        )
        detector = languages.train_if_missing(samples_df, str(tmp_path))
    labelled_df = detector.label(frame(spark, [(GERMAN,)], "raw_text string"))
    assert labelled_df.first().language == "first"
