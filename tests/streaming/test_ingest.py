"""Streaming ingestion tests using synthetic archives, some of them deliberately corrupt."""

import os
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from pagesieve.jobs import manifest as manifest_jobs
from pagesieve.jobs.ingest import IngestJob
from pagesieve.jobs.manifest import make_table_fetcher
from pagesieve.plans.ingest import stop_before_commit
from pagesieve.sources.lines import append_lines, read_lines
from pagesieve.sources.staging import StagingFolder
from pagesieve.streaming import runner
from pagesieve.streaming.crawl import ingest_crawl
from pagesieve.streaming.ingest import ArchiveStream
from tests.helpers import (
    make_archive,
    to_multiset,
    make_files_df,
    frame,
    uri_to_path,
    make_warc_record,
)
from tests.odd_tables import GERMAN


def make_page_archive(url):
    return make_archive(make_warc_record(url))


def test_managed_archives_are_deleted_only_after_commit(spark, tmp_path):
    files = {f"s/{n}.wet.gz": make_page_archive(str(n)) for n in range(3)} | {
        "s/3.wet.gz.tmp": b"half"
    }
    staging = StagingFolder.holding(make_files_df(spark, files))
    job = IngestJob(spark, str(tmp_path))
    stream = ArchiveStream(staging, job, str(tmp_path / "checkpoint"), max_files=2)

    assert stop_before_commit(stream, batch_id=0)
    assert job.pages().count() == 2
    assert len(list(uri_to_path(staging.path).iterdir())) == 4

    for _ in range(2):
        stream.drain()
        assert to_multiset(job.pages().select("url")) == to_multiset(
            [("0",), ("1",), ("2",)]
        )
        assert to_multiset(job.ledger().select("batch_id")) == to_multiset(
            [(0,), (0,), (1,)]
        )
        assert [file.read_bytes() for file in uri_to_path(staging.path).iterdir()] == [
            b"half"
        ]


@pytest.mark.parametrize(
    "max_files, room, sizes", [(None, 4, [4, 1]), (None, 1, [3, 2]), (3, 4, [3, 2])]
)
def test_small_archives_are_batched_by_size_unless_max_files_is_set(
    spark, tmp_path, monkeypatch, max_files, room, sizes
):
    content = make_page_archive("page")
    monkeypatch.setattr(runner, "DEFAULT_MAX_FILES", 3)
    monkeypatch.setattr(
        "pagesieve.sources.staging.FULL_BATCH_BYTES", room * len(content)
    )
    files = {f"{n}.wet.gz": content for n in range(5)}
    staging = StagingFolder.holding(make_files_df(spark, files))
    job = IngestJob(spark, str(tmp_path))

    ArchiveStream(staging, job, str(tmp_path / "checkpoint"), max_files).drain()

    assert to_multiset(job.pages().groupBy("batch_id").count()) == to_multiset(
        enumerate(sizes)
    )
    assert to_multiset(job.pages().select("file_path")) == to_multiset(zip(files))
    assert not list(uri_to_path(staging.path).iterdir())


def test_running_stream_ingests_late_files_without_deleting_source_files(
    spark, tmp_path
):
    staging_dir = tmp_path / "staging"
    job = IngestJob(spark, str(tmp_path / "output"))
    stream = ArchiveStream(
        StagingFolder.at(spark, str(staging_dir)), job, str(tmp_path / "state")
    )

    def stage_file(name, content, mtime=2_000_000_000):
        (temp_file := staging_dir / "download.tmp").write_bytes(content)
        os.utime(temp_file, (mtime, mtime))
        temp_file.rename(staging_dir / name)

    stage_file("empty.wet.gz", b"")
    stage_file("new.wet.gz", make_page_archive("new"))
    query = stream.start(interval=0.2)
    try:
        query.processAllAvailable()
        stage_file("old.wet.gz", make_page_archive("old"), mtime=1_000_000_000)
        query.processAllAvailable()
    finally:
        query.stop()

    assert to_multiset(job.pages().select("url", "batch_id")) == to_multiset(
        [("new", 0), ("old", 1)]
    )
    rejected_df = job.ledger().filter("NOT valid").select("file_path")
    assert to_multiset(rejected_df) == to_multiset(
        [(f"file:{staging_dir}/empty.wet.gz",)]
    )
    assert to_multiset(job.disposable_archives()) == to_multiset(
        [(f"file:{staging_dir}/new.wet.gz",)]
    )
    assert len(list(staging_dir.iterdir())) == 3


def test_crawl_limits_staged_files_and_resumes_without_loss_or_duplicates(
    spark, tmp_path
):
    names = [f"{n}.wet.gz" for n in range(5)]
    files = {name: make_page_archive(name) for name in names} | {
        "cut.wet.gz": make_page_archive("cut")[:-4]
    }
    manifest_df = frame(
        spark, [[f"c/{name}"] for name in [*files, "gone.wet.gz"] * 2], "line string"
    )
    staging_dir = tmp_path / "staging"
    log_path = str(tmp_path / "log")
    staged_per_batch = []
    job = IngestJob(spark, str(tmp_path / "output"))
    stream = ArchiveStream(
        StagingFolder.at(spark, str(staging_dir)), job, f"{tmp_path}/state", 3
    )

    def run_crawl(before_commit):
        fetch = make_table_fetcher(make_files_df(spark, files))
        return ingest_crawl(
            manifest_df, log_path, fetch, replace(stream, before_commit=before_commit)
        )

    def simulate_crash(batch_id):
        raise ConnectionError("a made-up crash before the commit")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_crawl(simulate_crash)
    leftover_files = set(staging_dir.rglob("*.gz"))
    assert leftover_files and read_lines(spark, log_path, missing_ok=True).isEmpty()

    for _ in range(2):
        failed_df = run_crawl(
            lambda _: staged_per_batch.append(
                set(staging_dir.rglob("*.gz")) - leftover_files
            )
        )
        assert to_multiset(failed_df) == to_multiset(
            [("cut.wet.gz", "invalid"), ("gone.wet.gz", "missing")]
        )
        assert (
            to_multiset(job.pages().select("url"))
            == to_multiset(read_lines(spark, log_path))
            == to_multiset(zip(names))
        )
        assert set(staging_dir.rglob("*.gz")) == leftover_files
    assert 0 < max(map(len, staged_per_batch)) <= 3


def test_crawl_fills_batches_and_reads_log_only_at_startup(
    spark, tmp_path, monkeypatch
):
    names = [f"{n}.wet.gz" for n in range(6)]
    missing_names = [f"gone{n}.wet.gz" for n in range(18)]
    fetch = make_table_fetcher(
        make_files_df(spark, {name: make_page_archive(name) for name in names})
    )
    job = IngestJob(spark, str(tmp_path / "output"))
    log_path = str(tmp_path / "log")
    staging = StagingFolder.at(spark, str(tmp_path / "staging"))
    monkeypatch.setattr(
        manifest_jobs, "read_log", read_log_spy := Mock(wraps=manifest_jobs.read_log)
    )

    manifest_df = frame(spark, zip(names + missing_names), "line string")
    failed_df = ingest_crawl(
        manifest_df, log_path, fetch, ArchiveStream(staging, job, f"{tmp_path}/s", 3)
    )

    assert to_multiset(job.ledger().select("batch_id")) == to_multiset([(0,), (1,)] * 3)
    assert read_log_spy.call_count == 2
    assert to_multiset(failed_df) == to_multiset(
        (name, "missing") for name in missing_names
    )
    assert (
        to_multiset(job.pages().select("url"))
        == to_multiset(read_lines(spark, log_path))
        == to_multiset(zip(names))
    )


def test_crawl_does_not_log_padded_name_when_trimmed_name_is_logged(spark, tmp_path):
    names = [" a.wet.gz", "b.wet.gz"]
    log_path = str(tmp_path / "log")
    append_lines(frame(spark, [["a.wet.gz"]], "line string"), log_path)
    fetch = make_table_fetcher(
        make_files_df(spark, {name: make_page_archive("page") for name in names})
    )
    job = IngestJob(spark, str(tmp_path / "output"))
    stream = ArchiveStream(
        StagingFolder.at(spark, f"{tmp_path}/staging"), job, f"{tmp_path}/s"
    )

    assert ingest_crawl(
        frame(spark, zip(names), "line string"), log_path, fetch, stream
    ).isEmpty()
    assert to_multiset(job.pages().select("file_path")) == to_multiset(zip(names))
    assert to_multiset(read_lines(spark, log_path)) == to_multiset(
        [("a.wet.gz",), ("b.wet.gz",)]
    )


def test_totals_are_recomputed_only_once_per_stream_start(
    spark, tmp_path, detector, monkeypatch
):
    content = make_archive(
        make_warc_record("de", GERMAN.encode()), make_warc_record("blank", b"")
    )
    staging = StagingFolder.holding(
        make_files_df(spark, {f"{n}.wet.gz": content for n in range(3)})
    )
    job = IngestJob(spark, str(tmp_path), detector, languages=None, statistics=True)
    stream = ArchiveStream(staging, job, str(tmp_path / "checkpoint"), max_files=1)
    monkeypatch.setattr(
        IngestJob, "count_lines", count_lines_spy := Mock(wraps=job.count_lines)
    )

    assert stop_before_commit(stream, batch_id=1)
    assert to_multiset(job.totals()) == to_multiset([("de", 2), (None, 2)])
    stream.drain()
    assert to_multiset(job.totals()) == to_multiset([("de", 3), (None, 3)])
    assert count_lines_spy.call_count == 2
