"""End-to-end CLI tests using synthetic archives on the local filesystem."""

import gzip

import pytest

from pagesieve import cli
from pagesieve.jobs.corpus import IncrementalCorpus
from pagesieve.jobs.dedup import SURVIVOR_SCHEMA
from pagesieve.sources.lines import read_lines
from pagesieve.sources.store import read_store, write_store
from tests.helpers import (
    make_archive,
    to_multiset,
    make_document,
    frame,
    make_warc_record,
)
from tests.odd_tables import GERMAN, GREEK, ITALIAN

ARCHIVES = {
    "one.wet.gz": make_archive(
        make_warc_record("de/1", GERMAN.encode()),
        make_warc_record("el/1", GREEK.encode()),
    ),
    "two.wet.gz": make_archive(
        make_warc_record("de/2", GERMAN.encode() * 2),
        make_warc_record("it/1", ITALIAN.encode()),
    ),
    "cut.wet.gz": make_archive(make_warc_record("de/3", GERMAN.encode()))[:-4],
}


@pytest.fixture
def run(spark, tmp_path):
    """Write the sample archives and return a CLI runner that expands ``@`` to ``tmp_path``."""

    def run_command(command):
        assert (
            cli.main(
                [arg.replace("@", str(tmp_path)) for arg in command.split()], spark
            )
            == 0
        )

    (tmp_path / "wet").mkdir()
    for name, content in ARCHIVES.items():
        (tmp_path / "wet" / name).write_bytes(content)
    return run_command


def read_stored_urls(spark, store_path):
    return sorted(row.url for row in read_store(spark, str(store_path)).collect())


@pytest.mark.parametrize("argv", [[], ["cook"]])
def test_missing_or_unknown_mode_prints_usage(argv, capsys):
    assert cli.main(argv) == 1
    assert "usage:" in capsys.readouterr().err


def test_missing_input_exits_with_error(spark, tmp_path, capsys):
    assert cli.main(["dedup", "--input", str(tmp_path / "typo")], spark) == 1
    assert "no store" in capsys.readouterr().err


def test_raw_then_dedup_then_show(spark, tmp_path, run, capsys):
    run("RAW --staging @/wet --output @/out --corpus @/corpus --drain")
    run("Dedup --input @/out/documents --output @/result --approximate --tables 3")
    result_df = read_store(spark, str(tmp_path / "result"), SURVIVOR_SCHEMA)
    assert to_multiset(result_df.select("all_urls")) == to_multiset(
        [(["de/1", "de/2"],), (["it/1"],)]
    )
    corpus_df = IncrementalCorpus(spark, str(tmp_path / "corpus")).survivors()
    assert to_multiset(corpus_df.select("url", "n_urls")) == to_multiset(
        [("de/1", 2), ("it/1", 1)]
    )

    run("export --corpus @/corpus --output @/export")
    assert read_stored_urls(spark, tmp_path / "export") == ["de/1", "it/1"]

    run("show --output @/out")
    stdout = capsys.readouterr().out
    assert "it/1" in stdout and "counts" in stdout


def test_fetch_ingests_from_remote_and_local_manifests(spark, tmp_path, run):
    manifest_text = "".join(f"wet/{name}\n" for name in [*ARCHIVES, "gone.wet.gz"])
    (tmp_path / "paths.gz").write_bytes(gzip.compress(manifest_text.encode()))
    fetch_command = (
        "fetch --base-url file://@ --output @/out --attempts 1 --connections 2"
    )
    for manifest_args in (
        "--remote-manifest paths.gz --max-files 2",
        "--manifest @/paths.gz",
    ):
        run(f"{fetch_command} {manifest_args}")
        assert read_stored_urls(spark, tmp_path / "out/documents") == [
            "de/1",
            "de/2",
            "it/1",
        ]
        log_df = read_lines(spark, str(tmp_path / "out/processed_log"))
        assert to_multiset(log_df) == to_multiset([("one.wet.gz",), ("two.wet.gz",)])

    with pytest.raises(FileNotFoundError):
        run(f"{fetch_command} --remote-manifest unpublished.gz")


def test_crawl_clears_its_staging_folder(spark, tmp_path, run):
    (tmp_path / "paths").write_text("".join(f"wet/{name}\n" for name in ARCHIVES))
    run(
        "crawl --base-url file://@ --manifest @/paths --staging @/staging --output @/out"
    )
    assert read_stored_urls(spark, tmp_path / "out/documents") == [
        "de/1",
        "de/2",
        "it/1",
    ]
    assert not list((tmp_path / "staging").iterdir())


def test_consumed_lists_only_committed_archives_and_deletes_nothing(
    tmp_path, run, capsys
):
    run("raw --staging @/wet --output @/out --drain")
    (tmp_path / "wet/later.wet.gz").write_bytes(ARCHIVES["one.wet.gz"])
    run("raw --staging @/wet --output @/out --drain")
    run("consumed --output @/out")
    listed_names = sorted(
        line.rpartition("/")[2] for line in capsys.readouterr().out.splitlines()
    )
    assert (
        listed_names == ["one.wet.gz", "two.wet.gz"]
        and len(list(tmp_path.glob("wet/*"))) == 4
    )


def test_train_backfill_and_relabel(spark, tmp_path, run):
    samples = [("aa", GERMAN), ("bb", GREEK), ("cc", ITALIAN)]
    frame(spark, samples, "language string, sample_text string").write.parquet(
        f"{tmp_path}/texts"
    )
    run("train --samples @/texts --model @/model")
    run("backfill --staging @/wet --output @/out --model @/model --languages bb cc")
    run("relabel --input @/out/documents --output @/relabelled")
    relabelled_df = read_store(spark, str(tmp_path / "relabelled"))
    assert to_multiset(relabelled_df.select("url", "language")) == to_multiset(
        [("el/1", "el"), ("it/1", "it")]
    )


def test_repair_compact_merge_and_report(spark, tmp_path, run):
    for batch_id in range(3):
        rows = [
            make_document("again", "same", hours=batch_id),
            make_document(f"new/{batch_id}", "same"),
        ]
        write_store(frame(spark, rows), str(tmp_path / "store"), batch_id)
    run("compact --input @/store --output @/compacted")
    assert len(list(tmp_path.glob("compacted/*/*.parquet"))) == 1
    run("repair --input @/compacted --output @/repaired")
    assert read_stored_urls(spark, tmp_path / "repaired") == [
        "again",
        "new/0",
        "new/1",
        "new/2",
    ]

    run("merge --input @/repaired --corpus @/corpus --batch monday")
    assert (
        IncrementalCorpus(spark, str(tmp_path / "corpus")).survivors().first().n_rows
        == 4
    )
    run("report languages --input @/repaired --output @/report")
    assert to_multiset(spark.read.parquet(f"{tmp_path}/report")) == to_multiset(
        [("de", 4, 1.0)]
    )


@pytest.mark.parametrize("mode", ["relabel", "repair", "compact"])
def test_store_copy_skips_corrupt_files_and_requires_empty_output(
    spark, tmp_path, run, messages, mode
):
    write_store(frame(spark, [make_document("sound", GERMAN)]), str(tmp_path / "store"))
    (tmp_path / "store/language=de/junk.parquet").write_text("made up: not Parquet")
    run(command := f"{mode} --input @/store --output @/copy")
    assert read_stored_urls(spark, tmp_path / "copy") == ["sound"]
    assert "junk.parquet" in messages.text
    with pytest.raises(FileExistsError):
        run(command)
