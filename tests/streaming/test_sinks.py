"""Test exactly-once output by crashing each sink after its second batch write and restarting it."""

import pytest
from pyspark.errors import StreamingQueryException

from pagesieve.sources.tables import DOCUMENT_SCHEMA, PAGE_SCHEMA, SCHEMAS
from pagesieve.streaming import runner, sinks
from pagesieve.streaming.replay import replay_table
from tests.helpers import at, to_multiset, make_document, frame
from tests.odd_tables import GERMAN, ITALIAN

DOCUMENTS = [
    make_document("a", "x y x"),
    make_document("a", "x y x"),
    make_document("b", "X", None),
]


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    def run(sink, rows, schema=DOCUMENT_SCHEMA):
        source_path = str(tmp_path / "source")
        checkpoint_path = str(tmp_path / "checkpoint")
        batch_ids = []
        for row in rows:
            frame(spark, [row], schema).coalesce(1).write.mode("append").parquet(
                source_path
            )
        stream_df = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(source_path)
        )

        def flaky_sink(batch_df, batch_id):
            sink(batch_df, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise ConnectionError("a made-up crash before the commit")

        with pytest.raises(StreamingQueryException, match="made-up crash"):
            runner.drain(stream_df, flaky_sink, checkpoint_path)
        runner.drain(stream_df, flaky_sink, checkpoint_path)
        assert batch_ids == [0, 1, 1, 2]
        return sink.read()

    return run


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "sink")


def test_language_counts(spark, folder, run_with_a_crash, messages):
    result_df = run_with_a_crash(sinks.LanguageCountsSink(spark, folder), DOCUMENTS)
    assert to_multiset(result_df) == to_multiset([("de", 2), (None, 1)])
    assert "Batch 2: 1 rows" in messages.text


def test_language_store(spark, folder, run_with_a_crash):
    result_df = run_with_a_crash(sinks.LanguageStoreSink(spark, folder), DOCUMENTS)
    assert to_multiset(result_df) == to_multiset(DOCUMENTS[:2])


def test_labelling_store(spark, folder, run_with_a_crash, detector):
    pages = [("a", GERMAN, "f"), ("b", ITALIAN, "f"), ("c", None, "f")]
    result_df = run_with_a_crash(
        sinks.LabellingStoreSink(spark, folder, detector), pages, PAGE_SCHEMA
    )
    assert to_multiset(result_df.select("url", "language")) == to_multiset(
        [("a", "de"), ("b", "it"), ("c", None)]
    )
    assert result_df.select("processed_at").dropna().distinct().count() == 3


def test_token_totals(spark, folder, run_with_a_crash):
    result_df = run_with_a_crash(sinks.TokenTotalsSink(spark, folder), DOCUMENTS)
    assert to_multiset(result_df) == to_multiset(
        [("de", "x", 4), ("de", "y", 2), (None, "x", 1)]
    )
    assert to_multiset(spark.read.parquet(f"{folder}/current")) == to_multiset(
        result_df
    )


def test_language_totals(spark, folder, run_with_a_crash):
    lines = [
        ("f", at(9), '{"count":2}'),
        ("g", at(1), '{"count":5}'),
        ("h", at(20), '{"count":'),
    ]
    result_df = run_with_a_crash(
        sinks.LanguageTotalsSink(spark, folder), lines, SCHEMAS["count_lines"]
    )
    assert to_multiset(result_df) == to_multiset([(None, 7, at(9))])
    assert to_multiset(
        spark.read.parquet(f"{folder}/invalid").select("line")
    ) == to_multiset([('{"count":',)])


def test_new_checkpoint_cannot_overwrite_existing_batches(spark, tmp_path, folder):
    frame(spark, DOCUMENTS).write.parquet(source_path := str(tmp_path / "source"))
    stream_df = spark.readStream.schema(DOCUMENT_SCHEMA).parquet(source_path)
    sink = sinks.LanguageStoreSink(spark, folder)
    runner.drain(stream_df, sink, str(tmp_path / "first"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        runner.drain(stream_df, sink, str(tmp_path / "second"))
    assert to_multiset(sink.read()) == to_multiset(DOCUMENTS[:2])


@pytest.mark.parametrize("files", [1, 6])
def test_table_is_replayed_in_multiple_micro_batches(spark, tmp_path, files):
    documents = [make_document(str(n), "text") for n in range(60)]
    batches = []
    frame(spark, documents).repartition(files).write.parquet(
        f"{tmp_path}/stored_docs.parquet"
    )
    stream_df = replay_table(spark, str(tmp_path), "stored_docs")
    runner.drain(
        stream_df,
        lambda batch_df, _: batches.append(to_multiset(batch_df)),
        f"{tmp_path}/checkpoint",
    )
    assert len(batches) == 3
    assert sum(batches, to_multiset([])) == to_multiset(documents)
