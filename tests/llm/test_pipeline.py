import random

import pytest

import corpus_pipeline
from pagesieve import scratch
from pagesieve.sources.tables import read_table
from tests import odd_tables
from tests.helpers import to_multiset
from tests.llm import brute_force, corpus


def test_each_stage_produces_expected_output_on_edge_cases(spark, tmp_path):
    rng = random.Random(14)
    clean_texts = {
        n: corpus.generate_prose(rng, rng.randint(30, 90)) for n in range(60)
    }
    corrupted_texts = {
        n: corpus.generate_corrupted_text(rng, 50) for n in range(100, 130)
    }
    long_text = corpus.generate_prose(rng, 20_000)
    texts = [
        *clean_texts.items(),
        *corrupted_texts.items(),
        (200, None),
        (201, ""),
        (None, clean_texts[1]),
    ]
    texts += [
        (300, clean_texts[0]),
        (300, clean_texts[0]),
        (400, long_text),
        (401, f"{long_text} Edited."),
    ]
    rows = [(n, text, None, rng.choice(["a", "b", None]), None) for n, text in texts]
    labels = [
        (n, int(n in clean_texts), None) for n in [*clean_texts, *corrupted_texts]
    ]
    odd_tables.write(tmp_path, {"documents": rows, "labels": labels})

    docs_df = corpus.with_conflicting_columns(
        read_table(spark, str(tmp_path), "documents")
    )
    columns, stage_outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = scratch.save(stage(spark, docs_df, str(tmp_path)), name)
        stage_outputs.append(docs_df.collect())
        corpus.assert_conflicting_columns_preserved(stage_outputs[-1])

    filtered, exact_deduped, near_deduped, mixed, _ = (
        to_multiset([row.doc_id] for row in output) for output in stage_outputs
    )
    assert filtered == to_multiset(zip([*clean_texts, None, 300, 300, 400, 401]))
    assert filtered - exact_deduped == to_multiset(zip([0, None, 300]))
    assert exact_deduped - near_deduped == to_multiset(zip([401]))
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) == 2
    encode = brute_force.build_tiktoken_encoder()
    assert to_multiset(
        (row.doc_id, row.token_ids) for row in stage_outputs[4]
    ) == to_multiset((row.doc_id, encode(row.text)) for row in stage_outputs[3])


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_runs_end_to_end(spark, data_dir, tmp_path, empty):
    odd_tables.write(tmp_path, {})
    result_df = corpus_pipeline.run(
        spark, str(tmp_path if empty else data_dir / "sf0.001")
    )
    assert result_df.columns[-4:] == [
        "n_chars",
        "token_ids",
        "n_tokens",
        "decodes_back",
    ]
    assert {row.decodes_back for row in result_df.collect()} == (
        set() if empty else {True}
    )
