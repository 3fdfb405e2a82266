import random
from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from pagesieve.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.helpers import to_multiset
from tests.llm import brute_force, corpus

SCHEMA = "doc_id long, text string, source string"
MIX = MixConfig((3, 1, 2), volume=1.5, max_epochs=2)
RNG = random.Random(1)
SOURCES = ["hot"] * 6 + ["Z", "a", "a", "é", "😀", "￿", None]
ROWS = [(n, "w " * RNG.randint(1, 60), RNG.choice(SOURCES)) for n in range(900)] + [
    (900, None, "a"),
    (901, "", "silent"),
    (902, " \t\n\x0b\x0c\r", "silent"),
    (903, "no break　here", "a"),
    (904, "w " * 20_000, "hot"),
    (905, "one two", "Z"),
    (905, "one two", "Z"),
    (905, "one two", "a"),
    (None, "nameless", None),
]


@pytest.mark.parametrize(
    "mix", [MIX, MixConfig((1, 5), 0.3, 1, seed=7), MixConfig((1,), 9, 3)]
)
def test_planned_source_sizes_are_within_one_document_of_targets(spark, mix):
    by_source = defaultdict(list)
    for row in plan_mix(corpus.documents(spark, ROWS, SCHEMA), mix).collect():
        by_source[row.source].append(row)
    targets = brute_force.compute_mix_targets(ROWS, mix)
    assert by_source.keys() == targets.keys()
    for source, rows in by_source.items():
        sizes = [brute_force.size(text) for _, text, name in ROWS if name == source]
        epochs = targets[source] / max(sum(sizes), 1)
        assert sorted(row.size for row in rows) == sorted(sizes)
        assert {row.source_size for row in rows} == {sum(sizes)}
        assert all(row.target == pytest.approx(targets[source]) for row in rows)
        assert {row.copies for row in rows} <= {floor(epochs), ceil(epochs)}
        assert abs(sum(row.copies for row in rows) - epochs * len(rows)) < 1
        assert abs(sum(row.copies * row.size for row in rows) - targets[source]) <= max(
            sizes
        )


def test_mix_plan_depends_on_seed_but_not_partitioning(spark, no_broadcast):
    df = corpus.documents(spark, ROWS, SCHEMA)
    plan = to_multiset(plan_mix(df, MIX).collect())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert to_multiset(plan_mix(df.repartition(7), MIX).collect()) == plan
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        to_multiset(plan_mix(df, MixConfig(MIX.weights, MIX.volume, seed=1)).collect())
        != plan
    )


def test_mix_sources_matches_plan_and_preserves_columns(spark):
    mix = MixConfig({"Z": 5, "a": 1, None: 1}, volume=0.3)
    df = corpus.with_conflicting_columns(corpus.documents(spark, ROWS, SCHEMA))
    planned_copies = Counter()
    for row in plan_mix(df, mix).collect():
        planned_copies[row.key.id, row.source] += row.copies
    mixed_df = mix_sources(df, mix)
    assert mixed_df.columns == df.columns
    corpus.assert_conflicting_columns_preserved(mixed_df.collect())
    assert to_multiset(mixed_df.select("doc_id", "source")) == +planned_copies
    assert {source for _, source in +planned_copies} == {
        "Z",
        "a",
        None,
    } and planned_copies[905, "Z"] == 4


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert mix_sources(corpus.documents(spark, [], SCHEMA), MIX).count() == 0
    with pytest.raises(ValueError):
        MixConfig((1, -1))
