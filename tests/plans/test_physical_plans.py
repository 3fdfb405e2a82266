"""Test the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from pagesieve.plans import archives, chunks, counts, languages, store, tokens
from tests.helpers import get_physical_plan


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda plan: get_physical_plan(plan(spark, str(data_dir / "sf0.001")))


@pytest.mark.parametrize(
    "plan", [counts.lang_counts, chunks.processed_files, chunks.chunk_reconciliation]
)
def test_metadata_queries_prune_text_and_content_columns(plan_of, plan):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(plan))
    assert schemas and not any("raw_text" in s or "content" in s for s in schemas)


@pytest.mark.parametrize(
    "plan",
    [archives.wet_headers, languages.detect_language, tokens.hashed_term_vectors],
)
def test_row_level_transforms_avoid_shuffles_and_non_arrow_udfs(plan_of, plan):
    assert not re.search("Exchange|BatchEvalPython", plan_of(plan))


def test_partial_download_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*StringEndsWith\(path", plan_of(archives.wet_headers)
    )


def test_language_filter_uses_partition_pruning(plan_of):
    assert re.search(r"PartitionFilters: .*= de", plan_of(store.lang_partition_read))


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of(tokens.top_tokens))
