"""Test every plan on the full sample tables against a pure Python or DuckDB reference."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from pagesieve.llm import plans
from tests import odd_tables
from tests.helpers import to_multiset
from tests.llm import brute_force


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


def get_table_rows(tables_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{tables_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def documents(tables):
    return get_table_rows(tables, "documents", "doc_id", "text")


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def build_removal_report(removals, format_kept_bytes):
    for doc_id, spans, kept_bytes in removals:
        removed_length = sum(end - start for start, end in spans)
        yield doc_id, len(kept_bytes) + removed_length, removed_length, len(
            spans
        ), format_kept_bytes(kept_bytes)


def test_suffix_array_dedup(spark, tables, documents):
    expected = build_removal_report(
        brute_force.remove_repeated_spans(documents, 200), digest
    )
    assert to_multiset(plans.suffix_array_dedup(spark, tables)) == to_multiset(expected)


def test_chunk_dedup(spark, tables, documents):
    expected = build_removal_report(
        brute_force.deduplicate_chunks(documents), bytes.decode
    )
    assert to_multiset(plans.chunk_dedup(spark, tables)) == to_multiset(expected)


def test_exact_dedup(spark, tables):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{tables}/documents.parquet'")
    result = plans.exact_dedup(spark, tables)
    expected = connection.sql(plans.EXACT_DEDUP_SQL)
    assert result.columns == expected.columns and to_multiset(result) == to_multiset(
        expected.fetchall()
    )


def test_simhash_dedup(spark, tables, documents):
    assert to_multiset(plans.simhash_dedup(spark, tables)) == to_multiset(
        (doc_id, f"{fingerprint % (1 << 64):016x}", min_doc_id)
        for doc_id, _, fingerprint, min_doc_id in brute_force.cluster_by_simhash(
            documents
        )
    )


def test_source_mix(spark, tables):
    rows = get_table_rows(tables, "documents", "doc_id", "text", "source")
    targets = brute_force.compute_mix_targets(rows, plans.TRAINING_MIX)
    mix_by_id = {row.doc_id: row for row in plans.source_mix(spark, tables).collect()}
    assert {n: row.size for n, row in mix_by_id.items()} == {
        n: brute_force.size(t) for n, t, _ in rows
    }
    for source, target in targets.items():
        source_rows = [
            mix_by_id[doc_id] for doc_id, _, doc_source in rows if doc_source == source
        ]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_nearest_neighbours(spark, tables):
    vectors = {
        n: np.array(v)
        for n, v in get_table_rows(tables, "embeddings", "vec_id", "embedding")
        if v
    }
    result = sorted(plans.nearest_neighbours(spark, tables).collect())
    hits = 0
    for query_id in (n for n in vectors if n % 100 == 0):
        distances = {
            n: np.linalg.norm(v - vectors[query_id]) for n, v in vectors.items()
        }
        del distances[query_id]
        neighbours = [row for row in result if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(distances[r.vec_id] for r in neighbours)
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(distances, key=distances.get)[:10])
        )
    assert hits >= 0.9 * len(result) > 0


def test_secret_scan(spark, tables, documents):
    expected = []
    for doc_id, text in documents:
        spans = brute_force.find_base_secrets(text)
        counts = Counter(kind for kind, *_ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest(serialized_spans),
            )
        )
    assert to_multiset(plans.secret_scan(spark, tables).drop("spans")) == to_multiset(
        expected
    )


def test_bpe_round_trip(spark, tables, documents):
    encode = brute_force.build_tiktoken_encoder()
    encoded = ((doc_id, encode(text or ""), text or "") for doc_id, text in documents)
    assert to_multiset(plans.bpe_round_trip(spark, tables)) == to_multiset(
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, ids, text in encoded
    )


def test_quality_scores(spark, tables, documents):
    labels = dict(get_table_rows(tables, "labels", "doc_id", "quality"))
    scored = plans.quality_scores(spark, tables).collect()
    expected_split = (
        (doc_id, crc32(b"%d" % doc_id) % 5 == 0) for doc_id, _ in documents
    )
    assert to_multiset(row[:2] for row in scored) == to_multiset(expected_split)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert all(
        confusion_matrix[label, label] >= 9 * confusion_matrix[label, 1 - label] + 1
        for label in (0, 1)
    )


def test_warc_round_trip(spark, tables):
    records = brute_force.build_warc_records(
        get_table_rows(tables, "pages", "page_id", "url", "html")
    )
    assert to_multiset(plans.warc_round_trip(spark, tables)) == to_multiset(
        record[:5] for record in records
    )


def test_plans_with_precomputation_handle_empty_tables(spark, tmp_path):
    odd_tables.write(tmp_path, {})
    for plan in (plans.source_mix, plans.quality_scores, plans.nearest_neighbours):
        assert plan(spark, str(tmp_path)).collect() == []
