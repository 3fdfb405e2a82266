from collections import Counter

from pagesieve.plans import store


def test_store_compaction(spark, tables):
    result = store.store_compaction(spark, tables.folder).collect()
    expected = Counter(row.language for row in tables.documents)
    assert {row.language: row.n_docs for row in result} == expected
    assert all(row.files_before >= row.files_after == 1 for row in result)
