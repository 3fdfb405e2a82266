from pagesieve.llm import rows
from tests.helpers import to_multiset
from tests.llm import corpus


def test_arrow_batch_limit_respects_user_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    rows.limit_arrow_batch_bytes(session.range(1))
    assert session.conf.get(config_key, None) == str(1 << 20)
    session.conf.set(config_key, 1000)
    rows.limit_arrow_batch_bytes(session.range(1))
    assert session.conf.get(config_key, None) == "1000"


def test_resampling_handles_duplicate_rows_and_arbitrary_columns(spark, no_broadcast):
    values = (
        [(1, "a")] * 3 + [(2, "b")] * 2 + [(None, None), (3, "c"), (4, "unmentioned")]
    )
    docs_df = corpus.documents(spark, values).selectExpr(
        "*", "map(1, 2) AS key", "0 AS key"
    )
    key = rows.row_key("doc_id", "text")
    counts_df = (
        docs_df.filter("doc_id IS DISTINCT FROM 4").groupBy(key.alias("key")).count()
    )
    target_counts_df = counts_df.selectExpr(
        "key", "count AS rows", "if(key.id > 1, 0, 2) AS copies"
    )
    result = rows.resample_documents(docs_df, key, target_counts_df)
    assert result.schema == docs_df.schema
    assert to_multiset(result.select("doc_id")) == to_multiset(
        zip([1, 1, None, None, 4])
    )
