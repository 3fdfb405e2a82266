"""Plans that aggregate language counts from ``stored_docs`` and ``count_lines``."""

from pyspark.sql import DataFrame, SparkSession

from pagesieve.jobs.outputs import sum_counts
from pagesieve.operators import counts, sites
from pagesieve.plans import sql
from pagesieve.scratch import create_temp_folder
from pagesieve.sources.lines import write_json
from pagesieve.sources.tables import read_table


def lang_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count stored documents per language."""
    return counts.language_counts(read_table(spark, tables, "stored_docs"))


LANG_COUNTS_SQL = """
SELECT language, count(*) AS count, count(*) / (SELECT count(*) FROM stored_docs) AS share
FROM stored_docs GROUP BY language
"""


def lang_counts_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute each ingest batch's language counts from the store and write them as JSON Lines."""
    batch_counts = counts.batch_counts(read_table(spark, tables, "stored_docs"))
    return write_json(batch_counts, create_temp_folder(spark, "counts"))


LANG_COUNTS_BY_BATCH_SQL = """
SELECT processed_at, language, count(*) AS count,
       sum(count(*)) OVER (PARTITION BY processed_at)::BIGINT AS batch_rows
FROM stored_docs GROUP BY processed_at, language
"""


def lang_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the language counts across all batches."""
    return sum_counts(
        read_table(spark, tables, "count_lines"), create_temp_folder(spark, "totals")
    )


LANG_TOTALS_SQL = f"""
WITH {sql.COUNTS_CTE}
SELECT language, sum(count)::BIGINT AS total, count(*) AS n_lines FROM counts GROUP BY language
"""


def lang_totals_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Report daily ingest volume and language distribution."""
    return counts.totals_by_day(read_table(spark, tables, "count_lines"))


LANG_TOTALS_BY_DAY_SQL = f"""
WITH {sql.COUNTS_CTE}
SELECT *, sum(day_count) OVER (PARTITION BY language ORDER BY day)::BIGINT AS running_total,
       day_count / nullif(sum(day_count) OVER (PARTITION BY day), 0) AS day_share
FROM (SELECT make_timestamp(epoch_us(written_at))::DATE AS day, language,
             sum(count)::BIGINT AS day_count
      FROM counts GROUP BY ALL)
"""


def counted_vs_stored(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile ingest counts with stored documents, exposing unmatched preset language codes."""
    return counts.reconcile_counts(
        read_table(spark, tables, "count_lines"),
        read_table(spark, tables, "stored_docs"),
    )


COUNTED_VS_STORED_SQL = f"""
WITH {sql.COUNTS_CTE}
SELECT language, sum(counted)::BIGINT AS n_counted, sum(stored)::BIGINT AS n_stored,
       coalesce(language IN {sql.PRESET_LANGUAGES_SQL}, false) AS in_preset,
       sum(stored) / nullif(sum(counted), 0) AS stored_share
FROM (SELECT language, count AS counted, 0 AS stored FROM counts
      UNION ALL SELECT language, 0, 1 FROM stored_docs
      UNION ALL SELECT unnest(list_value{sql.PRESET_LANGUAGES_SQL}), 0, 0)
GROUP BY language
"""


def site_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize stored text volume and languages per host."""
    return sites.summarize_sites(read_table(spark, tables, "stored_docs"))


_AUTHORITY = sql.lower("regexp_extract(url, '://([^/?#]*)', 1)")

SITE_SUMMARY_SQL = f"""
WITH hosted AS (
    SELECT *, nullif(regexp_replace(split({_AUTHORITY}, '@')[-1], ':[0-9]+$', ''), '') AS host
    FROM stored_docs),
counted AS (SELECT *, count(language) OVER (PARTITION BY host, language) AS n FROM hosted)
SELECT host, count(*) AS n_docs, count(DISTINCT url) AS n_urls,
       coalesce(sum(strlen(raw_text)), 0)::BIGINT AS text_bytes,
       count(DISTINCT language) AS n_languages,
       first(language ORDER BY n DESC, language) AS main_language, max(n) AS n_main
FROM counted GROUP BY host
"""
