"""Plans that compute token statistics and features for ``stored_docs``."""

from pyspark.sql import DataFrame, SparkSession

from pagesieve.operators import features, vocabulary
from pagesieve.plans import sql
from pagesieve.scratch import create_temp_folder
from pagesieve.sources.tables import read_table, write_table


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stored_docs", spread=True)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return a table of all documents with their token counts."""
    documents = _read_documents(spark, tables).select("url", "raw_text", "language")
    return write_table(
        vocabulary.with_token_counts(documents),
        create_temp_folder(spark, "token-counts"),
    )


TOKEN_COUNTS_SQL = f"""
SELECT url, raw_text, language, len(tokens) AS token_count, len(list_distinct(tokens)) AS n_distinct
FROM (SELECT *, {sql.tokens("raw_text")} AS tokens FROM stored_docs)
"""


def token_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the full table of token frequencies per language."""
    frequencies = vocabulary.frequencies(_read_documents(spark, tables))
    return write_table(frequencies, create_temp_folder(spark, "frequencies"))


TOKEN_FREQUENCIES_SQL = f"""
WITH {sql.WORDS_CTE}
SELECT language, token, count(*) AS n, count(DISTINCT id) AS n_docs FROM words GROUP BY ALL
"""


def top_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most frequent tokens per language."""
    return vocabulary.top_tokens(_read_documents(spark, tables), 20)


TOP_TOKENS_SQL = f"""
WITH {sql.WORDS_CTE}
SELECT language, row_number() OVER (PARTITION BY language ORDER BY n DESC, token)::INT AS rank,
       token, n, n / sum(n) OVER (PARTITION BY language) AS share
FROM (SELECT language, token, count(*) AS n FROM words GROUP BY ALL)
QUALIFY rank <= 20
"""


def lang_token_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact document length statistics per language."""
    return vocabulary.length_summary(_read_documents(spark, tables))


LANG_TOKEN_SUMMARY_SQL = f"""
SELECT language, count(*) AS n_docs, sum(n)::BIGINT AS total_tokens, min(n) AS min_tokens,
       max(n) AS max_tokens, avg(n) AS mean_tokens, median(n) AS median_tokens
FROM (SELECT language, len({sql.tokens("raw_text")}) AS n FROM stored_docs) GROUP BY language
"""


def token_count_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate document length quantiles per language."""
    return vocabulary.length_quantiles(_read_documents(spark, tables))


def distinct_counts_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct token and URL counts, per language and overall."""
    return vocabulary.estimate_distinct_counts(_read_documents(spark, tables))


def frequent_tokens_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Use sketches to find tokens with a frequency of at least 0.1% in their language."""
    return vocabulary.frequent_tokens(_read_documents(spark, tables))


def hashed_term_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each document as a sparse vector of hashed token counts."""
    vectors = features.with_term_vectors(_read_documents(spark, tables))
    return vectors.select("url", "file_path", "language", "buckets", "counts")


def hash_collision_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report token hash collisions at four vector sizes, to help choose a size."""
    return features.collision_report(_read_documents(spark, tables))
