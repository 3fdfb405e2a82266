"""Plans that compare the documents in ``stored_docs`` with each other and with new pages."""

from pyspark.sql import DataFrame, SparkSession

from pagesieve.operators import copies, minhash, pairs
from pagesieve.operators.matching import MinHashMatching
from pagesieve.plans import sql
from pagesieve.sources.tables import read_table


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stored_docs", spread=True)


def near_dup_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find all pairs of near-duplicate pages within each language."""
    return pairs.find_url_pairs(_read_documents(spark, tables))


NEAR_DUP_PAIRS_SQL = f"""
WITH {sql.DISTANCES}, {sql.URL_DISTANCES}
SELECT * FROM url_distances WHERE url_a < url_b AND distance < 0.1::DOUBLE
"""


def near_dup_pairs_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find near-duplicate pairs using MinHash, with near-complete recall and no false positives."""
    return pairs.find_url_pairs(_read_documents(spark, tables), MinHashMatching())


def paired_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Number the pages that have a near-duplicate and return each with its closest match."""
    return pairs.find_paired_urls(_read_documents(spark, tables))


CLOSEST_PARTNERS_SQL = f"""
WITH {sql.DISTANCES}, {sql.URL_DISTANCES}
SELECT language, url_a AS url, count(*) AS n_partners,
       first(url_b ORDER BY distance, url_b) AS nearest_url, min(distance) AS nearest_distance
FROM url_distances WHERE distance < 0.1::DOUBLE GROUP BY ALL
"""


def cross_language_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Find near-duplicates that deduplication misses because their language labels differ."""
    return pairs.find_cross_language_pairs(_read_documents(spark, tables))


CROSS_LANGUAGE_DUPLICATES_SQL = f"""
WITH {sql.DISTANCES}
SELECT x.language AS language_a, x.url AS url_a, y.language AS language_b, y.url AS url_b,
       min(distance) AS distance
FROM distances JOIN docs x ON x.id = a JOIN docs y ON y.id = b
WHERE x.language < y.language AND distance < 0.1::DOUBLE GROUP BY ALL
"""


def new_records_vs_store(spark: SparkSession, tables: str) -> DataFrame:
    """Return each extracted page with its closest near-duplicate in the store, if any."""
    pages = read_table(spark, tables, "parsed_records", spread=True)
    return pairs.find_closest_stored_match(pages, _read_documents(spark, tables))


_STORED_AND_NEW = """
    SELECT url, raw_text, file_path, language FROM stored_docs WHERE language IS NOT NULL
    UNION ALL SELECT url, raw_text, file_path, NULL FROM parsed_records"""

NEW_RECORDS_VS_STORE_SQL = f"""
WITH {sql.distances(_STORED_AND_NEW)},
closest AS (
    SELECT a AS id, url AS match_url, language AS match_language, distance
    FROM distances JOIN docs ON docs.id = b WHERE language IS NOT NULL AND distance < 0.1::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY a ORDER BY distance, url, language) = 1)
SELECT url, file_path, url IN (SELECT url FROM docs WHERE language IS NOT NULL) AS url_known,
       match_url, match_language, distance
FROM docs LEFT JOIN closest USING (id) WHERE language IS NULL
"""


def equal_token_set_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with identical token sets, which are duplicates at any threshold."""
    return copies.group_identical_token_sets(_read_documents(spark, tables))


EQUAL_TOKEN_SET_GROUPS_SQL = f"""
SELECT language, min(url) AS first_url, count(*) AS n_rows, count(DISTINCT url) AS n_urls,
       count(DISTINCT coalesce(raw_text, '')) AS n_texts, len(tokens) AS n_tokens
FROM (SELECT *, list_sort(list_distinct({sql.tokens("raw_text")})) AS tokens FROM stored_docs)
WHERE language IS NOT NULL GROUP BY language, tokens HAVING count(*) > 1
"""


def url_version_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much re-crawled pages changed, showing what keeping one version per URL loses."""
    return copies.version_distances(read_table(spark, tables, "stored_docs"))


URL_VERSION_DISTANCE_SQL = f"""
WITH {sql.DISTANCES},
versions AS (
    SELECT language, url, coalesce(raw_text, '') AS text, id AS a,
           first(id) OVER (PARTITION BY language, url ORDER BY processed_at, file_path, text) AS b
    FROM docs)
SELECT language, url, count(*) AS n_rows, count(DISTINCT text) AS n_versions,
       count(DISTINCT text) FILTER (coalesce(distance, 1) >= 0.1::DOUBLE) AS n_changed,
       max(coalesce(distance, 1)) AS max_distance
FROM versions LEFT JOIN distances USING (a, b) GROUP BY language, url HAVING n_versions > 1
"""


def minhash_signatures(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a five-value MinHash signature for each distinct text."""
    return minhash.text_signatures(_read_documents(spark, tables))


def minhash_table_recall(spark: SparkSession, tables: str) -> DataFrame:
    """Measure near-duplicate recall with one to five MinHash tables."""
    return minhash.table_recall(_read_documents(spark, tables))


def minhash_bucket_load(spark: SparkSession, tables: str) -> DataFrame:
    """Report the largest buckets and candidate pair counts to estimate MinHash matching cost."""
    return minhash.bucket_load(_read_documents(spark, tables))
