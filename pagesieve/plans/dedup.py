"""Plans that deduplicate ``stored_docs``, or report on what deduplication would do."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve.functions.dates import utc_date
from pagesieve.jobs.corpus import IncrementalCorpus, CorpusReader
from pagesieve.jobs.dedup import deduplicate_store, deduplicate_table, read_members
from pagesieve.operators import cluster_reports
from pagesieve.operators.chains import compute_chain_depths
from pagesieve.operators.clusters import ColumnRoles
from pagesieve.operators.matching import JaccardMatching, MinHashMatching
from pagesieve.operators.pairs import threshold_sweep
from pagesieve.plans import sql
from pagesieve.plans.store import create_store
from pagesieve.scratch import create_temp_folder
from pagesieve.sources.tables import read_table


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stored_docs", spread=True)


def dedup_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Return the earliest document in each near-duplicate cluster, with all member URLs."""
    return deduplicate_store(
        spark, create_store(spark, tables), create_temp_folder(spark, "survivors")
    )


SURVIVORS_WITH_URLS_SQL = f"""
WITH {sql.CLUSTERS}
SELECT url, raw_text, file_path, processed_at, language, all_urls
FROM survivors
JOIN (SELECT language, cluster, list(url ORDER BY url) AS all_urls FROM clustered GROUP BY ALL)
USING (language, cluster)
"""


def dup_cluster_members(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per page with its survivor, a format that scales to any cluster size."""
    target = create_temp_folder(spark, "survivors")
    members_folder = create_temp_folder(spark, "members")
    deduplicate_store(
        spark, create_store(spark, tables), target, members=members_folder
    )
    return read_members(spark, members_folder)


DUP_CLUSTER_MEMBERS_SQL = f"""
WITH {sql.CLUSTERS}
SELECT language, c.url, s.url AS survivor, count(*) AS n_rows
FROM clustered c JOIN survivors s USING (language, cluster) GROUP BY ALL
"""


def dedup_corpus_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate as in :func:`dedup_corpus`, but with MinHash matching."""
    source = create_store(spark, tables)
    target = create_temp_folder(spark, "survivors")
    return deduplicate_store(spark, source, target, MinHashMatching()).drop(
        "component_id"
    )


def dedup_language_rerun(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate all languages, rerun only German at threshold 0.2, and count the final output."""
    source = create_store(spark, tables)
    target = create_temp_folder(spark, "survivors")
    deduplicate_store(spark, source, target)
    survivors = deduplicate_store(
        spark, source, target, JaccardMatching(0.2), languages=["de"]
    )
    return survivors.groupBy("language").agg(
        F.count("*").alias("n_survivors"), F.sum(F.size("all_urls")).alias("n_rows")
    )


DEDUP_LANGUAGE_RERUN_SQL = f"""
WITH {sql.clusters(threshold="if(language = 'de', 0.2, 0.1)")}
SELECT language, count(DISTINCT cluster) AS n_survivors, count(*) AS n_rows
FROM clustered GROUP BY language
"""


def dedup_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the ``documents`` table, keeping the smallest ``doc_id`` in each cluster."""
    roles = ColumnRoles(key="doc_id", text="text", group="lang", order=(), tie_break=())
    return deduplicate_table(
        read_table(spark, tables, "documents", spread=True),
        create_temp_folder(spark, "survivors"),
        roles,
        columns=["doc_id", "lang", "source"],
    )


_DOCUMENTS_AS_PAGES = """SELECT doc_id AS url, text AS raw_text, source AS file_path,
    0 AS processed_at, lang AS language FROM documents WHERE lang IS NOT NULL"""

DEDUP_BY_ID_SQL = f"""
WITH {sql.clusters(source=sql.distances(_DOCUMENTS_AS_PAGES))}
SELECT cluster AS doc_id, language AS lang, first(file_path ORDER BY url) AS source,
       list(url ORDER BY url) AS all_ids
FROM clustered GROUP BY ALL
"""


def incremental_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Build a corpus from all but the last day, merge in that day, and report cluster growth."""
    day = utc_date("processed_at")
    last_day = read_table(spark, tables, "stored_docs").agg(F.max(day)).first()[0]
    documents = _read_documents(spark, tables)
    corpus = IncrementalCorpus(spark, create_temp_folder(spark, "corpus"))
    corpus.merge(documents.filter(day < F.lit(last_day)), f"before-{last_day}")
    corpus.merge(documents.filter(day == F.lit(last_day)), str(last_day))
    return corpus.growth(since=1)


def corpus_export(spark: SparkSession, tables: str) -> DataFrame:
    """Merge two batches of archives into a corpus, exporting it as a regular store after each."""
    folder = create_temp_folder(spark, "corpus")
    target = create_temp_folder(spark, "export")
    for batch_id in range(2):
        documents = _read_documents(spark, tables).filter(
            f"pmod(hash(file_path), 2) = {batch_id}"
        )
        IncrementalCorpus(spark, folder).merge(documents, batch_id)
        exported = CorpusReader(spark, folder).export(target)
    return exported


def dup_components(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each page to its near-duplicate cluster (connected component)."""
    return cluster_reports.page_components(_read_documents(spark, tables))


DUP_COMPONENTS_SQL = f"""
WITH {sql.CLUSTERS}
SELECT language, url, cluster AS component_url,
       count(*) OVER (PARTITION BY language, cluster) AS n_urls
FROM (SELECT DISTINCT language, url, cluster FROM clustered)
"""


def survivor_map(spark: SparkSession, tables: str) -> DataFrame:
    """Map each page to its cluster's survivor, with the maximum Jaccard distance between them."""
    return cluster_reports.map_pages_to_survivors(_read_documents(spark, tables))


SURVIVOR_MAP_SQL = f"""
WITH {sql.CLUSTERS}
SELECT language, c.url, s.url AS survivor_url, count(*) FILTER (c.id <> s.id) AS n_dropped,
       max(coalesce(distance, 1)) AS max_distance
FROM clustered c JOIN survivors s USING (language, cluster)
LEFT JOIN distances ON a = c.id AND b = s.id GROUP BY ALL
"""


def dedup_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many documents and bytes deduplication removes per language."""
    return cluster_reports.summarize_dedup_savings(_read_documents(spark, tables))


DEDUP_REPORT_SQL = f"""
WITH {sql.CLUSTERS}
SELECT c.language, count(*) AS n_rows, count(DISTINCT c.url) AS n_urls, count(s.id) AS n_survivors,
       (count(*) - count(s.id)) / count(*) AS removed_share,
       sum(coalesce(strlen(c.raw_text), 0))::BIGINT AS bytes_before,
       sum(coalesce(strlen(s.raw_text), 0))::BIGINT AS bytes_after
FROM clustered c LEFT JOIN survivors s ON s.id = c.id GROUP BY ALL
"""


def dedup_yield_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Count new unique documents per day to show whether more chunks are worth fetching."""
    return cluster_reports.yield_by_day(_read_documents(spark, tables))


DEDUP_YIELD_BY_DAY_SQL = f"""
WITH {sql.CLUSTERS}
SELECT *, n_new / n_rows AS new_share,
       sum(n_new) OVER (PARTITION BY language ORDER BY day)::BIGINT AS corpus_size
FROM (SELECT c.language, make_timestamp(epoch_us(c.processed_at))::DATE AS day,
             count(*) AS n_rows, count(s.id) AS n_new
      FROM clustered c LEFT JOIN survivors s ON s.id = c.id GROUP BY ALL)
"""


def cluster_size_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count clusters by language and size."""
    return cluster_reports.size_distribution(_read_documents(spark, tables))


CLUSTER_SIZE_DISTRIBUTION_SQL = f"""
WITH {sql.CLUSTERS}
SELECT language, size, count(*) AS n_clusters, sum(n)::BIGINT AS n_rows
FROM (SELECT language, count(DISTINCT url) AS size, count(*) AS n
      FROM clustered GROUP BY language, cluster)
GROUP BY ALL
"""


def largest_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten largest clusters per language by row count."""
    return cluster_reports.largest_clusters(_read_documents(spark, tables), count=10)


LARGEST_CLUSTERS_SQL = f"""
WITH {sql.CLUSTERS}
SELECT language,
       row_number() OVER (PARTITION BY language ORDER BY n_rows DESC, survivor_url)::INT AS rank,
       * EXCLUDE (language)
FROM (SELECT language, s.url AS survivor_url, count(*) AS n_rows, count(DISTINCT c.url) AS n_urls,
             min(c.processed_at) AS first_at, max(c.processed_at) AS last_at
      FROM clustered c JOIN survivors s USING (language, cluster) GROUP BY ALL)
QUALIFY rank <= 10
"""


def cluster_chain_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Count the hops from each page to its survivor to detect long chains of transitive matches."""
    return compute_chain_depths(_read_documents(spark, tables))


CLUSTER_CHAIN_DEPTH_SQL = f"""
WITH {sql.CLUSTERS},
walks AS (
    SELECT language, url, url AS survivor_url, 0 AS hops, size
    FROM survivors
    JOIN (SELECT language, cluster, count(DISTINCT url) AS size FROM clustered GROUP BY ALL)
    USING (language, cluster) WHERE size > 1
    UNION
    SELECT w.language, n.url_b, survivor_url, hops + 1, size
    FROM walks w JOIN neighbours n ON n.language = w.language AND n.url_a = w.url
    WHERE hops + 1 < size)
SELECT language, url, survivor_url, min(hops) AS hops FROM walks GROUP BY ALL
"""


def dedup_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compare deduplication results at distance thresholds 0.05, 0.1, 0.15 and 0.2."""
    return threshold_sweep(_read_documents(spark, tables))


DEDUP_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(f"""(
WITH {sql.clusters(threshold=f"{percent} / 100")}
SELECT language, {percent} AS threshold_percent,
       (SELECT count(*) FROM neighbours n WHERE n.language = c.language AND url_a < url_b)
           AS n_pairs,
       count(*) AS n_clusters, max(size) AS max_urls
FROM (SELECT language, count(DISTINCT url) AS size FROM clustered GROUP BY language, cluster) c
GROUP BY language)""" for percent in (5, 10, 15, 20))


def token_frequencies_after_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Compare token counts before and after deduplication."""
    return cluster_reports.token_inflation(_read_documents(spark, tables))


TOKEN_FREQUENCIES_AFTER_DEDUP_SQL = f"""
WITH {sql.CLUSTERS}
SELECT language, token, count(*) AS n_before,
       count(*) FILTER (id IN (SELECT id FROM survivors)) AS n_after
FROM (SELECT id, language, unnest({sql.tokens("raw_text")}) AS token FROM docs)
WHERE token <> '' GROUP BY language, token
"""
