"""Plans that track crawl chunk processing using ``chunk_manifest`` and ``processed_log``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve.functions.text import trim_text
from pagesieve.jobs import manifest
from pagesieve.jobs.ingest import IngestJob
from pagesieve.operators import chunks
from pagesieve.plans import sql
from pagesieve.scratch import create_temp_folder
from pagesieve.sources.lines import append_lines, read_lines, read_log
from pagesieve.sources.tables import read_table

BASE_URL = "https://data.example.org/"


def manifest_from_gzip(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip the manifest through gzipped text, the format in which crawls publish it."""
    folder = create_temp_folder(spark, "manifest")
    append_lines(
        read_table(spark, tables, "chunk_manifest"), folder, compression="gzip"
    )
    return read_lines(spark, folder, line_end="\n")


def copy_processed_log(spark: SparkSession, tables: str) -> str:
    """Copy the processed log to a temporary folder that jobs can append to, and return its path."""
    folder = create_temp_folder(spark, "processed-log")
    append_lines(read_table(spark, tables, "processed_log"), folder)
    return folder


def manifest_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the manifest's pending chunks from ``wet_files`` and return a per-chunk report."""
    return manifest.ingest_manifest(
        manifest_from_gzip(spark, tables),
        copy_processed_log(spark, tables),
        manifest.make_table_fetcher(read_table(spark, tables, "wet_files")),
        IngestJob(spark, create_temp_folder(spark, "ingest")),
    )


def unprocessed_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pending manifest entries with their download URLs."""
    return manifest.get_pending_chunks(
        manifest_from_gzip(spark, tables), copy_processed_log(spark, tables), BASE_URL
    )


UNPROCESSED_CHUNKS_SQL = f"""
WITH {sql.MANIFEST_CTE}, {sql.PROCESSED_LOG_CTE}
SELECT line AS chunk_path, chunk_name, '{BASE_URL}' || line AS download_url
FROM listed ANTI JOIN logged USING (chunk_name)
"""


def crawl_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Report processing progress for each crawl."""
    return chunks.crawl_progress(
        read_table(spark, tables, "chunk_manifest"),
        read_table(spark, tables, "processed_log"),
    )


CRAWL_PROGRESS_SQL = f"""
WITH {sql.MANIFEST_CTE}, {sql.PROCESSED_LOG_CTE}
SELECT pieces[list_position(pieces, 'crawls') + 1] AS crawl,
       count(*) AS n_lines, count(*) FILTER (NOT done) AS n_lines_outstanding,
       count(DISTINCT chunk_name) AS n_chunks,
       count(DISTINCT chunk_name) FILTER (NOT done) AS n_chunks_outstanding,
       count(DISTINCT chunk_name) FILTER (done) / count(DISTINCT chunk_name) AS share_done
FROM (SELECT chunk_name, string_split(line, '/') AS pieces, chunk_name IN (FROM logged) AS done
      FROM listed)
GROUP BY crawl
"""


def processed_log_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Append stored chunks that are missing from the processed log, and return the full log."""
    folder = copy_processed_log(spark, tables)
    stored_chunks = chunks.chunk_names(
        read_table(spark, tables, "stored_docs"), "file_path"
    )
    added_chunks = manifest.log_chunks(stored_chunks, folder)
    return (
        read_log(spark, folder)
        .distinct()
        .join(added_chunks, F.col("line") == F.col("chunk_name"), "left")
        .select(
            F.coalesce("chunk_name", trim_text("line")).alias("chunk_name"),
            F.isnotnull("chunk_name").alias("added"),
        )
        .filter("chunk_name != ''")
        .distinct()
    )


PROCESSED_LOG_MERGE_SQL = f"""
WITH {sql.PROCESSED_LOG_CTE}
SELECT chunk_name, bool_and(added) AS added
FROM (SELECT chunk_name, false AS added FROM logged
      UNION ALL SELECT {sql.chunk_name("file_path")}, true FROM stored_docs)
WHERE chunk_name IS NOT NULL GROUP BY chunk_name
"""


def processed_files(spark: SparkSession, tables: str) -> DataFrame:
    """List the store's source archives and how many times each was ingested."""
    return chunks.source_file_stats(read_table(spark, tables, "stored_docs"))


PROCESSED_FILES_SQL = """
SELECT file_path, count(*) AS n_rows, count(DISTINCT url) AS n_urls,
       count(DISTINCT processed_at) AS n_batches,
       min(processed_at) AS first_at, max(processed_at) AS last_at
FROM stored_docs GROUP BY file_path
"""


def chunk_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each chunk's state across the manifest, processed log, staging folder and store."""
    table_names = ("chunk_manifest", "processed_log", "wet_files", "stored_docs")
    return chunks.reconcile_chunks(
        *(read_table(spark, tables, name) for name in table_names)
    )


CHUNK_RECONCILIATION_SQL = f"""
WITH {sql.MANIFEST_CTE}, {sql.PROCESSED_LOG_CTE}
SELECT *, CASE WHEN stored THEN 'stored' WHEN staged THEN 'staged'
               WHEN logged THEN 'logged_only' ELSE 'waiting' END AS state
FROM (SELECT chunk_name, bool_or(place = 1) AS listed, bool_or(place = 2) AS logged,
             bool_or(place = 3) AS staged, bool_or(place = 4) AS stored
      FROM (SELECT chunk_name, 1 AS place FROM listed
            UNION ALL SELECT chunk_name, 2 FROM logged
            UNION ALL SELECT {sql.chunk_name("path")}, 3 FROM wet_files WHERE path LIKE '%.wet.gz'
            UNION ALL SELECT {sql.chunk_name("file_path")}, 4 FROM stored_docs)
      WHERE chunk_name IS NOT NULL GROUP BY chunk_name)
"""
