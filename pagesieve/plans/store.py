"""Plans that write ``stored_docs`` to a store partitioned by language."""

from pyspark.sql import DataFrame, SparkSession

from pagesieve.jobs.maintenance import compact_store, compare_file_stats, repair_store
from pagesieve.operators.counts import is_selected_language
from pagesieve.plans import sql
from pagesieve.scratch import create_temp_folder
from pagesieve.sources.store import read_store, write_store
from pagesieve.sources.tables import read_table
from pagesieve.streaming import runner
from pagesieve.streaming.replay import replay_table


def create_store(spark: SparkSession, tables: str) -> str:
    """Write all documents to a new store and return its folder."""
    folder = create_temp_folder(spark, "store")
    write_store(read_table(spark, tables, "stored_docs"), folder, compression="snappy")
    return folder


def lang_filter_store(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents in the preset languages to a new store and read them back."""
    folder = create_temp_folder(spark, "store")
    write_store(
        read_table(spark, tables, "stored_docs").filter(is_selected_language()), folder
    )
    return read_store(spark, folder)


PRESET_DOCUMENTS_SQL = (
    f"SELECT * FROM stored_docs WHERE language IN {sql.PRESET_LANGUAGES_SQL}"
)


def lang_partition_read(spark: SparkSession, tables: str) -> DataFrame:
    """Read the German documents from a full store, pruning all other language partitions."""
    return read_store(spark, create_store(spark, tables), languages=["de"])


GERMAN_DOCUMENTS_SQL = "SELECT * FROM stored_docs WHERE language = 'de'"


def store_replay_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Remove the duplicate rows added by retried batches and re-ingested chunks."""
    return repair_store(
        read_table(spark, tables, "stored_docs"), create_temp_folder(spark, "store")
    )


STORE_REPLAY_REPAIR_SQL = """
SELECT url, raw_text, file_path, min(processed_at) AS processed_at, language, count(*) AS n_copies
FROM stored_docs GROUP BY ALL
"""


def store_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all documents into a store, compact it, and compare file stats before and after."""
    streamed_folder = create_temp_folder(spark, "store")
    runner.drain(
        replay_table(spark, tables, "stored_docs"),
        lambda documents, batch_id: write_store(
            documents, streamed_folder, batch_id, "snappy"
        ),
        create_temp_folder(spark, "checkpoint"),
    )
    compacted_folder = create_temp_folder(spark, "compacted")
    compact_store(read_store(spark, streamed_folder), compacted_folder)
    return compare_file_stats(spark, streamed_folder, compacted_folder)
