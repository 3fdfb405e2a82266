"""Deduplicate a document store, or any table of texts."""

import logging
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.operators.clusters import (
    Clustering,
    ColumnRoles,
    materialize_fingerprints,
)
from pagesieve.operators.matching import JaccardMatching
from pagesieve.session import apply_job_settings
from pagesieve.sources.filesystem import require_disjoint_paths
from pagesieve.sources.store import (
    UncheckedStore,
    read_store,
    require_no_other_languages,
    write_store,
)
from pagesieve.sources.tables import DOCUMENT_SCHEMA, write_table

log = logging.getLogger(__name__)

_CLUSTERED_SCHEMA = f"{DOCUMENT_SCHEMA}, component_id bigint"
SURVIVOR_SCHEMA = f"{_CLUSTERED_SCHEMA}, all_urls array<string>"
MEMBER_SCHEMA = "language string, url string, survivor string, n_rows bigint"


def deduplicate_store(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    matching: JaccardMatching = JaccardMatching(),
    languages: Sequence[str] | None = None,
    members: str | None = None,
) -> DataFrame:
    """Write one survivor per cluster in ``source_dir`` to ``target_dir`` and return that store.

    All languages, or just ``languages``, are processed in one job, and each overwrites only its own
    partition. A run over all languages rejects a target containing a language not in the source.
    Unreadable input files are logged and skipped.

    Each survivor lists the URL of every row in its cluster in ``all_urls``. If clusters are too
    large for that, pass a ``members`` path. Membership is then written there, one row per page, and
    ``all_urls`` is omitted.
    """
    output_dirs = [target_dir] if members is None else [target_dir, members]
    for path_a, path_b in combinations([source_dir, *output_dirs], 2):
        require_disjoint_paths(spark, path_a, path_b)
    with scratch.scope(), apply_job_settings(spark):
        clustering = _cluster_store(
            UncheckedStore.at(spark, source_dir, languages), matching
        )
        for output_dir in output_dirs if languages is None else ():
            require_no_other_languages(clustering.rows, output_dir)
        if members is None:
            survivors, schema = (
                clustering.survivors_with_members("all_urls"),
                SURVIVOR_SCHEMA,
            )
        else:
            survivors, schema = clustering.survivors(), _CLUSTERED_SCHEMA
            pages = clustering.membership().select(
                "language", "url", "survivor", "n_rows"
            )
            write_store(pages, members, compression="zstd")
        survivors_with_ids = survivors.withColumn(
            "component_id", F.monotonically_increasing_id()
        )
        write_store(survivors_with_ids, target_dir, compression="zstd")

    language_counts = (
        read_store(spark, target_dir, schema, languages).groupBy("language").count()
    )
    for language, count in language_counts.toLocalIterator():
        log.info(
            "Finished language %s: %d documents in %s", language, count, target_dir
        )
    return read_store(spark, target_dir, schema)


def read_members(spark: SparkSession, members: str) -> DataFrame:
    """Read a membership store: one row per page, with its ``survivor`` and ``n_rows``."""
    return read_store(spark, members, MEMBER_SCHEMA)


def deduplicate_table(
    df: DataFrame,
    target_dir: str,
    roles: ColumnRoles,
    matching: JaccardMatching = JaccardMatching(),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate any table, write the survivors' ``columns`` as Parquet and return the result.

    ``all_ids`` lists the keys in each cluster, like ``all_urls`` in :func:`deduplicate_store`.
    """
    with scratch.scope(), apply_job_settings(df.sparkSession):
        survivors = Clustering.of(df, matching, roles).survivors_with_members("all_ids")
        return write_table(
            survivors.select(*(columns or df.columns), "all_ids"), target_dir
        )


def _cluster_store(store: UncheckedStore, matching: JaccardMatching) -> Clustering:
    """Cluster a store, skipping corrupt files.

    The fingerprinting pass decodes every column, so it also detects the corruption.
    """
    store = store.labelled()
    fingerprints = materialize_fingerprints(
        store.rows, matching, keep=["file_path", "file"]
    )
    exclude_corrupt = store.find_damage(fingerprints).leave_out
    return Clustering.of_fingerprints(
        exclude_corrupt(store.rows), exclude_corrupt(fingerprints), matching
    )
