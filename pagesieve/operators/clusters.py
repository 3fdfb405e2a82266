"""Cluster near-duplicate documents and select one survivor per cluster."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.hashing import digest
from pagesieve.operators.components import with_component
from pagesieve.operators.matching import JaccardMatching, compute_fingerprints
from pagesieve.operators.similarity import SimilarityIndex
from pagesieve.operators.skew import first_rows, lookup_join

# Spark's hard limit on the size of a single row.
MAX_ROW_BYTES = (1 << 31) - 1
_LIST_ENTRY_OVERHEAD = 16


@dataclass(frozen=True)
class ColumnRoles:
    """Column mapping for deduplication. The defaults match the document store's schema.

    Rows are compared on ``text`` within their ``group``; rows with a null group are excluded.
    Rows with the same group and ``key``, which must not be null, form one *page* and always
    share a cluster. The survivor is the first row by ``order``, then ``key``, then ``tie_break``.
    """

    key: str = "url"
    text: str = "raw_text"
    group: str = "language"
    order: tuple[str, ...] = ("processed_at",)
    tie_break: tuple[str, ...] = ("file_path", "raw_text")

    @property
    def page(self) -> list[str]:
        return [self.group, self.key]

    @property
    def page_order(self) -> list[str]:
        return list(dict.fromkeys([*self.order, self.key]))

    @property
    def row_order(self) -> list[str]:
        return [*self.page_order, *self.tie_break]


@dataclass(frozen=True)
class Clustering:
    """Clusters of documents linked transitively by similarity matches or a shared page key.

    Clusters are computed from fingerprints. The text is scanned once to build them, and is
    scanned again and shuffled only if the survivors are requested.
    """

    documents: DataFrame
    roles: ColumnRoles
    index: SimilarityIndex
    rows: DataFrame
    """The fingerprint of every document, with its ``cluster``."""

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        matching: JaccardMatching = JaccardMatching(),
        roles: ColumnRoles = ColumnRoles(),
        keep: Sequence[str] = (),
    ) -> "Clustering":
        """Cluster the documents; ``keep`` lists extra columns to include in :attr:`rows`."""
        fingerprints = materialize_fingerprints(documents, matching, roles, keep)
        return cls.of_fingerprints(documents, fingerprints, matching, roles)

    @classmethod
    def of_fingerprints(
        cls,
        documents: DataFrame,
        fingerprints: DataFrame,
        matching: JaccardMatching,
        roles: ColumnRoles = ColumnRoles(),
    ) -> "Clustering":
        """Cluster documents using the precomputed output of :func:`materialize_fingerprints`."""
        index = SimilarityIndex.build(fingerprints, matching.threshold, side=roles.key)
        labels = index.components(build_version_edges(fingerprints, roles))
        rows = with_component(fingerprints, "set_id", labels, "cluster")
        return cls(documents.filter(F.col(roles.group).isNotNull()), roles, index, rows)

    def pages(self) -> DataFrame:
        """Return each page's ``cluster``, ``n_rows`` and minimum survivor sort key, ``first``."""
        return self.rows.groupBy(*self.roles.page, "cluster").agg(
            F.count("*").alias("n_rows"),
            F.min(F.struct(*self.roles.page_order)).alias("first"),
        )

    def survivors(self) -> DataFrame:
        """Return the surviving document of each cluster, unchanged."""
        return self._survivors(self.pages())

    def survivors_with_members(self, name: str) -> DataFrame:
        """Return each survivor with the sorted keys of all its cluster's rows in column ``name``.

        Member lists are never truncated. If one exceeds the row size limit, the job fails with an
        error naming its survivor; :meth:`membership` has no such limit.
        """
        members = collect_members(self.roles.key, name=F.min("first")[self.roles.key])
        return self._survivors(self.pages(), members.alias(name))

    def membership(self) -> DataFrame:
        """Return one row per page with its ``cluster``, ``n_rows`` and cluster-level aggregates.

        The aggregates are the ``survivor`` key, the ``smallest`` key and ``n_pages``.
        """
        key = self.roles.key
        pages = scratch.checkpoint(self.pages())
        multi_page_clusters = scratch.checkpoint_with_metrics(
            pages.groupBy("cluster")
            .agg(
                F.min("first")[key].alias("survivor"),
                F.min(key).alias("smallest"),
                F.count("*").alias("n_pages"),
            )
            .filter("n_pages > 1")
        )
        return lookup_join(pages, multi_page_clusters, "cluster", "left").select(
            *self.roles.page,
            "cluster",
            "n_rows",
            F.coalesce("survivor", key).alias("survivor"),
            F.coalesce("smallest", key).alias("smallest"),
            F.coalesce("n_pages", F.lit(1)).alias("n_pages"),
        )

    def _survivors(self, pages: DataFrame, *aggregates: Column) -> DataFrame:
        key, group = self.roles.key, self.roles.group
        survivor_keys = pages.groupBy(group, "cluster").agg(
            F.min("first")[key].alias(key), *aggregates
        )
        aggregate_columns = survivor_keys.drop(group, "cluster", key).columns
        return (
            first_rows(self.documents, self.roles.page, self.roles.row_order)
            .join(survivor_keys.drop("cluster").hint("merge"), self.roles.page)
            .select(*self.documents.columns, *aggregate_columns)
        )


def collect_members(key: str, name: Column) -> Column:
    """Aggregate a cluster's page keys into a sorted array, repeating each key ``n_rows`` times.

    If the array exceeds the row size limit, the job fails and reports the cluster's ``name``.
    """
    # Duplicate keys are shuffled as a count and expanded only after aggregation.
    repeat_count = F.col("n_rows").cast("int").alias("times")
    entries = F.sort_array(F.collect_list(F.struct(key, repeat_count)))
    keys = F.flatten(
        F.transform(entries, lambda entry: F.array_repeat(entry[key], entry["times"]))
    )
    entry_bytes = F.octet_length(F.col(key).cast("string")) + _LIST_ENTRY_OVERHEAD
    fits_in_row = F.sum(entry_bytes * F.col("n_rows")) <= MAX_ROW_BYTES
    error_message = "the members of the cluster of %s do not fit one row; ask for a table of members"
    return F.when(fits_in_row, keys).otherwise(
        F.raise_error(F.format_string(error_message, name))
    )


def materialize_fingerprints(
    documents: DataFrame,
    matching: JaccardMatching,
    roles: ColumnRoles = ColumnRoles(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Write each document's fingerprint, page key and sort columns to a scratch table.

    Documents with a null group are skipped.
    """
    observation = Observation()
    grouped = documents.filter(F.col(roles.group).isNotNull())
    grouped = grouped.observe(
        observation, F.count_if(F.isnull(roles.key)).alias("nulls")
    )
    keep = list(dict.fromkeys([roles.group, *roles.page_order, *keep]))
    fingerprints = compute_fingerprints(
        grouped, matching, keep, roles.text, within=[roles.group]
    )
    materialized = scratch.save(fingerprints, "fingerprints")
    if observation.get["nulls"]:
        raise ValueError(f"{observation.get['nulls']} rows have no {roles.key}")
    return materialized


def build_version_edges(
    fingerprints: DataFrame, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Build edges ``(src, dst)`` from each page with multiple token sets to those sets.

    Emits one edge per row of such a page, without deduplicating.
    """
    # A collision in the 64-bit page hash is harmless: it only adds a redundant edge.
    rows = fingerprints.withColumn("_page", F.xxhash64(*roles.page))
    changed_pages = scratch.checkpoint_with_metrics(
        rows.groupBy("_page")
        .agg(F.expr("min(xxhash64(set_id)) != max(xxhash64(set_id)) AS changed"))
        .filter("changed")
    )
    versions = lookup_join(rows, changed_pages, "_page", "semi")
    return versions.select(
        digest(*roles.page).alias("src"), F.col("set_id").alias("dst")
    )
