"""Incrementally deduplicate a corpus, one batch at a time."""

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.hashing import digest
from pagesieve.operators.clusters import collect_members, build_version_edges
from pagesieve.operators.components import with_component
from pagesieve.operators.matching import (
    FINGERPRINT_SCHEMA,
    FINGERPRINT_VERSION,
    JaccardMatching,
    compute_fingerprints,
)
from pagesieve.operators.similarity import SimilarityIndex
from pagesieve.operators.skew import first_rows, lookup_join
from pagesieve.session import apply_job_settings
from pagesieve.sources.filesystem import require_disjoint_paths
from pagesieve.sources.state import CommitLog, VersionedTable, latest_by, pin_setting
from pagesieve.sources.store import read_store, require_no_other_languages, write_store
from pagesieve.sources.tables import DOCUMENT_SCHEMA

log = logging.getLogger(__name__)

# Bump on any change to the tables, so that a corpus with an incompatible layout is rejected.
_LAYOUT_VERSION = 2

_PAGE_KEY = ["language", "url"]
# Sort order for selecting a survivor. The text is only used as the final tiebreaker.
_ORDER_COLUMNS = ["processed_at", "url", "file_path", "language"]
_CLUSTER_COLUMNS = ["cluster", *_ORDER_COLUMNS, "n_rows", "n_urls"]
_CLUSTER_SCHEMA = (
    "url string, file_path string, processed_at timestamp, language string, "
    "n_rows bigint, n_urls bigint"
)
_DOCUMENT_COLUMNS = ["url", "raw_text", "file_path", "processed_at", "language"]
EXPORT_SCHEMA = f"{DOCUMENT_SCHEMA}, all_urls array<string>"


class CorpusReader:
    """Reads the output of an :class:`IncrementalCorpus`, which consists of five tables:

    * ``sets``: distinct token sets, including those of dropped rows, which new pages may match;
    * ``members``: every URL and token set with its originally assigned cluster;
    * ``redirects``: a direct mapping from each merged cluster to its current cluster;
    * ``clusters``: each cluster's survivor (without its text), ``n_rows`` and ``n_urls``;
    * ``texts``: the texts of current and former survivors. Never read during a merge.
    """

    def __init__(self, spark: SparkSession, corpus_dir: str):
        def make_cluster_table(name: str, columns_ddl: str) -> VersionedTable:
            schema = f"cluster binary, {columns_ddl}"
            return VersionedTable(
                spark, f"{corpus_dir}/{name}", schema, latest_by(["cluster"])
            )

        member_schema = (
            "language string, url string, set_id binary, n_rows bigint, cluster binary"
        )
        self._spark, self._folder = spark, corpus_dir
        self._commits = CommitLog(spark, corpus_dir)
        self._sets = VersionedTable(spark, f"{corpus_dir}/sets", FINGERPRINT_SCHEMA)
        self._members = VersionedTable(spark, f"{corpus_dir}/members", member_schema)
        self._texts = VersionedTable(spark, f"{corpus_dir}/texts", DOCUMENT_SCHEMA)
        self._redirects = make_cluster_table("redirects", "current binary")
        self._clusters = make_cluster_table("clusters", _CLUSTER_SCHEMA)

    @property
    def version(self) -> int:
        """The number of batches merged so far."""
        return self._commits.version

    def clusters(self, version: int | None = None) -> DataFrame:
        """Return each cluster's counts and survivor (no text) at ``version``, or the latest."""
        clusters = self._clusters.read(self.version if version is None else version)
        return clusters.filter("n_rows > 0")

    def survivors(self) -> DataFrame:
        """Return :meth:`clusters` with each survivor's text."""
        texts = first_rows(self._texts.read(self.version), _ORDER_COLUMNS, ["raw_text"])
        joined = self.clusters().join(texts, _ORDER_COLUMNS)
        return joined.select("cluster", *_DOCUMENT_COLUMNS, "n_rows", "n_urls")

    def members(self) -> DataFrame:
        """Return every page with its current ``cluster`` and its ``n_rows``."""
        version = self.version
        members = self._redirected(self._members.read(version), version)
        return members.groupBy("cluster", *_PAGE_KEY).agg(
            F.sum("n_rows").alias("n_rows")
        )

    def growth(self, since: int) -> DataFrame:
        """Count each cluster's rows, new rows and predecessors relative to version ``since``."""
        baseline = (
            self._redirected(
                self.clusters(since).select("cluster", "n_rows"), self.version
            )
            .groupBy("cluster")
            .agg(F.sum("n_rows").alias("old_rows"), F.count("*").alias("old_clusters"))
        )
        return (
            self.clusters()
            .join(baseline, "cluster", "left")
            .selectExpr(
                *_PAGE_KEY,
                "n_rows",
                "n_rows - coalesce(old_rows, 0) AS n_new_rows",
                "coalesce(old_clusters, 0) AS n_old_clusters",
            )
        )

    def export(self, target_dir: str) -> DataFrame:
        """Write the survivors with ``all_urls`` as a regular document store and return it.

        Overwrites any previous export. Rejects a target containing a language not in the corpus.
        """
        if not self.version:
            raise FileNotFoundError(f"nothing has been merged into {self._folder}")
        require_disjoint_paths(self._spark, self._folder, target_dir)
        with scratch.scope(), apply_job_settings(self._spark):
            clusters = scratch.checkpoint(self.clusters())
            require_no_other_languages(clusters, target_dir)
            texts = self._texts.read(self.version)
            singletons, remaining = _split_unique_matches(
                texts, _ORDER_COLUMNS, clusters.filter("n_rows = 1")
            )
            all_urls = collect_members("url", name=F.min("url")).alias("all_urls")
            cluster_urls = clusters.join(
                self.members().groupBy("cluster").agg(all_urls), "cluster"
            )
            survivors = (
                first_rows(remaining, _ORDER_COLUMNS, ["raw_text"])
                .join(cluster_urls.hint("merge"), _ORDER_COLUMNS)
                .select(*_DOCUMENT_COLUMNS, "all_urls")
                .union(singletons.select(*_DOCUMENT_COLUMNS, F.array("url")))
            )
            write_store(survivors, target_dir, compression="zstd")
        return read_store(self._spark, target_dir, EXPORT_SCHEMA)

    def _redirected(self, df: DataFrame, version: int) -> DataFrame:
        """Resolve each ``cluster`` through the redirects as of ``version``."""
        cluster_ids = df.select("cluster").distinct()
        redirects = scratch.checkpoint_with_metrics(
            self._redirects.read(version, cluster_ids)
        )
        return (
            lookup_join(df, redirects, "cluster", "left")
            .withColumn("cluster", F.coalesce("current", "cluster"))
            .select(*df.columns)
        )


class IncrementalCorpus(CorpusReader):
    """Maintains the deduplicated result of all merged batches, independent of merge order.

    A merge fingerprints only the new texts, and its write volume is proportional to the batch and
    the affected clusters. It scans the stored signatures once and reads no stored text.
    """

    def __init__(
        self,
        spark: SparkSession,
        corpus_dir: str,
        matching: JaccardMatching = JaccardMatching(),
    ):
        super().__init__(spark, corpus_dir)
        # Stored signatures are only valid for the threshold they were computed with.
        versions = f"v{FINGERPRINT_VERSION}.{_LAYOUT_VERSION}"
        settings = [type(matching).__name__, *astuple(matching), versions]
        pin_setting(spark, corpus_dir, "matching", "-".join(map(str, settings)))
        self._matching = matching

    def merge(self, documents: DataFrame, batch_id: int | str) -> None:
        """Merge a batch into the corpus. The merge is atomic and idempotent per ``batch_id``."""
        if self._commits.has(batch_id):
            log.info("Batch %s was merged before", batch_id)
            return
        base_version = self.version
        version = base_version + 1
        documents = documents.filter("language IS NOT NULL")
        with scratch.scope(), apply_job_settings(self._spark):
            fingerprints = scratch.save(
                compute_fingerprints(documents, self._matching, _PAGE_KEY),
                "fingerprints",
            )
            anchors, labels = self._link(fingerprints, base_version)
            cluster_ids, old_clusters = self._name_components(
                anchors, labels, base_version
            )

            self._sets.write(version, _find_new_sets(fingerprints, anchors))
            self._members.write(
                version, _build_new_members(fingerprints, labels, cluster_ids)
            )
            members = self._members.changes_of(version)
            self._redirects.write(
                version, self._new_redirects(old_clusters, base_version)
            )
            self._clusters.write(
                version,
                _build_cluster_updates(documents, members, old_clusters, anchors),
            )
            updated_clusters = self._clusters.changes_of(version)
            self._texts.write(
                version, _select_new_survivors(documents, updated_clusters)
            )
        self._commits.commit(batch_id)
        log.info("Merged batch %s as version %d", batch_id, version)

    def _link(
        self, fingerprints: DataFrame, base_version: int
    ) -> tuple[scratch.Measured, scratch.Measured]:
        """Link the new rows to each other and to the clusters in ``base_version``.

        Returns the anchors (existing sets and pages that the batch may match, each as a ``vertex``
        with its ``cluster``) and the connected components of the batch and those clusters.
        """
        # Put all stored sets on one side, since they have already been compared with each other.
        stored_sets = self._sets.read(base_version).withColumn(
            "new_url", F.lit(None).cast("string")
        )
        index = SimilarityIndex.build(
            fingerprints.withColumn("new_url", F.col("url")),
            self._matching.threshold,
            side="new_url",
            known=stored_sets if base_version else None,
        )
        vertices = F.explode(F.array("set_id", digest(*_PAGE_KEY))).alias("vertex")
        lookup_keys = scratch.checkpoint_with_metrics(
            fingerprints.select(vertices)
            .union(index.sets.frame.select("set_id"))
            .distinct()
        )
        stored_vertices = self._members.read(base_version).select(vertices, "cluster")
        anchors = scratch.checkpoint_with_metrics(
            lookup_join(stored_vertices, lookup_keys, "vertex", "semi").distinct()
        )
        if anchors.rows:
            anchors = scratch.checkpoint_with_metrics(
                self._redirected(anchors.frame, base_version).distinct()
            )
        page_edges = fingerprints.select(digest(*_PAGE_KEY).alias("vertex"), "set_id")
        edges = build_version_edges(fingerprints).union(
            lookup_join(page_edges, anchors, "vertex", "semi")
        )
        return anchors, index.components(edges.union(anchors.frame))

    def _name_components(
        self, anchors: scratch.Measured, labels: scratch.Measured, base_version: int
    ) -> tuple[scratch.Measured, DataFrame]:
        """Give each component the ID of its largest existing cluster, to limit redirect updates.

        Returns that mapping, and the affected existing clusters with their ``current`` cluster ID.
        """
        affected_ids = scratch.checkpoint_with_metrics(
            anchors.frame.select("cluster").distinct()
        )
        old_clusters = self._clusters.read(base_version, affected_ids.lookup)
        old_clusters = scratch.checkpoint(
            with_component(old_clusters, "cluster", labels, "label")
        )
        largest = F.expr("max(struct(n_rows, cluster)).cluster AS component")
        cluster_ids = scratch.checkpoint_with_metrics(
            old_clusters.groupBy(F.col("label").alias("vertex")).agg(largest)
        )
        return cluster_ids, with_component(
            old_clusters, "label", cluster_ids, "current"
        )

    def _new_redirects(self, old_clusters: DataFrame, base_version: int) -> DataFrame:
        """Build redirects for newly merged clusters and update those that pointed to them."""
        merged = scratch.checkpoint_with_metrics(
            old_clusters.filter("cluster != current").select("cluster", "current")
        )
        if not merged.rows:
            return merged.frame
        old_redirects = self._redirects.read(base_version).toDF("earlier", "cluster")
        updated_redirects = lookup_join(old_redirects, merged, "cluster")
        return merged.frame.union(updated_redirects.select("earlier", "current"))


def _split_unique_matches(
    df: DataFrame, key_columns: list[str], lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is unique and in ``lookup_keys``, and the remaining rows.

    Most rows fall in the first group, which needs no shuffle. Keys are compared by 64-bit hash, and
    colliding rows go to the second group. All rows do if its keys are too large to broadcast.
    """
    key_hash = F.xxhash64(*key_columns)
    remaining_keys = scratch.checkpoint_with_metrics(
        df.select(key_hash.alias("_key"), F.lit(False).alias("wanted"))
        .union(lookup_keys.dropna(subset=key_columns).select(key_hash, F.lit(True)))
        .groupBy("_key")
        .agg(F.expr("count_if(NOT wanted) = 1 AND any(wanted) AS plain"))
        .filter("NOT plain")
        .select("_key")
    )
    if not remaining_keys.is_small:
        return df.limit(0), df
    join_condition = key_hash == F.col("_key")
    return df.join(remaining_keys.lookup, join_condition, "anti"), df.join(
        remaining_keys.lookup, join_condition, "semi"
    )


def _find_new_sets(fingerprints: DataFrame, anchors: scratch.Measured) -> DataFrame:
    """Return one fingerprint for each token set that is not yet in the corpus."""
    sets = fingerprints.drop(*_PAGE_KEY)
    stored_ids = anchors.select("vertex AS set_id")
    new_ids = lookup_join(fingerprints.select("set_id"), stored_ids, "set_id", "anti")
    unique_matches, remaining = _split_unique_matches(sets, ["set_id"], new_ids)
    deduplicated = remaining.dropDuplicates(["set_id"])
    return unique_matches.unionByName(
        deduplicated.join(stored_ids.lookup, "set_id", "anti")
    )


def _select_new_survivors(
    documents: DataFrame, updated_clusters: DataFrame
) -> DataFrame:
    """Return the documents in the batch that are survivors of the updated clusters."""
    documents = documents.select(_DOCUMENT_COLUMNS)
    unique_matches, remaining = _split_unique_matches(
        documents, _ORDER_COLUMNS, updated_clusters
    )
    deduplicated = first_rows(remaining, _ORDER_COLUMNS, ["raw_text"])
    return unique_matches.unionByName(
        deduplicated.join(updated_clusters, _ORDER_COLUMNS, "semi")
    )


def _build_new_members(
    fingerprints: DataFrame, labels: scratch.Measured, cluster_ids: scratch.Measured
) -> DataFrame:
    labelled = with_component(fingerprints, "set_id", labels, "label")
    return (
        with_component(labelled, "label", cluster_ids, "cluster")
        .groupBy(*_PAGE_KEY, "set_id", "cluster")
        .agg(F.count("*").alias("n_rows"))
    )


def _build_cluster_updates(
    documents: DataFrame,
    members: DataFrame,
    old_clusters: DataFrame,
    anchors: scratch.Measured,
) -> DataFrame:
    """Return each affected cluster's new state, or a tombstone (``n_rows = 0``) if merged away."""
    pages = (
        members.groupBy(*_PAGE_KEY, "cluster")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(
            anchors.select("vertex").lookup,
            digest(*_PAGE_KEY) == F.col("vertex"),
            "left",
        )
        .withColumn("n_urls", F.expr("if(vertex IS NULL, 1L, 0L)"))
    )
    candidates = first_rows(
        documents.select(_ORDER_COLUMNS), _PAGE_KEY, _ORDER_COLUMNS
    ).join(pages, _PAGE_KEY)
    survivors = (
        candidates.select(_CLUSTER_COLUMNS)
        .union(
            old_clusters.withColumn("cluster", F.col("current")).select(
                _CLUSTER_COLUMNS
            )
        )
        .groupBy("cluster")
        .agg(
            F.min(F.struct(_ORDER_COLUMNS)).alias("first"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_urls").alias("n_urls"),
        )
        .select("cluster", "first.*", "n_rows", "n_urls")
    )
    tombstones = old_clusters.filter("cluster != current").selectExpr(
        "cluster", "0L AS n_rows"
    )
    return survivors.unionByName(tombstones, allowMissingColumns=True)
