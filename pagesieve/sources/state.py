"""Versioned Parquet tables with exactly-once batch updates."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve.operators.skew import first_rows
from pagesieve.sources.filesystem import HadoopPath
from pagesieve.sources.tables import empty_frame

# Compaction factor: this many delta folders covering equal-sized version ranges are merged into one.
ROLL_UP = 16

MergeFunction = Callable[[DataFrame], DataFrame]
"""Merges changes from several versions, identified by a ``version`` column, into net changes."""


@dataclass(frozen=True)
class CommitLog:
    """Tracks committed batches with one marker file each. Requires a single writer."""

    spark: SparkSession
    folder: str

    @property
    def version(self) -> int:
        """The number of committed batches."""
        return HadoopPath(self.spark, f"{self.folder}/commits").count()

    def has(self, batch: int | str) -> bool:
        return self._marker(batch).exists()

    def commit(self, batch: int | str) -> None:
        self._marker(batch).touch()

    def _marker(self, batch: int | str) -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self.folder}/commits/batch-{quote(str(batch), safe='')}"
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as one delta per version. Append-only unless ``fold`` is set to merge them.

    Update cost scales with batch size rather than table size. Versions are compacted in groups of
    16, then 256 and so on, which limits both the folders per read and write amplification.
    Versions start at 1. Readers request a committed version, so they never see partial output
    from a failed attempt.
    """

    spark: SparkSession
    folder: str
    schema: str
    fold: MergeFunction | None = None

    def read(self, version: int, keys: DataFrame | None = None) -> DataFrame:
        """Read the table as of ``version``, optionally filtered to rows matching ``keys``."""
        changes = self._changes(_version_ranges(version))
        if keys is not None:
            changes = changes.join(keys, keys.columns, "semi").select(*changes.columns)
        return self._folded(changes)

    def changes_of(self, version: int) -> DataFrame:
        """Return the changes written in a single version."""
        return self._changes([(version, version)]).drop("version")

    def write(self, version: int, changes: DataFrame) -> None:
        """Write a version's changes, overwriting any output from a failed attempt."""
        self._store(changes, version, version)
        first, _ = next(_version_ranges(version))
        if first < version:
            ranges = [
                bounds for bounds in _version_ranges(version - 1) if bounds[0] >= first
            ]
            self._store(
                self._folded(self._changes([*ranges, (version, version)])),
                first,
                version,
            )

    def _store(self, changes: DataFrame, first: int, last: int) -> None:
        versioned_df = changes.withColumn("version", F.lit(last))
        versioned_df.write.mode("overwrite").parquet(self._path(first, last))

    def _changes(self, ranges: Iterable[tuple[int, int]]) -> DataFrame:
        schema = f"{self.schema}, version int"
        paths = [self._path(*bounds) for bounds in ranges]
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _folded(self, changes: DataFrame) -> DataFrame:
        return (self.fold(changes) if self.fold else changes).drop("version")

    def _path(self, first: int, last: int) -> str:
        return f"{self.folder}/versions-{first}-{last}"


def latest_by(keys: Sequence[str]) -> MergeFunction:
    """Return an upsert merge function that keeps the latest row for each key."""
    return lambda changes: first_rows(changes, keys, [F.desc("version")])


def pin_setting(spark: SparkSession, folder: str, name: str, value: str) -> None:
    """Record a setting's ``value`` for a folder, raising if a different one is already recorded."""
    marker = HadoopPath(spark, f"{folder}/_{name}/{value}")
    if not marker.exists():
        if HadoopPath(spark, f"{folder}/_{name}").count():
            raise ValueError(f"{folder} was written with another {name} than {value}")
        marker.touch()


def _version_ranges(version: int) -> Iterator[tuple[int, int]]:
    """Yield the fewest ``(first, last)`` folder ranges needed to read a version, latest first."""
    while version:
        length = 1
        while version % (length * ROLL_UP) == 0:
            length *= ROLL_UP
        yield version - length + 1, version
        version -= length
