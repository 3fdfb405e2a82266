"""The staging folder for archives awaiting ingestion."""

import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions.paths import ARCHIVE_SUFFIX
from pagesieve.sources.filesystem import (
    HadoopPath,
    resolve_filesystem,
    write_file_atomically,
)
from pagesieve.sources.tables import FILE_SCHEMA

log = logging.getLogger(__name__)

# By default, a file stream ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Large enough to amortize the few seconds of fixed overhead per batch.
FULL_BATCH_BYTES = 128 << 20

_ARCHIVE_READ_OPTIONS = {
    "pathGlobFilter": f"*{ARCHIVE_SUFFIX}",
    "recursiveFileLookup": "true",
}

# Files staged by this module are named after their source URI, percent-encoded and split into
# path segments that each start with this prefix and fit any file system's name length limit.
_ORIGIN_PREFIX = "origin~"
_MAX_SEGMENT_LENGTH = 200


@dataclass(frozen=True)
class StagingFolder:
    """A folder of ``*.wet.gz`` files. Other files, such as ``*.tmp``, are ignored.

    Consumed archives are deleted only if this run created and populated the folder. In externally
    managed folders they are kept, and ``Ingest.disposable_archives`` lists those safe to delete.
    """

    spark: SparkSession
    path: str
    owned: bool

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "StagingFolder":
        """Open an externally managed folder, creating it if it is missing."""
        location = HadoopPath(spark, path)
        location.make_folder()
        return cls(spark, location.qualified, owned=False)

    @classmethod
    def holding(cls, files: DataFrame) -> "StagingFolder":
        """Create a scratch folder and stage ``files(path, content)`` in it from the executors."""
        stage_files(
            files, folder := scratch.create_temp_folder(files.sparkSession, "staging")
        )
        return cls(files.sparkSession, folder, owned=True)

    def read(self) -> DataFrame:
        """Read the currently staged archives as ``path, content``, including empty files."""
        reader = self.spark.read.format("binaryFile").options(**_ARCHIVE_READ_OPTIONS)
        files = (
            reader.schema(FILE_SCHEMA).load(self.path).select(_origin_path(), "content")
        )
        empty_paths = self.find_empty()
        return files.union(self.read_empty(empty_paths)) if empty_paths else files

    def stream(self, max_files: int) -> DataFrame:
        """Stream incoming archives as ``path, content``, at most ``max_files`` per batch."""
        return self._stream(maxFilesPerTrigger=max_files)

    def backlog(self, files_per_batch: int) -> DataFrame:
        """Like :meth:`stream`, with batches sized for the currently staged archives.

        If the archives are so small that ``files_per_batch`` of them do not fill a batch, batches
        are limited by bytes instead of file count.
        """
        n_files, n_bytes = HadoopPath(self.spark, self.path).usage()
        if (
            n_files > files_per_batch
            and n_bytes / n_files * files_per_batch < FULL_BATCH_BYTES
        ):
            # Disable the file listing cache, or Spark would end a batch when the cache runs out.
            return self._stream(maxBytesPerTrigger=FULL_BATCH_BYTES, maxCachedFiles=0)
        return self.stream(files_per_batch)

    def _stream(self, **limits: int) -> DataFrame:
        return (
            self.spark.readStream.format("binaryFile")
            .schema(FILE_SCHEMA)
            .options(**_ARCHIVE_READ_OPTIONS, **limits)
            .option("maxFileAge", UNLIMITED_FILE_AGE)
            .option("cleanSource", "delete" if self.owned else "off")
            .load(self.path)
            .select(_origin_path(), "content")
        )

    def find_empty(self) -> set[str]:
        """Return the paths of zero-byte archives, which Spark's file sources skip."""
        try:
            prefix = self.path.removesuffix(resolve_filesystem(self.path)[1])
        except (OSError, pa.ArrowException) as error:
            log.warning("Empty archives in %s go unreported: %s", self.path, error)
            return set()
        return {prefix + file.path for file in self._archives() if file.size == 0}

    def read_empty(self, paths: Collection[str]) -> DataFrame:
        """Build ``path, content`` rows for the archives returned by :meth:`find_empty`."""
        paths_df = self.spark.createDataFrame(pa.table({"path": list(paths)}))
        return paths_df.select(_origin_path(), F.lit(b"").alias("content"))

    def release(self) -> None:
        """Delete the archives left in an owned folder once a stream has committed all of them.

        Spark cleans up a batch only when the next one starts, so the last batch's files remain.
        """
        if self.owned:
            filesystem, _ = resolve_filesystem(self.path)
            for file in self._archives():
                try:
                    filesystem.delete_file(file.path)
                except FileNotFoundError:
                    continue

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, root = resolve_filesystem(self.path)
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        return [e for e in entries if e.is_file and e.path.endswith(ARCHIVE_SUFFIX)]


def stage_files(files: DataFrame, folder: str) -> None:
    """Write ``files(path, content)`` to a folder from the executors, named by source path."""
    staged = stage_files_lazily(files, folder, only=F.lit(True))
    staged.write.mode("append").format("noop").save()


def stage_files_lazily(files: DataFrame, folder: str, only: Column) -> DataFrame:
    """Like :func:`stage_files`, but lazy and limited to the files that match ``only``.

    Files are written when the result is evaluated. It holds every ``path`` with a ``put`` flag
    indicating whether that file was staged.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        for batch in batches:
            for origin, content, should_stage in zip(*batch.columns):
                if should_stage.as_py():
                    name = _staged_name(origin.as_py())
                    write_file_atomically(
                        filesystem, f"{root}/{name}", content.as_buffer()
                    )
            yield batch.select(["path", "put"])

    flagged_files = files.select("path", "content", only.alias("put"))
    return flagged_files.mapInArrow(write_files, "path string, put boolean")


def _staged_name(origin: str) -> str:
    encoded = quote(origin, safe="")
    ends = range(len(encoded), 0, -_MAX_SEGMENT_LENGTH) or [0]
    return "/".join(
        _ORIGIN_PREFIX + encoded[max(end - _MAX_SEGMENT_LENGTH, 0) : end]
        for end in ends[::-1]
    )


def _origin_path() -> Column:
    """Decode the source URI from a staged file's path, falling back to the path itself."""
    segments = f"substring(path, instr(path, '/{_ORIGIN_PREFIX}'))"
    decoded = f"try_url_decode(replace({segments}, '/{_ORIGIN_PREFIX}', ''))"
    return F.expr(
        f"coalesce(if(contains(path, '/{_ORIGIN_PREFIX}'), {decoded}, NULL), path) AS path"
    )
