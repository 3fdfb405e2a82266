"""Folder operations on any file system that Spark supports."""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme and authority."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file; fail if it exists."""
        self._fs.create(self._path, False).close()

    def count(self, pattern: str = "*") -> int:
        """Count the entries under the folder that match a glob; 0 if the folder is missing."""
        return len(self._fs.globStatus(self._path.suffix(f"/{pattern}")) or ())

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob. Intended for small listings."""
        statuses = self._fs.globStatus(self._path.suffix(f"/{pattern}")) or ()
        return [status.getPath().getName() for status in statuses]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def usage(self) -> tuple[int, int]:
        """Return the number of files under the folder and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def count_splits(self) -> int:
        """Count the input splits: row groups for a Parquet file, or files for a folder."""
        if not self.is_file():
            return self._fs.getContentSummary(self._path).getFileCount()
        reader = self._jvm.org.apache.parquet.hadoop.ParquetFileReader
        return reader.readFooter(self._fs.getConf(), self._path).getBlocks().size()


class ManagedFolder(HadoopPath):
    """A folder created by this run. A run may delete only the folders that it created.

    It is deleted when :meth:`remove` is called or, unless it has been published, when the
    application exits.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def publish(self, name: str) -> None:
        """Rename the folder to its final name and cancel its deletion on application exit."""
        target = self._jvm.org.apache.hadoop.fs.Path(self._path.getParent(), name)
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"could not rename {self.qualified} to {name}")
        self._fs.cancelDeleteOnExit(self._path)
        self._path = target

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if overwriting the folder would delete anything other than one table's files."""
    location = HadoopPath(spark, folder)
    if location.is_file() or location.count() > location.count("{part-*,_*,.*.crc}"):
        raise FileExistsError(f"{folder} holds files that are not an earlier output")


def require_empty(spark: SparkSession, folder: str) -> None:
    """Raise unless the folder is empty or missing, to avoid mixing new and existing output."""
    location = HadoopPath(spark, folder)
    if location.is_file() or location.count():
        raise FileExistsError(f"{folder} is not empty")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the input and output paths are the same or one contains the other."""
    outer, inner = sorted(
        f"{HadoopPath(spark, path).qualified}/" for path in (source, target)
    )
    if inner.startswith(outer):
        raise ValueError(f"the output {target} overlaps the input {source}")


def resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path for Python workers."""
    if qualified_path.startswith("file:"):
        return fs.LocalFileSystem(), qualified_path.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", qualified_path), safe=":/@")
    )


def write_file_atomically(
    filesystem: fs.FileSystem, path: str, content: pa.Buffer | bytearray
) -> None:
    """Write a temp file and rename it, so that a failed task leaves no partial file at ``path``."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path) as output:
        output.write(content)
    filesystem.move(temp_path, path)
