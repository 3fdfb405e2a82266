"""Column expressions for parsing the paths of crawl archive files (*chunks*)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_SUFFIX = ".wet.gz"


def is_archive(path: Column | str) -> Column:
    """Check whether a path names a complete archive rather than an in-progress download."""
    return F.endswith(path, F.lit(ARCHIVE_SUFFIX))


def chunk_name(path: Column | str) -> Column:
    """Return the last non-empty path segment, or null if there is none."""
    return F.nullif(F.substring_index(F.rtrim(path, F.lit("/")), "/", -1), F.lit(""))


def crawl_name(path: Column | str, parent: str = "crawls") -> Column:
    """Return the path segment after the first ``parent`` segment, or null if there is none."""
    segments = F.split(path, "/")
    return F.get(
        segments, F.nullif(F.array_position(segments, parent), F.lit(0)).cast("int")
    )
