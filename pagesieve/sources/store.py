"""The document store: a Parquet dataset partitioned by language."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagesieve import scratch
from pagesieve.sources.filesystem import HadoopPath
from pagesieve.sources.tables import DOCUMENT_SCHEMA, FILE_SCHEMA, empty_frame

log = logging.getLogger(__name__)

# Spark writes empty strings and nulls to the same partition, so empty strings need a sentinel.
_EMPTY_LANGUAGE = "__EMPTY__"
_NULL_LANGUAGE = "__HIVE_DEFAULT_PARTITION__"

# These levels compress text much faster than the defaults, at the cost of about 10% larger files.
_COMPRESSION_LEVELS = {
    "zlib.compress.level": "FOUR",
    "parquet.compression.codec.zstd.level": "1",
}


def write_store(
    documents: DataFrame,
    folder: str,
    batch_id: int | Column | None = None,
    compression: str = "gzip",
) -> None:
    """Overwrite only the language partitions present in ``documents``.

    With a ``batch_id``, only that batch's subpartitions are overwritten, so new batches are
    appended and replays are idempotent. Rows are not shuffled by language, so the largest
    language is written in parallel by every task that holds its rows.
    """
    partition_cols = {
        "language": F.expr(f"if(language = '', '{_EMPTY_LANGUAGE}', language)")
    }
    if batch_id is not None:
        partition_cols["batch_id"] = F.lit(batch_id)
    (
        documents.withColumns(partition_cols)
        .write.mode("overwrite")
        .options(
            partitionOverwriteMode="dynamic",
            compression=compression,
            **_COMPRESSION_LEVELS,
        )
        .partitionBy(*partition_cols)
        .save(folder, format="parquet")
    )


def require_no_other_languages(documents: DataFrame, folder: str) -> None:
    """Raise if a full rewrite with ``documents`` would leave stale language partitions."""
    names = HadoopPath(documents.sparkSession, folder).names("language=*")
    stored = {unquote(name.partition("=")[2]) for name in names}
    if stored:
        name = F.expr(
            f"nvl(if(language = '', '{_EMPTY_LANGUAGE}', language), '{_NULL_LANGUAGE}')"
        )
        rewritten = (
            documents.filter(name.isin(stored)).select(name).distinct().collect()
        )
        if stale := sorted(stored - {row[0] for row in rewritten}):
            raise FileExistsError(
                f"{folder} holds languages that the new result lacks: {stale}"
            )


def read_store(
    spark: SparkSession,
    folder: str,
    schema: str = DOCUMENT_SCHEMA,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Read a store, optionally pruned to ``languages``. An unwritten store reads as empty."""
    if not _is_written(spark, folder):
        return empty_frame(spark, schema)
    df = _filter_languages(spark.read.schema(schema).parquet(folder), languages)
    return _restore_empty_language(df).select(StructType.fromDDL(schema).names)


@dataclass(frozen=True)
class UncheckedStore:
    """The readable ``rows`` and full ``files`` listing of a store that may contain corrupt files.

    Both have ``file`` and ``language`` columns. A partially corrupt file must be excluded
    entirely, so that scans of different columns see the same rows.
    """

    rows: DataFrame
    files: DataFrame

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, languages: Sequence[str] | None = None
    ) -> "UncheckedStore":
        if not _is_written(spark, folder):
            empty_df = empty_frame(spark, f"{DOCUMENT_SCHEMA}, file string")
            return cls(empty_df, empty_df)

        def scan(file_format: str, schema: str) -> DataFrame:
            df = _filter_languages(
                spark.read.load(folder, file_format, schema, **options), languages
            )
            file_col = F.col("_metadata.file_path").alias("file")
            return _restore_empty_language(
                df.select(*StructType.fromDDL(schema).names, file_col)
            )

        options = {"ignoreCorruptFiles": "true"}
        listing = scan("binaryFile", f"{FILE_SCHEMA}, language string")
        return cls(scan("parquet", DOCUMENT_SCHEMA), listing.select("file", "language"))

    def labelled(self) -> "UncheckedStore":
        """Filter the store to rows and files with a non-null language."""
        return UncheckedStore(
            *(df.filter("language IS NOT NULL") for df in (self.rows, self.files))
        )

    def find_damage(self, decoded_df: DataFrame | None = None) -> "Damage":
        """Log and return files that yield no rows, or fewer than their footer row count.

        A job that already reads every column can pass its per-row output, including ``file``, as
        ``decoded_df``. Otherwise this runs one full scan of the store.
        """
        # Counting rows reads only the Parquet footer; hashing them forces every column to be decoded.
        scan_df, decode_expr = (
            (self.rows, "xxhash64(*)") if decoded_df is None else (decoded_df, "0L")
        )
        corrupt_files = scratch.checkpoint_with_metrics(
            self.files.selectExpr(
                "file", "0 AS promised", "cast(NULL AS bigint) AS decoded"
            )
            .union(self.rows.selectExpr("file", "1", "NULL"))
            .union(scan_df.selectExpr("file", "0", decode_expr))
            .groupBy("file")
            .agg(
                F.expr(
                    "sum(promised) = 0 OR sum(promised) != count(decoded) AS unreadable"
                )
            )
            .filter("unreadable")
            .select("file")
        )
        for row in corrupt_files.frame.toLocalIterator() if corrupt_files.rows else ():
            log.warning("Skipping unreadable file %s", row.file)
        return Damage(corrupt_files)

    def checked(self) -> tuple[DataFrame, "Damage"]:
        """Return the documents from valid files, along with the corrupt files."""
        corrupt_files = self.find_damage()
        return corrupt_files.leave_out(self.rows), corrupt_files


@dataclass(frozen=True)
class Damage:
    """The ``files`` of a store that cannot be read in full."""

    files: scratch.Measured

    def leave_out(self, df: DataFrame) -> DataFrame:
        """Filter out rows from corrupt files and drop the ``file`` column."""
        valid_df = (
            df.join(self.files.file_lookup, "file", "anti") if self.files.rows else df
        )
        return valid_df.drop("file")


def read_store_batch(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Read one batch's documents without listing the files of other batches."""
    batch_glob = f"language=*/batch_id={batch_id}"
    if not HadoopPath(spark, folder).count(batch_glob):
        return empty_frame(spark, DOCUMENT_SCHEMA)
    reader = spark.read.schema(DOCUMENT_SCHEMA).option("basePath", folder)
    return _restore_empty_language(reader.parquet(f"{folder}/{batch_glob}")).drop(
        "batch_id"
    )


def list_store_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``language`` and ``n_bytes`` for each file in a store, using only the file listing."""
    if not _is_written(spark, folder):
        return empty_frame(spark, "language string, n_bytes bigint")
    listing = spark.read.load(folder, "binaryFile", f"{FILE_SCHEMA}, language string")
    return _restore_empty_language(listing.selectExpr("language", "length AS n_bytes"))


def _is_written(spark: SparkSession, folder: str) -> bool:
    location = HadoopPath(spark, folder)
    if location.count("language=*"):
        return True
    if location.is_file() or location.count("[!_.]*"):
        raise ValueError(f"{folder} is not a store with one folder per language")
    return False


def _restore_empty_language(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "language", F.expr(f"if(language = '{_EMPTY_LANGUAGE}', '', language)")
    )


def _filter_languages(df: DataFrame, languages: Sequence[str] | None) -> DataFrame:
    if languages is None:
        return df
    return df.filter(
        F.col("language").isin([code or _EMPTY_LANGUAGE for code in languages])
    )
