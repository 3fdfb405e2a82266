"""Plans over the staged archives in ``wet_files``."""

from pyspark.sql import DataFrame, SparkSession

from pagesieve.jobs import archives
from pagesieve.operators import records
from pagesieve.scratch import create_temp_folder
from pagesieve.sources.archives import scan_archives
from pagesieve.sources.tables import read_table


def _read_wet_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "wet_files", spread=True)


def wet_records(spark: SparkSession, tables: str) -> DataFrame:
    """Extract one row per page from each valid archive, logging any skipped input."""
    return archives.extract_pages(
        _read_wet_files(spark, tables), create_temp_folder(spark, "pages")
    )


def wet_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Return all record headers for crawl metadata analysis."""
    return records.headers(scan_archives(_read_wet_files(spark, tables)))


def wet_record_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count records and bytes by record type to show how much data is ingested or skipped."""
    return records.count_record_types(scan_archives(_read_wet_files(spark, tables)))


def wet_record_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine malformed records and return the quarantine table."""
    return archives.quarantine_faults(
        _read_wet_files(spark, tables), create_temp_folder(spark, "quarantine")
    )


def wet_encoding_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report page, byte and character counts and the amount of invalid UTF-8 per archive."""
    return records.encoding_audit(scan_archives(_read_wet_files(spark, tables)))


def archive_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Classify staged files as valid, invalid or non-archive, and list those to re-download."""
    return archives.validate(
        _read_wet_files(spark, tables), create_temp_folder(spark, "validation")
    )


def archive_salvage(spark: SparkSession, tables: str) -> DataFrame:
    """Recover readable pages from corrupt archives."""
    return archives.salvage_pages(
        _read_wet_files(spark, tables), create_temp_folder(spark, "salvaged")
    )
