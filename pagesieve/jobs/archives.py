"""Jobs that scan ``files(path, content)`` in a single pass, then write and return one table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation

from pagesieve.functions.paths import is_archive
from pagesieve.operators import records
from pagesieve.sources.archives import scan_archives
from pagesieve.sources.tables import write_table

log = logging.getLogger(__name__)


def extract_pages(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the pages of all valid archives."""
    return _write_view(scan_archives(files), records.pages, output_dir)


def salvage_pages(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the recoverable pages from corrupt archives."""
    return _write_view(scan_archives(files), records.salvaged_pages, output_dir)


def quarantine_faults(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the malformed records of all valid archives, each with its failure reason."""
    return _write_view(scan_archives(files), records.faults, output_dir)


def validate(files: DataFrame, output_dir: str) -> DataFrame:
    """Write a ``status`` table for all files and a ``refetch`` text list of invalid file paths."""
    ignored = files.filter(~is_archive("path")).selectExpr("path", "'ignored'", "NULL")
    statuses = _write_view(
        scan_archives(files, records=False),
        lambda scan: records.get_archive_status(scan).union(ignored),
        f"{output_dir}/status",
    )
    invalid_paths = statuses.filter("status = 'invalid'").select("path")
    invalid_paths.write.mode("overwrite").text(f"{output_dir}/refetch")
    return statuses


def _write_view(
    scan: DataFrame, transform: Callable[[DataFrame], DataFrame], output_dir: str
) -> DataFrame:
    metrics = Observation()
    table = write_table(
        transform(scan.observe(metrics, *records.scan_metrics())), output_dir
    )
    has_errors = metrics.get["damaged_archives"] or metrics.get["skipped_records"]
    log.log(
        logging.WARNING if has_errors else logging.INFO,
        "%(archives)d archives, %(damaged_archives)d of them damaged; "
        "the others gave %(pages)d pages and %(skipped_records)d skipped records",
        metrics.get,
    )
    return table
