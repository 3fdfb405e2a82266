"""Views of an archive scan (see :func:`pagesieve.sources.archives.scan_archives`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IS_ARCHIVE = "record_no IS NULL"
_IS_VALID_RECORD = "valid AND record_no IS NOT NULL"
# A truncated payload is also a fault, but its partial content is kept.
_IS_SKIPPED = "coalesce(fault IN ('bad_length', 'no_url'), false)"
_IS_PAGE = f"record_no IS NOT NULL AND warc_type != 'warcinfo' AND NOT {_IS_SKIPPED}"
_TEXT_EXPR = "make_valid_utf8(cast(payload AS string))"


def pages(scan: DataFrame) -> DataFrame:
    """Return ``url, raw_text, file_path`` for every page in a valid archive."""
    return _extract_pages(scan.filter("valid"))


def salvaged_pages(scan: DataFrame) -> DataFrame:
    """Return the pages read from invalid archives before the point of corruption."""
    return _extract_pages(scan.filter("NOT valid"))


def _extract_pages(scan: DataFrame) -> DataFrame:
    return scan.filter(_IS_PAGE).selectExpr(
        "url", f"{_TEXT_EXPR} AS raw_text", "file_path"
    )


def headers(scan: DataFrame) -> DataFrame:
    """Return one row per record and header name."""
    return scan.filter(_IS_VALID_RECORD).selectExpr(
        "file_path", "record_no", "explode(headers) AS (name, value)"
    )


def faults(scan: DataFrame) -> DataFrame:
    """Return the malformed records, each with the first applicable ``reason``."""
    return scan.filter(f"{_IS_VALID_RECORD} AND fault IS NOT NULL").selectExpr(
        "file_path", "record_no", "fault AS reason", "url", "declared_length"
    )


def count_record_types(scan: DataFrame) -> DataFrame:
    """Count records, payload bytes and files by record type."""
    return (
        scan.filter(_IS_VALID_RECORD)
        .groupBy("warc_type")
        .agg(
            F.count("*").alias("n_records"),
            F.count("url").alias("n_with_url"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
            F.count_distinct("file_path").alias("n_files"),
        )
    )


def encoding_audit(scan: DataFrame) -> DataFrame:
    """Return page count, size, and non-ASCII and invalid UTF-8 page counts per valid archive."""
    return (
        scan.filter("valid")
        .selectExpr("file_path", f"if({_IS_PAGE}, payload, NULL) AS payload")
        .selectExpr(
            "file_path",
            "octet_length(payload) AS n_bytes",
            f"char_length({_TEXT_EXPR}) AS n_chars",
            "is_valid_utf8(cast(payload AS string)) AS well_formed",
        )
        .groupBy("file_path")
        .agg(
            F.expr("count(n_bytes) AS n_docs"),
            F.expr("coalesce(sum(n_bytes), 0) AS payload_bytes"),
            F.expr("coalesce(sum(n_chars), 0) AS n_chars"),
            F.expr("count_if(n_chars < n_bytes OR NOT well_formed) AS n_non_ascii"),
            F.expr("count_if(NOT well_formed) AS n_ill_formed"),
        )
    )


def get_archive_status(scan: DataFrame) -> DataFrame:
    """Return each archive's ``path`` and ``status``, with its ``unpacked_bytes`` if it is valid."""
    return scan.filter(_IS_ARCHIVE).selectExpr(
        "file_path AS path",
        "if(valid, 'valid', 'invalid') AS status",
        "if(valid, unpacked_bytes, NULL) AS unpacked_bytes",
    )


def with_page_text(scan: DataFrame) -> DataFrame:
    """Add ``is_page`` and each page's ``raw_text`` to the scan, and drop headers and payloads."""
    return (
        scan.withColumn("is_page", F.expr(f"valid AND {_IS_PAGE}"))
        .withColumn("raw_text", F.expr(f"if(is_page, {_TEXT_EXPR}, NULL)"))
        .drop("headers", "payload")
    )


def ledger(scan: DataFrame) -> DataFrame:
    """Summarize :func:`with_page_text` output per archive: ``valid``, ``n_docs`` and quarantined data.

    Quarantined data is either the malformed records in ``faults`` or the whole file in
    ``damaged_content``. Both fit in a row, since each archive was originally read as a single row.
    """
    fault_struct = "struct(record_no, fault AS reason, url, declared_length)"
    valid_archives = (
        scan.filter("valid")
        .groupBy("file_path", "valid")
        .agg(
            F.expr("count_if(is_page) AS n_docs"),
            F.expr(f"collect_list(if(fault IS NULL, NULL, {fault_struct})) AS faults"),
        )
    )
    invalid_archives = scan.filter(f"NOT valid AND {_IS_ARCHIVE}").selectExpr(
        "file_path", "valid", "0L AS n_docs", "damaged_content"
    )
    return valid_archives.unionByName(invalid_archives, allowMissingColumns=True)


def scan_metrics() -> list[Column]:
    """Return aggregate expressions counting archives, corrupt archives, pages and skipped records."""
    return [
        F.expr(f"count_if({_IS_ARCHIVE}) AS archives"),
        F.expr(f"count_if({_IS_ARCHIVE} AND NOT valid) AS damaged_archives"),
        F.expr(f"count_if(valid AND {_IS_PAGE}) AS pages"),
        F.expr(f"count_if(valid AND {_IS_SKIPPED}) AS skipped_records"),
    ]
