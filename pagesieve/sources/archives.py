"""Read compressed web-text (WET) archives into one row per record."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pagesieve.functions.paths import is_archive
from pagesieve.sources import archive_format

_SCAN_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "valid": pa.bool_(),
        "unpacked_bytes": pa.int64(),
        "damaged_content": pa.binary(),
        "record_no": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "length": pa.int32(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 1024


def scan_archives(files: DataFrame, records: bool = True) -> DataFrame:
    """Parse the fully written archives in ``files(path, content)``. Corruption never fails a task.

    The result, a *scan*, contains file-level and record-level rows, so that one pass produces both
    the documents and the file report. See :mod:`pagesieve.operators.records` for views over it.

    * Every row has ``file_path`` and ``valid``: whether the file is complete, valid gzip.
    * One row per archive has a null ``record_no``, its ``unpacked_bytes`` and, if it is invalid,
      its ``damaged_content``.
    * One row per readable record has ``record_no``, ``headers``, ``payload``, ``warc_type``,
      ``url``, ``declared_length`` and ``fault``. These rows are omitted if ``records`` is false.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for row in _iter_archive_rows(
                    path, memoryview(content.as_buffer()), records
                ):
                    rows.append(row)
                    buffered_bytes += _ROW_OVERHEAD_BYTES
                    buffered_bytes += len(
                        row.get("payload") or row.get("damaged_content") or b""
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SCAN_ARROW_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SCAN_ARROW_SCHEMA)

    archives = files.where(is_archive("path")).select("path", "content")
    return (
        archives.mapInArrow(parse_archives, from_arrow_schema(_SCAN_ARROW_SCHEMA))
        .selectExpr(
            "*",
            "lower(coalesce(headers['warc-type'], '')) AS warc_type",
            "nullif(headers['warc-target-uri'], '') AS url",
            "headers['content-length'] AS declared_length",
        )
        .withColumn(
            "fault",
            F.expr(
                """CASE WHEN record_no IS NULL OR warc_type = 'warcinfo' THEN NULL
                        WHEN length IS NULL THEN 'bad_length'
                        WHEN url IS NULL THEN 'no_url'
                        WHEN octet_length(payload) < length THEN 'short_payload' END"""
            ),
        )
        .drop("length")
    )


def is_valid_gzip(content: Column | str) -> Column:
    """Return whether all gzip members of a file decompress and pass their integrity checks."""

    @F.arrow_udf("boolean")
    def check_gzip(files: pa.Array) -> pa.Array:
        results = (
            archive_format.decompress(memoryview(file.as_buffer())) for file in files
        )
        return pa.array([valid for _, _, valid in results], pa.bool_())

    return check_gzip(content)


def _iter_archive_rows(path: str, content: memoryview, records: bool) -> Iterator[dict]:
    stream, size, valid = archive_format.decompress(content)
    metadata = {"file_path": path, "valid": valid}
    yield {
        **metadata,
        "unpacked_bytes": size,
        "damaged_content": None if valid else bytes(content),
    }
    if records:
        for record_no, record in enumerate(archive_format.records(stream), start=1):
            yield {**metadata, "record_no": record_no, **record._asdict()}
