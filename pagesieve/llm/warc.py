"""Read and write WARC 1.1 archives of web pages as indexed, seekable Zstandard bundles.

An archive is a directory. ``bundles`` holds ``*.warc.zst`` files, and the Parquet table ``index``
maps each record ID to its bundle, frame and offset within the frame, so fetching a record
decompresses only one frame. Records are serialized and parsed with Spark built-in functions; Python
only compresses and decompresses frames.

Bundles are content-addressed and written atomically, so a retried task cannot change the data
referenced by the index, which Spark commits last.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesieve import __version__, scratch
from pagesieve.llm.rows import utf8_bytes, task_count
from pagesieve.llm.seekable import BundleReader, BundleWriter
from pagesieve.operators.skew import lookup_join
from pagesieve.session import apply_job_settings
from pagesieve.sources.filesystem import (
    HadoopPath,
    resolve_filesystem,
    write_file_atomically,
    require_empty,
)

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset int, length int"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class BundleConfig:
    """Bundle size, compression and deduplication settings.

    Larger frames compress better, while smaller frames make single-record reads cheaper. Payloads
    smaller than ``min_revisit_bytes`` are not deduplicated.
    """

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 128 << 20
    level: int = 3
    min_revisit_bytes: int = 0


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    config: BundleConfig = BundleConfig(),
    captured_at: datetime | None = None,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per page to a new or empty directory that PyArrow can access.

    Among pages with identical payloads, the one with the largest ID is written as a ``response``
    and the rest as ``revisit`` records; null IDs sort lowest. Null HTML becomes an empty payload,
    a null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded. Duplicate rows
    produce duplicate records with the same record ID. Other columns are ignored, and empty input
    produces an empty index.
    """
    spark = pages.sparkSession
    require_empty(spark, archive_dir)
    pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.coalesce(url_column, F.lit("about:blank")).alias("url"),
        utf8_bytes(html_column).alias("payload"),
    )
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    records = _mark_revisits(pages, config.min_revisit_bytes).select(
        "record_id", "page_id", _build_record(warc_date).alias("record")
    )
    bundles_dir = HadoopPath(spark, f"{archive_dir}/bundles").qualified
    with apply_job_settings(spark):
        _write_bundles(records, bundles_dir, config, warc_date).write.parquet(
            f"{archive_dir}/index"
        )


def read_index(
    spark: SparkSession, archive_dir: str, keys: DataFrame | None = None
) -> DataFrame:
    """Read the index, optionally filtered by the ``record_id`` or ``page_id`` in ``keys``."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")
    return index if keys is None else index.join(keys.distinct(), keys.columns, "semi")


def read_archive(
    spark: SparkSession, archive_dir: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read the records for index ``entries`` (default: all), decompressing only their frames.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest`` (Base32 SHA-1) and ``payload``. A revisit has no payload; ``refers_to`` and
    ``refers_to_record`` hold the page ID and record ID of the response it references.

    A response's size and digest are computed from the bytes read. If the digest differs from the
    declared one, any job that evaluates it fails with an error containing the record ID.
    """
    entries = read_index(spark, archive_dir) if entries is None else entries
    records = _read_records(
        entries, f"{HadoopPath(spark, archive_dir).qualified}/bundles"
    )

    def get_header(name: str, column: str = "warc_head", prefix: str = "") -> Column:
        return F.nullif(
            F.regexp_extract(column, f"\n{name}: {prefix}([^\r]*)", 1), F.lit("")
        )

    record_id = get_header("WARC-Record-ID")
    is_response = get_header("WARC-Type") == "response"
    declared_size = get_header("Content-Length", "http_head").cast("long")
    declared_digest = get_header("WARC-Payload-Digest", prefix="sha1:")
    is_corrupt = is_response & ~_hex_to_base32(F.sha1("payload")).eqNullSafe(
        declared_digest
    )
    digest_error = F.raise_error(
        F.concat(record_id, F.lit(" does not match its payload digest"))
    )
    return records.select(
        record_id.alias("record_id"),
        get_header("WARC-Type").alias("record_type"),
        get_header("Page-ID").cast("long").alias("page_id"),
        get_header("WARC-Target-URI").alias("url"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        F.when(is_corrupt, digest_error)
        .otherwise(declared_digest)
        .alias("payload_digest"),
        F.when(is_response, F.col("payload")).alias("payload"),
        get_header("Refers-To-Page-ID").cast("long").alias("refers_to"),
        get_header("WARC-Refers-To").alias("refers_to_record"),
    )


def read_pages(
    spark: SparkSession, archive_dir: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the given index ``entries`` (default: all).

    Revisits resolve to the HTML of the referenced response, which is fetched once for all revisits
    that share it and does not need to be in ``entries``. Null HTML is read back as an empty string.
    """
    records = read_archive(spark, archive_dir, entries)
    revisits = records.filter("record_type = 'revisit'")
    revisits = scratch.save(
        revisits.select("page_id", "url", "refers_to_record"), "revisits"
    )
    revisits = revisits.withColumnRenamed("refers_to_record", "record_id")
    referenced_entries = read_index(
        spark, archive_dir, revisits.select("record_id")
    ).dropDuplicates(["record_id"])
    payloads = scratch.checkpoint_with_metrics(
        read_archive(spark, archive_dir, referenced_entries).select(
            "record_id", "payload"
        )
    )

    page_exprs = "page_id", "url", "string(payload) AS html"
    responses = records.filter("record_type = 'response'").selectExpr(*page_exprs)
    return responses.union(
        lookup_join(revisits, payloads, "record_id").selectExpr(*page_exprs)
    )


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``record_id`` and, for revisits, a reference to the ``original`` record.

    Duplicate payloads are detected with SHA-256 because SHA-1 is not collision-resistant.
    """
    record_hash = F.sha2(F.to_json(F.struct("page_id", "url", "content")), 256)
    # Format the hash as a version 8 UUID.
    uuid_format = "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    pages = pages.withColumn("record_id", F.regexp_replace(record_hash, *uuid_format))
    record_key = F.struct("page_id", "record_id")
    originals = scratch.checkpoint_with_metrics(
        pages.filter(F.length("payload") >= min_bytes)
        .groupBy("content")
        .agg(F.max(record_key).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup_join(pages, originals, "content", "left")
    return joined.withColumn("original", F.nullif("original", record_key))


def _build_record(warc_date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.make_valid_utf8(url),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), _hex_to_base32(F.sha1("payload"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("original.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_headers) + F.length(body),
    }
    return F.concat(
        _format_headers("WARC/1.1", fields), http_headers, body, F.lit(_BLANK_LINE)
    )


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header block with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to Base32, mapping every 10 hex digits to 8 Base32 digits."""
    groups = F.regexp_extract_all(sha1, F.lit(".{10}"), 0)
    digits = F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0"))
    return F.translate(F.array_join(digits, ""), _CONV_DIGITS, _BASE32)


def _write_bundles(
    records: DataFrame, bundles_dir: str, config: BundleConfig, warc_date: str
) -> DataFrame:
    """Write each partition's records to bundles and return their index entries."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_rows = (row for batch in batches for row in zip(*batch.columns))
        rows = ([value.as_py() for value in row] for row in arrow_rows)
        while entries := _write_bundle(rows, bundles_dir, config, warc_date):
            yield entries

    return records.mapInArrow(write_partition, INDEX_SCHEMA)


def _write_bundle(
    rows: Iterator[list], bundles_dir: str, config: BundleConfig, warc_date: str
) -> pa.RecordBatch | None:
    writer = BundleWriter(config.frame_bytes, config.level)
    entries = []
    for record_id, page_id, record in rows:
        if not entries:
            writer.add(
                _build_warcinfo_record(
                    uuid.uuid5(uuid.NAMESPACE_URL, record_id), warc_date
                )
            )
        entries.append((record_id, page_id, *writer.add(record), len(record)))
        if writer.size >= config.bundle_bytes:
            break
    if not entries:
        return None

    content = writer.finish()
    name = f"{hashlib.blake2b(content, digest_size=16).hexdigest()}.warc.zst"
    fs, path = resolve_filesystem(bundles_dir)
    write_file_atomically(fs, f"{path}/{name}", content)

    record_ids, page_ids, *address_columns = zip(*entries)
    columns = [
        pa.array(record_ids),
        pa.array(page_ids, pa.int64()),
        pa.repeat(name, len(entries)),
    ]
    columns += [pa.array(values, pa.int32()) for values in address_columns]
    return pa.record_batch(
        columns, ["record_id", "page_id", "bundle", "frame", "offset", "length"]
    )


def _build_warcinfo_record(record_uuid: uuid.UUID, warc_date: str) -> bytes:
    block = f"software: pagesieve/{__version__}\r\nformat: WARC File Format 1.1\r\n"
    lines = [
        "WARC/1.1",
        "WARC-Type: warcinfo",
        f"WARC-Record-ID: <{record_uuid.urn}>",
        f"WARC-Date: {warc_date}",
        "Content-Type: application/warc-fields",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", block]).encode() + _BLANK_LINE


def _read_records(entries: DataFrame, bundles_dir: str) -> DataFrame:
    """Read each entry's WARC headers, HTTP headers and payload, batching adjacent frames."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(bundles_dir)
        for batch in batches:
            for bundle, addresses in zip(batch["bundle"], batch["addresses"]):
                with fs.open_input_file(f"{path}/{bundle}") as file:
                    records = _fetch_records(BundleReader(file), addresses.as_py())
                    parts = [
                        r.removesuffix(_BLANK_LINE).split(_BLANK_LINE, 2)
                        for r in records
                    ]
                columns = map(
                    pa.array, zip(*parts), (pa.string(), pa.string(), pa.binary())
                )
                yield pa.record_batch(
                    list(columns), ["warc_head", "http_head", "payload"]
                )

    return (
        entries.withColumn("stretch", F.expr(f"frame DIV {_FRAMES_PER_READ}"))
        .repartition(task_count(entries), "bundle", "stretch")
        .groupBy("bundle", "stretch")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(frame, offset, length))) AS addresses"
            )
        )
        .mapInArrow(
            read_partition, "warc_head string, http_head string, payload binary"
        )
    )


def _fetch_records(reader: BundleReader, addresses: list[dict]) -> Iterator[bytes]:
    frame_index, frame = None, b""
    for address in addresses:
        if address["frame"] != frame_index:
            frame = reader.frame(frame_index := address["frame"])
        yield frame[address["offset"] : address["offset"] + address["length"]]
