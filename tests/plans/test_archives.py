"""Test the archive and ingest plans against a pure Python reference parser."""

from collections import Counter, defaultdict

from pagesieve.operators.counts import PRESET_LANGUAGES
from pagesieve.plans import archives, chunks, ingest
from tests import brute_force
from tests.helpers import Document, to_multiset


def filter_pages_by_language(tables):
    return [page for page in tables.labelled_pages if page[3] in PRESET_LANGUAGES]


def count_pages_per_file(tables):
    return Counter(path for _, _, path in brute_force.pages(tables.records()))


def test_wet_records(spark, tables):
    expected = brute_force.pages(tables.records())
    assert to_multiset(archives.wet_records(spark, tables.folder)) == to_multiset(
        expected
    )


def test_archive_salvage(spark, tables):
    expected = brute_force.pages(tables.records(valid=False))
    assert to_multiset(archives.archive_salvage(spark, tables.folder)) == to_multiset(
        expected
    )


def test_wet_headers(spark, tables):
    records = tables.records()
    expected = [
        (r.file_path, r.number, *header)
        for r in records
        for header in r.headers.items()
    ]
    assert to_multiset(archives.wet_headers(spark, tables.folder)) == to_multiset(
        expected
    )


def test_wet_record_type_counts(spark, tables):
    records_by_type = defaultdict(list)
    for record in tables.records():
        records_by_type[record.kind].append(record)
    expected = [
        (
            record_type,
            len(records),
            sum(r.url is not None for r in records),
            sum(len(r.payload) for r in records),
            len({r.file_path for r in records}),
        )
        for record_type, records in records_by_type.items()
    ]
    assert to_multiset(
        archives.wet_record_type_counts(spark, tables.folder)
    ) == to_multiset(expected)


def test_wet_record_faults(spark, tables):
    expected = []
    for r in tables.records():
        reasons = {
            "bad_length": r.bad_length,
            "no_url": r.url is None,
            "short_payload": r.short,
        }
        if r.kind != "warcinfo" and any(reasons.values()):
            reason = max(reasons, key=reasons.get)
            expected.append((r.file_path, r.number, reason, r.url, r.declared))
    assert to_multiset(archives.wet_record_faults(spark, tables.folder)) == to_multiset(
        expected
    )


def test_wet_encoding_audit(spark, tables):
    payloads_by_file = {
        path: [] for path, (_, valid) in tables.archives.items() if valid
    }
    for record in filter(brute_force.is_page, tables.records()):
        payloads_by_file[record.file_path].append(record.payload)
    expected = [
        (
            path,
            len(payloads),
            sum(map(len, payloads)),
            sum(len(p.decode(errors="replace")) for p in payloads),
            sum(not p.isascii() for p in payloads),
            sum(p.decode(errors="replace").encode() != p for p in payloads),
        )
        for path, payloads in payloads_by_file.items()
    ]
    assert to_multiset(
        archives.wet_encoding_audit(spark, tables.folder)
    ) == to_multiset(expected)


def test_archive_validation(spark, tables):
    expected = {path: (path, "ignored", None) for path, *_ in tables.rows("wet_files")}
    for path, (data, valid) in tables.archives.items():
        expected[path] = (
            (path, "valid", len(data)) if valid else (path, "invalid", None)
        )
    assert to_multiset(
        archives.archive_validation(spark, tables.folder)
    ) == to_multiset(expected.values())


def test_raw_ingest(spark, tables):
    stored = ingest.raw_ingest(spark, tables.folder).toArrow()
    assert to_multiset(stored.drop_columns("processed_at")) == to_multiset(
        filter_pages_by_language(tables)
    )
    assert stored["processed_at"].null_count == 0
    file_timestamps = to_multiset(stored.select(["file_path", "processed_at"]))
    assert len(file_timestamps) == len(stored["file_path"].unique())


def test_backfill_archives(spark, tables):
    assert to_multiset(ingest.backfill_archives(spark, tables.folder)) == to_multiset(
        filter_pages_by_language(tables)
    )


def test_raw_ingest_restart(spark, tables):
    language_counts = Counter(page[3] for page in tables.labelled_pages)
    expected = [
        (code, n, n * (code in PRESET_LANGUAGES)) for code, n in language_counts.items()
    ]
    assert to_multiset(ingest.raw_ingest_restart(spark, tables.folder)) == to_multiset(
        expected
    )


def test_stream_archive_consumption(spark, tables):
    page_counts = count_pages_per_file(tables)
    expected = {
        path: (path, "ignored", 0, False) for path, *_ in tables.rows("wet_files")
    }
    for path, (_, valid) in tables.archives.items():
        expected[path] = (
            path,
            "consumed" if valid else "rejected",
            page_counts[path],
            valid,
        )
    result = ingest.stream_archive_consumption(spark, tables.folder)
    assert to_multiset(
        result.withColumn("batch_id", result.batch_id.isNotNull())
    ) == to_multiset(expected.values())


def test_ingest_then_dedup(spark, tables):
    stored = [
        Document(url, text, path, 0, label)
        for url, text, path, label in filter_pages_by_language(tables)
    ]
    expected = [
        (rows[0].language, min(hops), *rows[0][:3], sorted(row.url for row in rows))
        for rows, hops in brute_force.clusters(stored)
    ]
    assert to_multiset(ingest.ingest_then_dedup(spark, tables.folder)) == to_multiset(
        expected
    )


def get_pending_and_available_files(tables):
    def get_basename(path):
        return path.rstrip("/").rpartition("/")[2]

    processed = {
        line.strip(brute_force.BLANK_CHARS) for (line,) in tables.rows("processed_log")
    }
    pending = (
        {get_basename(line) for (line,) in tables.rows("chunk_manifest")}
        - processed
        - {""}
    )
    return pending, {
        get_basename(path): path for path in sorted(tables.archives, reverse=True)
    }


def test_ingest_token_counts(spark, tables):
    assert to_multiset(ingest.ingest_token_counts(spark, tables.folder)) == to_multiset(
        (url, text, language, len(brute_force.tokens(text)))
        for url, text, _, language in tables.labelled_pages
    )


def test_crawl_ingest(spark, tables):
    pending, files = get_pending_and_available_files(tables)
    fetched = {path: chunk for chunk, path in files.items() if chunk in pending}
    assert to_multiset(
        ingest.crawl_ingest(spark, tables.folder).drop("processed_at")
    ) == to_multiset(
        (url, text, fetched[path], language)
        for url, text, path, language in filter_pages_by_language(tables)
        if path in fetched
    )


def test_manifest_ingest(spark, tables):
    pending, files = get_pending_and_available_files(tables)
    page_counts = count_pages_per_file(tables)
    expected = []
    for chunk in pending:
        valid = chunk in files and tables.archives[files[chunk]][1]
        status = "ingested" if valid else "invalid" if chunk in files else "missing"
        expected.append((chunk, status, page_counts[files.get(chunk)], valid))
    assert to_multiset(chunks.manifest_ingest(spark, tables.folder)) == to_multiset(
        expected
    )
