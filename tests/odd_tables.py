"""Small edge-case tables. All rows, including the corrupted ones, are synthetic test data."""

from pathlib import Path

import pyarrow.parquet as pq

from pagesieve.sources.tables import SCHEMAS
from tests.helpers import (
    make_archive,
    make_arrow_table,
    at,
    make_document_chain,
    make_document,
    make_near_duplicates,
    make_warc_record,
    make_word_sequence,
)

GERMAN = "der schnelle braune fuchs springt über den faulen hund und schläft dann tief "
ITALIAN = "la volpe veloce salta sopra il cane pigro e poi dorme così profondamente "
GREEK = "η γρήγορη καφέ αλεπού πηδάει πάνω από τους τεμπέληδες σκύλους "
TEN_WORDS = make_word_sequence(0, 10, "t")

DOCUMENTS = [
    make_document("blank/null", None),
    make_document("blank/null", ""),
    make_document("blank/spaces", " \t\r\n", hours=30),
    make_document("blank/control", "\x01\x1f"),
    make_document("blank/other-language", "", "it"),
    make_document("edge/ten", TEN_WORDS, hours=5),
    make_document("edge/nine", make_word_sequence(0, 9, "t"), hours=4),
    make_document(
        "edge/TEN", " ".join(reversed(TEN_WORDS.upper().split())) + " T0 \n", hours=71
    ),
    make_document("edge/leading-space", " " + TEN_WORDS, hours=6),
    make_document("edge/no-break", TEN_WORDS.replace(" ", "\u00a0")),
    make_document("edge/ten", TEN_WORDS, "it"),
    make_document("edge/ten", TEN_WORDS, None),
    make_document("tie", "b is longer than its rival"),
    make_document("tie", "c short"),
    make_document("tie", "a loses by its file", file="b.wet.gz"),
    make_document("order/\U0001f600", "same words 😀"),
    make_document("order/\uff5e", "WORDS\vsame\f😀"),
    make_document("", "an empty url", file="/"),
    make_document("greek/upper", "ΟΔΟΣ ΚΑΛΟΣ İ", "el"),
    make_document("greek/lower", "οδος καλος i\u0307", "el"),
    make_document("label/empty", GERMAN, ""),
    make_document("label/case", GERMAN, "DE"),
    make_document("label/number", GERMAN, "007"),
    make_document("label/path", ITALIAN, "a/b=c %20"),
    make_document("label/none", None, None, file="staging/only-null.wet.gz/"),
    make_document("bridge", make_word_sequence(0, 40, "c"), hours=71),
    make_document("bridge", make_word_sequence(0, 40, "d"), hours=71),
    *[
        make_document("consent", GERMAN + "ja" * (n % 3), hours=n % 7)
        for n in range(60)
    ],
    *[make_document(f"copy/{n}", ITALIAN, "it", hours=n) for n in range(6)],
    *[
        make_document(f"copy/{n}", f"its own text {n // 2}", "it", hours=50)
        for n in range(4)
    ],
    *make_document_chain(20),
    *make_document_chain(3, "d"),
    *make_near_duplicates(seed=1, families=14, members=8),
]

PAGES = [
    *[("blank/null", text, "p.wet.gz") for text in (None, None, "", "  \n ", "ab")],
    ("new/nine", make_word_sequence(1, 9, "t"), "p.wet.gz"),
    ("new/ten", TEN_WORDS, "p.wet.gz"),
    ("label/none", "😀😁😂😀", "q.wet.gz"),
    ("new/unknown", "xqzxqz", "q.wet.gz"),
    ("new/tie", "tie", "q.wet.gz"),
    ("consent", GERMAN.upper(), "q.wet.gz"),
    ("new/italian", ITALIAN * 3, "q.wet.gz"),
    *[
        (d.url, d.raw_text + " v1", "r.wet.gz")
        for d in make_near_duplicates(seed=1, families=5, members=8)
    ],
]

SAMPLES = [
    *[(n, "de", GERMAN * 3 + str(n)) for n in range(10)],
    *[(2**40 + n, "it", ITALIAN * 3 + str(n)) for n in range(10)],
    *[(-n, "el", GREEK * 4 + str(n)) for n in range(1, 11)],
    *[
        (100 + n, "de", text)
        for n, text in enumerate([None, "", "     ", "ab", GERMAN, GERMAN])
    ],
    (200, None, "xqzxqz"),
    (201, "emoji", "😀😁😂\n😀😁😂"),
    (202, "tie-b", "tie"),
    (203, "tie-a", "TIE"),
]

_VALID_ARCHIVE = make_archive(
    make_warc_record(None, b"software: test", "WarcInfo"),
    make_warc_record("https://de.example/", GERMAN.encode() * 3),
    make_warc_record("https://de.example/", GERMAN.encode() * 3),
    make_warc_record("https://de.example/copy", GERMAN.encode()),
    make_warc_record("https://el.example/ü", GREEK.encode()),
    make_warc_record("https://it.example/", ITALIAN.encode(), end=b"\n"),
)
_MALFORMED_ARCHIVE = make_archive(
    b"junk before\r\n" + make_warc_record(None) + make_warc_record(""),
    make_warc_record("https://bad.example/", b"x", length="abc")
    + make_warc_record(length="")
    + make_warc_record(length=2**31),
    make_warc_record(None, length="1.0")
    + make_warc_record(kind="warcinfo", length="x"),
    make_warc_record("https://none.example/", length=None)
    + make_warc_record("https://minus.example/", length=-4),
    make_warc_record("https://small.example/", GERMAN.encode(), length="+034")
    + make_warc_record(kind=None),
    make_warc_record(
        "https://quote.example/",
        b"\r\n" + make_warc_record("https://inner.example/"),
        "Metadata",
    ),
    make_warc_record(
        "https://bytes.example/",
        b"der \xff\xfe \xe2\x82 \xed\xa0\x80 \xf0\x9f\x98 hund\x00",
    ),
    b"WARC/1.0 extra\n warc-target-uri :\thttps://first.example/\nno colon\n: none\n : nameless\n",
    b"WARC-TARGET-URI:https://last.example/a:b \nContent-Length: 2\nEmpty:\n \t\r\nok",
    b"\n"
    + make_warc_record("https://short.example/", ITALIAN.encode(), length=2**31 - 1),
)

FILES = {
    "file:/staging/good.wet.gz": _VALID_ARCHIVE,
    "file:/staging/z/good.wet.gz": _MALFORMED_ARCHIVE,
    "s3a://b/_dirty ü+%41*[1].wet.gz": _MALFORMED_ARCHIVE,
    "file:/staging/" + "long" * 150 + ".wet.gz": _VALID_ARCHIVE,
    "file:/staging/no-pages.wet.gz": make_archive(b""),
    "file:/staging/headers-only.wet.gz": make_archive(
        b"WARC/1.0\nWARC-Target-URI: https://e.example/"
    ),
    "file:/staging/cut.wet.gz": _VALID_ARCHIVE[:-3],
    "file:/staging/checksum.wet.gz": _VALID_ARCHIVE[:-8]
    + b"\0\0\0\0"
    + _VALID_ARCHIVE[-4:]
    + _VALID_ARCHIVE,
    "file:/staging/padded.wet.gz": _VALID_ARCHIVE + b"\0",
    "file:/staging/plain.wet.gz": make_warc_record(),
    "file:/staging/empty.wet.gz": b"",
    "file:/staging/partial.wet.gz.tmp": _VALID_ARCHIVE,
    "file:/staging/upper.WET.GZ": _VALID_ARCHIVE,
}

MANIFEST = [
    *[
        f"crawls/one/wet/{name}.wet.gz"
        for name in "good good cut empty no-pages partial a".split()
    ],
    "mirror/crawls/two/crawls/plain.wet.gz/",
    "crawls/two/headers-only.wet.gz ",
    "crawls/two/return.wet.gz\r",
    "crawls//b.wet.gz",
    "bare.wet.gz",
    "wet/crawls",
    "",
    "//",
]

LOG_LINES = [
    " plain.wet.gz\t",
    "plain.wet.gz\r",
    "GOOD.WET.GZ",
    "a.wet.gz",
    "cut.wet",
    "",
    " ",
    "gone",
]

COUNT_LINES = [
    '{"language":"de","count":21}',
    '{"language":"de","count":21}',
    ' {"count":5000000000, "language":"DE", "more":[1]} ',
    '{"count":4}',
    '{"language":null,"count":-1}',
    '{"language":"","count":21}',
    '{"language":"de","count":47',
    '{"language":"de","count":"7"}',
    '{"language":"de","count":1.5}',
    '{"language":"de"}',
    '{"count":1}{"count":2}',
    '{"count":1},{"count":2}',
    '{"count":1} and more',
    '{"count":1}]',
    '{"count":1}] x {}',
    '{"count":1},{"count":0}] x {}',
    '[{"count":1}]',
    "{'count':1}",
    "null",
    "",
    '{"language":"zero","count":0}',
]

ROWS_BY_TABLE = {
    "wet_files": [
        (path, at(0), len(content), content) for path, content in FILES.items()
    ],
    "parsed_records": PAGES,
    "stored_docs": DOCUMENTS,
    "lang_samples": SAMPLES,
    "chunk_manifest": [(line,) for line in MANIFEST],
    "processed_log": [(line,) for line in LOG_LINES],
    "count_lines": [
        (f"part-{n % 4}", at(n * 9), line) for n, line in enumerate(COUNT_LINES)
    ],
    "documents": [
        (500 - n, d.raw_text, d.language, d.url, None) for n, d in enumerate(DOCUMENTS)
    ],
}


def write(output_dir: Path, rows_by_table: dict[str, list]) -> None:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
