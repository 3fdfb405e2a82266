"""Synthetic test data builders and helpers for comparing results."""

import contextlib
import gzip
import io
import random
from collections import Counter, namedtuple
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagesieve.sources.tables import DOCUMENT_SCHEMA

Document = namedtuple("Document", "url raw_text file_path processed_at language")

BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=UTC)


def at(hours: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(hours=hours, microseconds=123_457)


def make_document(url, text, language="de", hours=0, file="a.wet.gz") -> Document:
    return Document(url, text, file, at(hours), language)


def make_word_sequence(start: int, count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def make_document_chain(
    length: int, prefix: str = "c", language: str = "de"
) -> list[Document]:
    """Build a chain in which only adjacent documents have a Jaccard distance below 0.1."""
    return [
        make_document(
            f"{prefix}/{i:03}", make_word_sequence(2 * i, 40, prefix), language, hours=i
        )
        for i in range(length)
    ]


def make_near_duplicates(
    seed: int, families: int, members: int, max_edit_ratio: float = 0.2
) -> list[Document]:
    """Generate groups of near-duplicates with distances above and below typical thresholds."""
    rng = random.Random(seed)
    vocabulary = [f"v{i}" for i in range(600)]
    documents = []
    for _ in range(families):
        base_words = rng.sample(
            vocabulary, rng.choice([1, 2, 5, 9, 10, 19, 30, 45, 70, 120])
        )
        for _ in range(members):
            max_edits = int(len(base_words) * max_edit_ratio / 2) + 1
            sampled_words = rng.sample(
                base_words, len(base_words) - rng.randint(0, max_edits)
            )
            text = " ".join(
                sampled_words + rng.sample(vocabulary, rng.randint(0, max_edits))
            )
            url = f"u/{rng.randrange(families * members * 8)}"
            language = rng.choice(["de", "de", "de", "it"])
            documents.append(
                make_document(url, text, language, hours=rng.randrange(72))
            )
    return documents


def make_warc_record(
    url="https://a.example/",
    payload=b"text",
    kind="conversion",
    length=...,
    end=b"\r\n",
):
    """Serialize one WARC record to bytes, omitting any header whose value is None."""
    headers = {
        "WARC-Type": kind,
        "WARC-Target-URI": url,
        "Content-Length": len(payload) if length is ... else length,
    }
    lines = [
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    ]
    return end.join([b"WARC/1.0", *lines, b"", payload, b"", b""])


def make_archive(*members: bytes) -> bytes:
    return b"".join(gzip.compress(member, mtime=0) for member in members)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_files_df(spark, files: dict[str, bytes]) -> DataFrame:
    return frame(spark, files.items(), "path string, content binary")


def uri_to_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def to_multiset(result) -> Counter:
    """Convert a DataFrame, Arrow table or tuples to a multiset for order-independent comparison."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return Counter(tuple(map(_to_hashable, row)) for row in result)


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value
