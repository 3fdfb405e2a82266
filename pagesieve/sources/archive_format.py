"""The two sequential steps of reading an archive: decompressing gzip members and parsing records.

Spark's text source cannot handle either. Its codec does not report where corruption starts, and
the record separator can appear inside a payload, so boundaries depend on the declared length.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pagesieve.functions.text import TRIM_CHARS

RECORD_START = b"WARC/1.0"

# Archives above this uncompressed size are decompressed twice instead of buffered in memory.
MAX_HELD_BYTES = 256 << 20

_INPUT_CHUNK_BYTES = 1 << 14
_PAYLOAD_CHUNK_BYTES = 1 << 24
_INTEGER_PATTERN = re.compile(r"([+-]?)0*([0-9]{1,10})")


class DecompressedArchive(NamedTuple):
    """The leading valid gzip members. ``complete`` is true if they cover the whole file."""

    stream: BinaryIO
    size: int
    complete: bool


class Record(NamedTuple):
    """A WARC record. ``length`` is 0 if undeclared, and None if it is not a 32-bit integer."""

    headers: dict[str, str]
    length: int | None
    payload: bytes


def decompress(content: bytes | memoryview) -> DecompressedArchive:
    buffer, size, offset = io.BytesIO(), 0, 0
    valid_size = valid_end = 0
    decompressor = zlib.decompressobj(wbits=31)
    while offset < len(content):
        chunk = content[offset : offset + _INPUT_CHUNK_BYTES]
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            break
        offset += len(chunk) - len(decompressor.unused_data)
        size += len(decompressed)
        if size <= MAX_HELD_BYTES:
            buffer.write(decompressed)
        if decompressor.eof:
            valid_size, valid_end = size, offset
            decompressor = zlib.decompressobj(wbits=31)

    complete = 0 < valid_end == len(content)
    if valid_size > MAX_HELD_BYTES:
        return DecompressedArchive(
            gzip.open(io.BytesIO(content[:valid_end])), valid_size, complete
        )
    buffer.truncate(valid_size)
    buffer.seek(0)
    return DecompressedArchive(buffer, valid_size, complete)


def records(stream: BinaryIO) -> Iterator[Record]:
    for line in stream:
        if line.startswith(RECORD_START):
            headers = _read_headers(stream)
            length = _parse_int32(headers.get("content-length", "0"))
            yield Record(headers, length, _read_payload(stream, length or 0))


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    for line in stream:
        name, colon, value = line.decode(errors="replace").partition(":")
        if name and colon:
            headers[name.strip(TRIM_CHARS).lower()] = value.strip(TRIM_CHARS)
        elif not colon and not name.strip(TRIM_CHARS):
            break
    return headers


def _parse_int32(text: str) -> int | None:
    match = _INTEGER_PATTERN.fullmatch(text)
    if match and -(2**31) <= (number := int(match[1] + match[2])) < 2**31:
        return number
    return None


def _read_payload(stream: BinaryIO, length: int) -> bytes:
    """Read the payload in chunks so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _PAYLOAD_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
