"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is a trailing skippable frame, so any Zstandard tool can decompress the whole file.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

# Format magic numbers and the seek table's header and footer layouts.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_FOOTER = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_HAS_CHECKSUMS = 0x80


class BundleWriter:
    """Buffers whole records into frames, flushing each frame once it reaches ``frame_bytes``."""

    def __init__(self, frame_bytes: int, level: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open_frame = bytearray()
        self._content = bytearray()
        self._sizes: list[tuple[int, int]] = []

    @property
    def size(self) -> int:
        """Total compressed size of the flushed frames, in bytes."""
        return len(self._content)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the decompressed frame."""
        location = len(self._sizes), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytearray:
        """Flush any buffered records, append the seek table and return the file contents."""
        if self._open_frame:
            self._close_frame()
        seek_table = np.array(self._sizes, "<u4").tobytes()
        seek_table += struct.pack(_FOOTER, len(self._sizes), 0, _SEEKABLE_MAGIC)
        self._content += (
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self._content

    def _close_frame(self) -> None:
        compressed = self._compressor.compress(self._open_frame)
        self._content += compressed
        self._sizes.append((len(compressed), len(self._open_frame)))
        self._open_frame.clear()


class BundleReader:
    """Reads individual frames from an open file using its seek table."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file.seek(-_FOOTER_BYTES, 2)
        n_frames, flags, magic = struct.unpack(_FOOTER, file.read(_FOOTER_BYTES))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        n_fields = 3 if flags & _HAS_CHECKSUMS else 2
        file.seek(-_FOOTER_BYTES - 4 * n_fields * n_frames, 2)
        entries = np.frombuffer(file.read(4 * n_fields * n_frames), "<u4")
        self._starts = [0, *np.cumsum(entries[::n_fields], dtype=np.int64).tolist()]

    def frame(self, index: int) -> bytes:
        """Read and decompress a frame, verifying its checksum."""
        start, end = self._starts[index : index + 2]
        self._file.seek(start)
        return self._decompressor.decompress(self._file.read(end - start))
