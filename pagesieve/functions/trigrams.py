"""Character trigrams: all overlapping sequences of three code points in a lowercased text.

Each trigram is packed into a single integer, its *code*, to avoid allocating a string per text
position. Codes have the same sort order as the trigrams they encode.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesieve.functions import ragged
from pagesieve.functions.text import lower_batch

NO_TRIGRAM = -1

_POINT_BITS = 21
_BLOCK_BYTES = 8 << 20


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all code points and the code point count of each text."""
    strings = texts.to_pylist()
    points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return points.astype(np.int64), np.fromiter(map(len, strings), np.int64)


def trigram_codes(lowercase_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram code starting at each text position, and the length of each text.

    The last two positions of each text are set to ``NO_TRIGRAM``.
    """
    points, sizes = code_points(lowercase_texts)
    codes = points << _POINT_BITS
    codes[:-1] |= points[1:]
    codes <<= _POINT_BITS
    codes[:-2] |= points[2:]
    for end_offset in (1, 2):
        codes[np.cumsum(sizes)[sizes >= end_offset] - end_offset] = NO_TRIGRAM
    return codes, sizes


def trigram_text(code: Column | str) -> Column:
    """Decode a trigram code into its three-character string."""
    points = (
        F.shiftright(code, position * _POINT_BITS) % 2**_POINT_BITS
        for position in (2, 1, 0)
    )
    # Prepend a byte order mark so a trigram that itself starts with U+FEFF decodes intact.
    return F.decode(F.unhex(F.format_string("0000feff%08x%08x%08x", *points)), "UTF-32")


def partial_counts(df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """Count trigrams per block of texts, returning the ``keys``, ``code`` and count ``n``.

    This is a map-side partial aggregation. Group by the keys and code and sum ``n`` for totals.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ragged.blocks(ragged.byte_sizes(batch["_text"]), _BLOCK_BYTES):
                yield _count_block(batch[block], list(keys))

    schema = df.select(*keys).schema.toNullable().add("code", "long").add("n", "long")
    texts = df.select(*keys, F.make_valid_utf8(text_col).alias("_text"))
    return texts.mapInArrow(count_trigrams, schema).filter(F.col("code") != NO_TRIGRAM)


def _count_block(batch: pa.RecordBatch, keys: list[str]) -> pa.RecordBatch:
    groups = (
        pa.table(batch).group_by(keys, use_threads=False).aggregate([("_text", "list")])
    )
    codes_by_group = (
        trigram_codes(lower_batch(texts.values))[0] for texts in groups["_text_list"]
    )
    codes, counts = zip(
        *(np.unique(group_codes, return_counts=True) for group_codes in codes_by_group)
    )
    group_ids = ragged.row_indices(
        np.array([len(group_codes) for group_codes in codes])
    )
    columns = {key: groups[key].combine_chunks().take(group_ids) for key in keys}
    return pa.record_batch(
        {**columns, "code": np.concatenate(codes), "n": np.concatenate(counts)}
    )
