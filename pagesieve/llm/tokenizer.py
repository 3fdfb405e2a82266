"""Byte-level BPE encoding and decoding, with long texts encoded in overlapping chunks.

Chunks are pre-tokenised independently. A chunk that starts inside a pre-token has incorrect leading
boundaries, but is back in sync from the first boundary it shares with the previous chunk. That
boundary is the *stitch offset* (the ``seam`` column). Each chunk encodes the pre-tokens between its
two stitch offsets, and the token ids are concatenated in order, so many tasks can process one large
document in parallel. A text that fits in one chunk needs no stitching and is never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.functions import ragged
from pagesieve.functions.hashing import digest
from pagesieve.llm.pretokens import (
    SPLIT_PATTERN,
    split_at_offsets,
    boundary_offsets,
    make_splitter,
)
from pagesieve.llm.rows import (
    limit_arrow_batch_bytes,
    unused_column_name,
    task_count,
    text_or_empty,
)
from pagesieve.llm.vocabulary import Vocabulary

# Boundaries this close to the end of a chunk may be artefacts of truncation.
_BOUNDARY_MARGIN_CHARS = 8
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary with its pre-tokenisation settings. Chunk sizes never affect the output.

    ``pattern`` must match every character and must not use capture groups or lookbehind.
    """

    vocabulary: Vocabulary
    pattern: str = SPLIT_PATTERN
    chunk_chars: int = 1 << 15
    overlap_chars: int = 1 << 10

    def __post_init__(self) -> None:
        if not _BOUNDARY_MARGIN_CHARS < self.overlap_chars <= self.chunk_chars:
            raise ValueError(
                f"the overlap must exceed {_BOUNDARY_MARGIN_CHARS} and fit into a chunk"
            )


def encode(
    documents: DataFrame, tokenizer: Tokenizer, *, text_column: str = "text"
) -> DataFrame:
    """Encode each text into a ``token_ids`` column, without special tokens.

    Null and empty texts produce an empty array, and invalid UTF-8 is replaced with U+FFFD. The
    result depends only on the text column, so duplicate rows get the same ids. If one pre-token
    spans an entire overlap, there is no stitch offset and the text is encoded as a single chunk.
    """
    return _add_token_ids(documents, tokenizer, text_column, and_decode=False)


def round_trip(
    documents: DataFrame, tokenizer: Tokenizer, *, text_column: str = "text"
) -> DataFrame:
    """Like :func:`encode`, but also decode the token ids into a binary ``decoded`` column.

    This uses one Python worker per task, whereas chaining :func:`encode` and :func:`decode` uses two.
    """
    return _add_token_ids(documents, tokenizer, text_column, and_decode=True)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to raw bytes. A partial token sequence may end mid-character."""

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        blocks = ragged.blocks(
            id_lists.value_lengths().fill_null(0).to_numpy(), _BLOCK_BYTES
        )
        return pa.concat_arrays(
            [vocabulary.decode(id_lists[block]) for block in blocks]
        )

    return decode_ids(ids)


def _add_token_ids(
    documents: DataFrame, tokenizer: Tokenizer, text_column: str, and_decode: bool
) -> DataFrame:
    text = F.make_valid_utf8(text_or_empty(text_column))
    max_chars = tokenizer.chunk_chars + tokenizer.overlap_chars
    # Byte length is cheap to get, so check it first to avoid counting characters in short texts.
    is_long = (F.octet_length(text_or_empty(text_column)) > max_chars) & (
        F.length(text) > max_chars
    )
    key_column = unused_column_name(documents, "key")
    result_column = unused_column_name(documents, "ids")
    long_df = limit_arrow_batch_bytes(documents).filter(is_long)
    long_df = long_df.withColumn(key_column, _salted_digest(long_df, text_column))
    stitched_df = _encode_in_chunks(
        long_df.select(key_column, text).toDF("key", "text"), tokenizer
    )

    short_df = documents.filter(~is_long).withColumn(result_column, F.lit(None))
    df = short_df.union(
        long_df.join(
            stitched_df.toDF(key_column, result_column), key_column, "left"
        ).drop(key_column)
    )
    single_chunk = F.when(F.col(result_column).isNull(), text).otherwise("")
    df = df.withColumn(
        result_column,
        _finalise_encoding(result_column, single_chunk, tokenizer, and_decode),
    )
    fields = df.schema[result_column].dataType.names
    return df.withColumns(
        {field: F.col(result_column)[field] for field in fields}
    ).drop(result_column)


def _salted_digest(documents: DataFrame, text_column: str) -> Column:
    """Build a text digest key, salted with a row hash to spread duplicate texts across tasks."""
    salt = F.pmod(
        F.xxhash64(F.struct("*").cast("string")), F.lit(task_count(documents))
    )
    return F.struct(digest(text_column).alias("digest"), salt.alias("salt"))


def _encode_in_chunks(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``(key, ids)`` for texts whose chunks can all be stitched, encoding each key once."""
    chunk_keys = ["key", "number"]
    chunks = texts.select(
        "key",
        F.posexplode(_split_into_chunks("text", tokenizer)).alias("number", "text"),
    )
    # Deduplicate chunks in one aggregation, then repartition to spread them evenly across tasks.
    chunks = chunks.distinct().repartition(task_count(texts), *chunk_keys)
    pretokenised_df = scratch.save(
        chunks.withColumn("cuts", _pretoken_boundaries("text", tokenizer)), "chunks"
    )

    trimmed_df = pretokenised_df.join(
        _find_stitch_offsets(pretokenised_df, tokenizer), chunk_keys
    ).withColumn(
        "cuts",
        F.expr("filter(cuts, cut -> cut >= seam AND cut <= coalesce(next_seam, cut))"),
    )
    encoded_df = trimmed_df.select(
        *chunk_keys, _encode_at_offsets("text", "cuts", tokenizer).alias("ids")
    )
    ordered_ids = F.expr("flatten(sort_array(collect_list(struct(number, ids))).ids)")
    return encoded_df.groupBy("key").agg(ordered_ids)


def _find_stitch_offsets(pretokenised_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Find the start and end offsets each chunk should encode. The last chunk's end is null."""
    chunk_chars = tokenizer.chunk_chars
    head_limit = tokenizer.overlap_chars - _BOUNDARY_MARGIN_CHARS
    overlap_boundaries = pretokenised_df.selectExpr(
        "key",
        "number",
        f"filter(cuts, cut -> cut < {head_limit}) AS head",
        f"transform(filter(cuts, cut -> cut >= {chunk_chars}), cut -> cut - {chunk_chars}) AS tail",
    )
    window = Window.partitionBy("key")
    shared_boundaries = F.array_intersect(
        "head", F.lag("tail").over(window.orderBy("number"))
    )
    return (
        overlap_boundaries.withColumn(
            "seam",
            F.when(F.col("number") == 0, 0).otherwise(F.array_min(shared_boundaries)),
        )
        .withColumn(
            "next_seam", F.lead("seam").over(window.orderBy("number")) + chunk_chars
        )
        .withColumn("complete", F.every(F.col("seam").isNotNull()).over(window))
        .filter("complete")
        .select("key", "number", "seam", "next_seam")
    )


def _split_into_chunks(text_column: str, tokenizer: Tokenizer) -> Column:
    size = tokenizer.chunk_chars
    overlap = tokenizer.overlap_chars

    @F.arrow_udf("array<string>")
    def split_with_overlap(texts: pa.Array) -> pa.Array:
        chunks = [
            [
                text[start : start + size + overlap]
                for start in range(0, len(text) - overlap, size)
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    return split_with_overlap(text_column)


def _pretoken_boundaries(text_column: str, tokenizer: Tokenizer) -> Column:
    split = make_splitter(tokenizer.pattern)

    @F.arrow_udf("array<int>")
    def pre_tokenise(chunks: pa.Array) -> pa.Array:
        blocks = ragged.blocks(ragged.byte_sizes(chunks), _BLOCK_BYTES)
        return pa.concat_arrays(
            [boundary_offsets(split(chunks[block])) for block in blocks]
        )

    return pre_tokenise(text_column)


def _encode_at_offsets(
    text_column: str, offsets_column: str, tokenizer: Tokenizer
) -> Column:
    vocabulary = tokenizer.vocabulary

    @F.arrow_udf("array<int>")
    def encode_chunk(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        def split_block(block: slice) -> pa.ListArray:
            return split_at_offsets(chunks[block], offsets[block])

        return _encode_rows(chunks, split_block, vocabulary)

    return encode_chunk(text_column, offsets_column)


def _finalise_encoding(
    stitched_column: str, text: Column, tokenizer: Tokenizer, and_decode: bool
) -> Column:
    """Build the result struct from stitched ids, falling back to encoding the text as one chunk."""
    split = make_splitter(tokenizer.pattern)
    vocabulary = tokenizer.vocabulary

    @F.arrow_udf("token_ids array<int>" + ", decoded binary" * and_decode)
    def encode_text(stitched_ids: pa.Array, texts: pa.Array) -> pa.Array:
        ids = _encode_rows(texts, lambda block: split(texts[block]), vocabulary)
        fields = {
            "token_ids": pc.if_else(
                stitched_ids.is_null(), ids, stitched_ids.cast(ids.type)
            )
        }
        if and_decode:
            fields["decoded"] = vocabulary.decode(fields["token_ids"])
        return pa.record_batch(fields).to_struct_array()

    return encode_text(stitched_column, text)


def _encode_rows(
    texts: pa.Array,
    split_block: Callable[[slice], pa.ListArray],
    vocabulary: Vocabulary,
) -> pa.Array:
    results = []
    for pretokens in map(
        split_block, ragged.blocks(ragged.byte_sizes(texts), _BLOCK_BYTES)
    ):
        ids = vocabulary.encode(pretokens.values)
        results.append(
            pa.ListArray.from_arrays(ids.offsets.take(pretokens.offsets), ids.values)
        )
    return pa.concat_arrays(results)
