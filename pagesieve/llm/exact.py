"""Exact deduplication by progressive refinement, in built-in functions alone.

Equal texts have equal lengths and equal beginnings. Documents are therefore grouped by length, the
groups of several are split by a hash of the beginning, and only documents that still have company
are normalised and hashed in full. No text is shuffled to find the groups, and every grouping is
aggregated before its shuffle, so one text may fill any share of the table.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.llm.rows import (
    annotate,
    measure_annotations,
    row_key,
    resample_documents,
    text_or_empty,
)
from pagesieve.operators.skew import lookup_join

PREFIX_CHARS = 128
# The surviving groups reach the scan as a bitmap of at most this many 64-bit words.
BITMAP_WORDS = 1 << 21


def fold_case(text: Column) -> Column:
    """Lower-case A-Z and nothing else. ``lower`` is much faster, but right only for ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def mark_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every document.

    Texts are equal if they are identical after :func:`fold_case`; null equals the empty text. The
    largest id of a group is its ``keep_id``, and a null id loses against any other. Repeated rows
    all count in ``group_size`` and all get the same ``kept``.
    """

    def columns(copy: Column) -> dict[str, Column]:
        keep_id = F.coalesce(copy["keep_id"], id_column)
        return {
            "keep_id": keep_id,
            "group_size": F.coalesce(copy["group_size"], F.lit(1)),
            "kept": keep_id.eqNullSafe(F.col(id_column)),
        }

    key = row_key(id_column, text_column)
    copies = _find_duplicates(documents, key, text_column).select(
        "key", "keep_id", "group_size", "rows"
    )
    return annotate(documents, key, measure_annotations(copies), columns)


def drop_copies(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep exactly one row of each group of :func:`mark_copies`, even if that row is repeated."""
    key = row_key(id_column, text_column)
    wanted = _find_duplicates(documents, key, text_column).withColumn(
        "copies", F.expr("int(key = keeper)")
    )
    return resample_documents(documents, key, wanted)


def _find_duplicates(documents: DataFrame, key: Column, text_column: str) -> DataFrame:
    """One row per key whose text is not alone, with the keeper and the size of its group."""
    text = text_or_empty(text_column)
    probes = documents.select(
        key.alias("key"),
        text.alias("text"),
        F.octet_length(text).alias("length"),
        F.xxhash64(fold_case(F.left(text, F.lit(PREFIX_CHARS)))).alias("prefix"),
    )
    survivors = _filter_by_group_bitmap(probes, _find_candidate_groups(probes))
    digest = F.unhex(F.sha2(fold_case(F.col("text")), 256)).alias("digest")
    hashed = survivors.groupBy("key", digest).agg(F.count("*").alias("rows"))
    hashed = scratch.save(hashed, "hashes")
    groups = (
        hashed.groupBy("digest")
        .agg(F.max("key").alias("keeper"), F.sum("rows").alias("group_size"))
        .filter("group_size > 1")
    )
    copies = lookup_join(hashed, scratch.checkpoint_with_metrics(groups), "digest")
    return copies.withColumn("keep_id", F.col("keeper.id"))


def _find_candidate_groups(probes: DataFrame) -> DataFrame:
    """The pairs of ``length`` and ``prefix`` that more than one document has."""
    probes = scratch.save(probes.select("length", "prefix"), "probes")
    lengths = probes.groupBy("length").count().filter("count > 1").select("length")
    same_length = lookup_join(
        probes, scratch.checkpoint_with_metrics(lengths), "length", "semi"
    )
    return same_length.groupBy("length", "prefix").count().filter("count > 1")


def _filter_by_group_bitmap(probes: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of the groups, and the few other rows that hash to the same bit as one.

    A bitmap of bounded size can always be broadcast, whereas a join would shuffle all texts just to
    spare hashing some. A row that slips through is hashed in vain and then found to be alone.
    """
    slot = F.pmod(F.xxhash64("length", "prefix"), F.lit(64 * BITMAP_WORDS))
    word = F.shiftright(slot, 6)
    place = (slot % 64).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    bitmap = groups.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    probed = probes.withColumn("word", word).join(F.broadcast(bitmap), "word")
    return probed.filter(F.getbit("bits", place) == 1)
