"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each document has a fractional expected copy count. These counts are accumulated per source and
shifted by one random offset, and a document is emitted once for every integer in its interval. Each
count is thus rounded up or down without accumulating rounding error. Documents are sorted by size,
which keeps a source's word count within one document's size of its target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesieve import scratch
from pagesieve.llm.rows import row_key, resample_documents, text_or_empty
from pagesieve.operators.skew import lookup_join

# Decimal sums are exact, so they do not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(18, 12)"
_OFFSET_STEPS = 10**9


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source name to weight (unlisted sources get 0) or a
    sequence cycled over the sources in code-point order, nulls last. A budget of ``volume`` times
    the input word count is allocated by weight. Each source is capped at ``max_epochs`` times its
    own word count, and any excess is redistributed to the others, also by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    documents: DataFrame,
    mix: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the sampling plan for each row: ``key`` (including ``id``), ``source``, ``size``,
    ``source_size``, ``target`` and ``copies``. Sizes and targets are word counts.

    Null is treated as its own source, and a null text has size 0. A source with no words has target
    0 and produces no copies. Duplicate rows are sampled as separate documents. The plan is
    deterministic for the same rows and seed, regardless of partitioning.
    """
    sizes = documents.select(
        row_key(id_column, text_column, source_column).alias("key"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(F.col(source_column).alias("name")).alias("source"),
        F.regexp_count(text_or_empty(text_column), F.lit(r"\S+"))
        .cast("long")
        .alias("size"),
    )
    sizes = scratch.save(sizes, "sizes")
    with_targets = lookup_join(
        _assign_range_blocks(sizes),
        scratch.checkpoint_with_metrics(_compute_source_targets(sizes, mix)),
        "source",
    )

    offset_steps = F.pmod(F.xxhash64(F.lit(mix.seed), "source"), F.lit(_OFFSET_STEPS))
    end = F.col("due_so_far") + (offset_steps / _OFFSET_STEPS).cast(_COPIES_TYPE)
    copies = (F.floor(end) - F.floor(end - F.col("due"))).cast("long").alias("copies")
    source = F.col("source.name").alias("source")
    return _add_prefix_sums(with_targets).select(
        "key", source, "size", "source_size", "target", copies
    )


def mix_sources(
    documents: DataFrame,
    mix: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Emit each document, unchanged, the number of times given by :func:`plan_mix`."""
    plan = plan_mix(
        documents,
        mix,
        id_column=id_column,
        text_column=text_column,
        source_column=source_column,
    )
    copy_counts = plan.groupBy("key").agg(
        F.count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    return resample_documents(
        documents, row_key(id_column, text_column, source_column), copy_counts
    )


def _compute_source_targets(sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Return one row per source with its target and expected copies per document (``due``).

    Uses water-filling: sources reach their caps in order of limit / weight. For each source,
    assuming all earlier ones are capped gives a level (words per unit weight) for the rest. The
    true level is the maximum of these candidates.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", _source_weight(mix.weights).cast("double"))
        .withColumn("limit", F.col("source_size") * mix.max_epochs)
    )
    saturation_order = Window.orderBy(
        F.try_divide("limit", "weight").asc_nulls_last(), "source"
    )
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_budget = F.sum("source_size").over(all_rows) * mix.volume
    remaining_words = word_budget - F.zeroifnull(F.sum("limit").over(preceding))
    remaining_weight = F.sum("weight").over(all_rows) - F.zeroifnull(
        F.sum("weight").over(preceding)
    )
    level = F.when(F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight))
    allocation = F.zeroifnull(F.max("level").over(all_rows)) * F.col("weight")
    expected_copies = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        _COPIES_TYPE
    )
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least("limit", allocation))
        .select("source", "source_size", "target", expected_copies.alias("due"))
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        cases = (
            F.when(name.eqNullSafe(source), weight)
            for source, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0))
    position = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    return F.get(F.lit([float(weight) for weight in weights]), position % len(weights))


def _assign_range_blocks(sizes: DataFrame) -> DataFrame:
    """Range-partition the documents into numbered blocks with roughly equal row counts.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    hashed = sizes.withColumn("lot", F.xxhash64("key"))
    partitioned = hashed.repartitionByRange("source", "size", "lot")
    return scratch.save(
        partitioned.withColumn("block", F.spark_partition_id()), "blocks"
    )


def _add_prefix_sums(df: DataFrame) -> DataFrame:
    """Add ``due_so_far`` per source: the running sum within a block plus earlier blocks' totals."""
    across_blocks = Window.partitionBy("source").orderBy("block")
    block_offsets = (
        df.groupBy("source", "block")
        .agg(F.sum("due").alias("total"))
        .withColumn(
            "carry",
            F.sum("total").over(across_blocks).cast("decimal(32, 12)") - F.col("total"),
        )
    )
    within_block = (
        Window.partitionBy("source", "block")
        .orderBy("size", "lot", "key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = df.join(
        scratch.checkpoint_with_metrics(block_offsets).lookup, ["source", "block"]
    )
    return with_offsets.withColumn(
        "due_so_far", F.col("carry") + F.sum("due").over(within_block)
    )
