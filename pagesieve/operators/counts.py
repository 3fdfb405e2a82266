"""Per-language counts from stored documents and from the JSON lines written by ingest batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesieve.functions.dates import utc_date

# Default language allowlist for ingest. Codes are matched exactly, so "ua" and "gr" do not
# match the labels "uk" and "el"; reconcile_counts exposes these mismatches.
PRESET_LANGUAGES = ("ru", "ua", "it", "de", "gr")

COUNT_SCHEMA = "language string, count bigint"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_selected_language(languages: Sequence[str] = PRESET_LANGUAGES) -> Column:
    """Return whether a row's language is in ``languages``, or null if the language is null."""
    return F.col("language").isin(list(languages))


def language_counts(documents: DataFrame) -> DataFrame:
    """Return the ``count`` and ``share`` of all rows for each language, including null."""
    counts = documents.groupBy("language").count()
    return counts.withColumn(
        "share", F.col("count") / counts.agg(F.sum("count")).scalar()
    )


def batch_counts(documents: DataFrame) -> DataFrame:
    """Return the ``count`` per ingest batch and language, with the batch total ``batch_rows``."""
    counts = documents.groupBy("processed_at", "language").count()
    return counts.withColumn(
        "batch_rows", F.sum("count").over(Window.partitionBy("processed_at"))
    )


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON ``line`` and add its ``language`` and ``count``.

    ``count`` is null unless the line is exactly one JSON object with an integer count.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the line
    # in an array ending in a sentinel, derived from the line's hash so the line cannot spoof it.
    sentinel = F.xxhash64("line")
    json_array = F.concat(
        F.lit("["), "line", F.lit(',{"count":'), sentinel.cast("string"), F.lit("}]")
    )
    objects = F.from_json(
        json_array, f"array<struct<{COUNT_SCHEMA}>>", _STRICT_JSON_OPTIONS
    )
    is_single_object = (F.size("_objects") == 2) & (
        F.get("_objects", 1)["count"] == sentinel
    )
    return (
        lines.withColumn("_objects", objects)
        .withColumn("_object", F.when(is_single_object, F.get("_objects", 0)))
        .select(*lines.columns, "_object.*")
    )


def filter_valid_counts(lines: DataFrame) -> DataFrame:
    """Return the valid count lines with their parsed ``language`` and ``count``."""
    return parse_count_lines(lines).filter("count IS NOT NULL")


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines without a valid count, such as those truncated by a crash."""
    return parse_count_lines(lines).filter("count IS NULL").select(*lines.columns)


def totals(lines: DataFrame) -> DataFrame:
    """Return each language's ``total`` count and its number of valid lines, ``n_lines``."""
    return (
        filter_valid_counts(lines)
        .groupBy("language")
        .agg(F.sum("count").alias("total"), F.count("*").alias("n_lines"))
    )


def totals_by_day(lines: DataFrame) -> DataFrame:
    """Return each language's count, running total and share per UTC day of ``written_at``."""
    running_total = F.sum("day_count").over(
        Window.partitionBy("language").orderBy("day")
    )
    day_total = F.sum("day_count").over(Window.partitionBy("day"))
    return (
        filter_valid_counts(lines)
        .groupBy(utc_date("written_at").alias("day"), "language")
        .agg(F.sum("count").alias("day_count"))
        .withColumns(
            {
                "running_total": running_total,
                "day_share": F.try_divide("day_count", day_total),
            }
        )
    )


def reconcile_counts(
    lines: DataFrame, documents: DataFrame, languages: Sequence[str] = PRESET_LANGUAGES
) -> DataFrame:
    """Compare ingest counts with stored counts per language, always including ``languages``."""
    selected_languages = F.explode(F.lit(list(languages)).cast("array<string>"))
    return (
        filter_valid_counts(lines)
        .selectExpr("language", "count AS counted", "0L AS stored")
        .union(documents.selectExpr("language", "0L", "1L"))
        .union(
            documents.sparkSession.range(0, 1, 1, 1).select(
                selected_languages, F.lit(0), F.lit(0)
            )
        )
        .groupBy("language")
        .agg(F.sum("counted").alias("n_counted"), F.sum("stored").alias("n_stored"))
        .withColumn("in_preset", is_selected_language(languages).eqNullSafe(True))
        .withColumn("stored_share", F.try_divide("n_stored", "n_counted"))
    )
