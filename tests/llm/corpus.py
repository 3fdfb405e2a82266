"""Builders for small synthetic test corpora."""

import random
import tracemalloc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import frame

SCHEMA = "doc_id long, text string"

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key",
    "_KEY0",
    "data",
    "start",
    "end",
    "rows",
    "copies",
    "count",
    "size",
    "length",
    "digest",
    "rank",
    "fingerprint",
    "component",
    "first",
    "shard",
    "score",
    "ids",
    "_fact0",
    "a.b",
)

_SYLLABLES = [
    "ta",
    "ne",
    "mor",
    "ki",
    "sul",
    "ö",
    "bra",
    "en",
    "li",
    "vé",
    "dan",
    "o",
    "ris",
    "up",
]
_STOP_WORDS = ["the", "of", "and", "a", "in", "to", "is"]


def generate_prose(rng: random.Random, words: int) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""
    result = []
    for _ in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word
        word = word.capitalize() if not result or result[-1].endswith(".") else word
        result.append(word + rng.choices(["", ",", "."], [12, 1, 1])[0])
    return " ".join(result)


def generate_corrupted_text(rng: random.Random, words: int) -> str:
    """Generate synthetic low-quality text with symbol noise or a single repeated word."""
    tokens = generate_prose(rng, words).split()
    return rng.choice(
        ["### ".join(tokens), " | ".join(tokens).upper(), f"{tokens[0]} " * words]
    )


def documents(spark, rows, schema: str = SCHEMA) -> DataFrame:
    return frame(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows, overwritten=()) -> None:
    for row in rows:
        assert all(
            row[name] == name for name in CONFLICTING_COLUMNS if name not in overwritten
        )


def measure_peak_memory(func, *args) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy during the call."""
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
