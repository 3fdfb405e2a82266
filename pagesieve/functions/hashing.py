"""Hash functions that are deterministic across runs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*columns: str) -> Column:
    """Return a 128-bit hash of the given columns for each row."""
    quoted_columns = ", ".join(f"`{column}`" for column in columns)
    hash_exprs = (
        f"lpad(hex(xxhash64({seed}, {quoted_columns})), 16, '0')" for seed in (1, 2)
    )
    return F.expr(f"unhex({' || '.join(hash_exprs)})")


def group_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the grouping columns, or a constant if there are none."""
    return F.xxhash64(F.lit(0), *columns)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 permutation to uint64 values (Steele, Lea and Flood, 2014)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
