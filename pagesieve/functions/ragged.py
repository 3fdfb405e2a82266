"""NumPy helpers for ragged arrays: variable-length rows stored as a flat array plus row sizes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def row_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row in the flat array."""
    return np.cumsum(sizes) - sizes


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    return np.arange(sizes.sum()) + np.repeat(starts - row_offsets(sizes), sizes)


def histograms(values: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Count each value in ``range(n_bins)`` per row, returning an ``(n_rows, n_bins)`` matrix."""
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes)
    flat_indices += values
    return np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(
        len(sizes), n_bins
    )


def blocks(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split a batch into row slices of about ``target_weight`` each, to fit in the CPU cache."""
    split_points = np.flatnonzero(np.diff(row_offsets(weights) // target_weight)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(weights)])
    )


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
