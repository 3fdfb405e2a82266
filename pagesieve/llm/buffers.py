"""NumPy helpers for vectorised operations on the byte buffers of Arrow text batches."""

import numpy as np
import pyarrow as pa

from pagesieve.functions import ragged


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a binary array without nulls, and the size of each value."""
    sizes = ragged.byte_sizes(texts)
    if not sizes.any():
        return np.empty(0, np.uint8), sizes
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    start_offset = np.frombuffer(offsets, offset_dtype, texts.offset + 1)[-1]
    return np.frombuffer(data, np.uint8, sizes.sum(), start_offset), sizes


def to_binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and value sizes. Inverse of :func:`flatten`."""
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(data)]
    )


def extract_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return a binary array containing each ``data[start:end]`` slice."""
    view = memoryview(data)
    joined = b"".join(map(view.__getitem__, map(slice, starts.tolist(), ends.tolist())))
    return to_binary(np.frombuffer(joined, np.uint8), ends - starts)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=1)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
