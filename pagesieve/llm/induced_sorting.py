"""Build a shard's suffix array by induced sorting, and its permuted LCP array.

SA-IS is from Nong, Zhang and Chan (2009), and the longest common prefix (LCP) algorithm is from
Kärkkäinen, Manzini and Puglisi (2009). A text is an array of non-negative integers terminated
by a unique 0 sentinel.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pagesieve.functions import ragged

_EMPTY = -1
# Below this many ready slots, a sequential loop is cheaper than a round of NumPy calls.
_MIN_BATCH_SIZE = 48
_MAX_BATCH_SIZE = 1 << 14


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    # Inducing from the leftmost S-type (LMS) positions in any order sorts the LMS substrings.
    approx_sa = buckets.induce(lms_positions[_stable_argsort(text[lms_positions])])
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[approx_sa[is_lms[approx_sa]]]
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = suffix_array(ranks)
    return buckets.induce(lms_positions[order])


def permuted_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its suffix array predecessor, in text order.

    If both are preceded by the same symbol, the value is reducible: it is one less than at the
    previous position. Only irreducible positions are compared directly.
    """
    positions = np.arange(len(text), dtype=np.int32)
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    prev_symbols = np.roll(text, 1)
    unresolved = np.flatnonzero(prev_symbols != prev_symbols[predecessors])

    match_ends = positions.copy()
    padded = np.pad(text, (0, len(text) + 16))
    matched, width = 0, 16
    while len(unresolved):
        windows = sliding_window_view(padded[matched:], width)
        differs = windows[unresolved] != windows[predecessors[unresolved]]
        first_mismatch = differs.argmax(axis=1)
        match_ends[unresolved] = unresolved + matched + first_mismatch
        unresolved = unresolved[(first_mismatch == 0) & ~differs[:, 0]]
        matched, width = matched + width, 2 * width
    return np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, which are smaller than the next suffix.

    All positions in a run of equal symbols take the type of the last one.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = (text[:-1] < text[1:])[run_ends]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the dense rank of each LMS substring."""
    starts = lms_positions[order]
    sizes = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    is_new = np.append(False, sizes[1:] != sizes[:-1])
    positions = ragged.concat_ranges(starts, sizes)
    symbols = text[positions]
    # After concatenation, looking back by a substring's size aligns it with an equally long
    # predecessor.
    differs = symbols != symbols[np.arange(len(positions)) - np.repeat(sizes, sizes)]
    is_new[1:] |= np.logical_or.reduceat(differs, ragged.row_offsets(sizes))[1:]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new)
    return ranks


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    if symbols.itemsize <= 2:
        return np.argsort(symbols, kind="stable")
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )


class _Buckets:
    """Suffix array buckets by first symbol, each with L-type suffixes before S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        sizes = np.bincount(text)
        self._starts = ragged.row_offsets(sizes)
        self._ends = np.cumsum(sizes)
        n_l_type = np.bincount(text[~is_s_type], minlength=len(sizes))
        self._holds_smaller = np.arange(len(text)) >= np.repeat(
            self._starts + n_l_type, sizes
        )
        self._larger_before = np.roll(np.where(is_s_type, _EMPTY, text), 1)
        self._smaller_before = np.roll(np.where(is_s_type, text, _EMPTY), 1)
        self._smaller_before[0] = _EMPTY

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from LMS positions already sorted by first symbol."""
        symbols = self._text[lms_positions]
        lms_ends = np.cumsum(np.bincount(symbols, minlength=len(self._ends)))
        # Position 0 induces nothing, so use it to pad the slots that the first pass does not fill.
        slots = self._holds_smaller.astype(np.int32) + _EMPTY
        slots[(self._ends - lms_ends)[symbols] + np.arange(len(lms_positions))] = (
            lms_positions
        )
        _induce_sort(slots, self._starts.copy(), self._larger_before)

        reversed_slots = np.where(self._holds_smaller, _EMPTY, slots)[::-1].copy()
        reversed_slots[-1] = len(slots) - 1
        _induce_sort(reversed_slots, len(slots) - self._ends, self._smaller_before)
        return reversed_slots[::-1]


def _induce_sort(
    slots: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan the slots in order, inserting each suffix's predecessor at the head of its bucket.

    The slots up to the next empty one are independent, so they are processed as one batch.
    """
    cursor, lookahead = 0, _MAX_BATCH_SIZE
    all_indices = np.arange(_MAX_BATCH_SIZE)
    views = [memoryview(array) for array in (slots, heads, prev_symbols)]
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        if batch[gap := batch.argmin()] == _EMPTY:
            batch = batch[:gap]
        lookahead = min(4 * (len(batch) + 4 * _MIN_BATCH_SIZE), _MAX_BATCH_SIZE)
        if len(batch) < _MIN_BATCH_SIZE:
            cursor = _induce_sequentially(*views, cursor)
            continue
        cursor += len(batch)
        symbols = prev_symbols.take(batch)
        inducing = (symbols != _EMPTY).nonzero()[0]
        inducing = inducing[_stable_argsort(symbols[inducing])]
        symbols = symbols[inducing].astype(np.intp)
        indices = all_indices[: len(symbols)]
        run_starts = indices.copy()
        run_starts[1:] *= symbols[1:] != symbols[:-1]
        slots[heads[symbols] + indices - np.maximum.accumulate(run_starts)] = (
            batch[inducing] - 1
        )
        np.add.at(heads, symbols, 1)


def _induce_sequentially(
    slots: memoryview, heads: memoryview, prev_symbols: memoryview, cursor: int
) -> int:
    for position in slots[cursor : cursor + 2 * _MIN_BATCH_SIZE]:
        if (symbol := prev_symbols[position]) != _EMPTY:
            slots[heads[symbol]] = position - 1
            heads[symbol] += 1
    return cursor + 2 * _MIN_BATCH_SIZE
