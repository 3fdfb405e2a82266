"""Compile regular expressions into a single minimal byte-level DFA.

Patterns become position automata (Glushkov, 1961), which are merged by subset construction and
minimised by partition refinement (Moore, 1956). Patterns use Python's ``re`` syntax and match UTF-8
bytes. Anchors, lookarounds, lazy quantifiers and backreferences are not supported.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# Delimits concatenated texts: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = 0xFF
MAX_STATES = 50_000
_LANE_BYTES = 256

_CATEGORIES = {
    "CATEGORY_DIGIT": rb"\d",
    "CATEGORY_NOT_DIGIT": rb"\D",
    "CATEGORY_SPACE": rb"\s",
    "CATEGORY_NOT_SPACE": rb"\S",
    "CATEGORY_WORD": rb"\w",
    "CATEGORY_NOT_WORD": rb"\W",
}
_ALL_BYTES = bytes(range(SEPARATOR))


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0 and transition table ``transitions[state, byte]``.

    Bit ``n`` of ``accepts[state]`` is set if the state accepts pattern ``n``.
    """

    transitions: np.ndarray
    accepts: np.ndarray
    dead: int | None

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run in lockstep, each speculatively starting in state 0.
        Mispredicted lanes are then rerun until the states converge, usually within a few bytes.
        """
        lanes = np.pad(data, (0, -len(data) % _LANE_BYTES)).reshape(-1, _LANE_BYTES)
        next_offsets = self.transitions.ravel().astype(np.intp) << 8
        lane_states = np.empty(lanes.shape[::-1], np.uint16)
        offsets = np.zeros(len(lanes), np.intp)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            offsets = next_offsets.take(offsets + column)
            lane_states[step] = offsets >> 8
        states = lane_states.T.flatten()[: len(data)]

        table, text, trace = map(memoryview, (self.transitions, lanes.ravel(), states))
        for pos in range(_LANE_BYTES, len(data), _LANE_BYTES):
            while (
                pos < len(data)
                and (state := table[trace[pos - 1], text[pos]]) != trace[pos]
            ):
                trace[pos] = state
                pos += 1
        return states

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none exists."""
        table = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        state, end = 0, start
        for pos in range(start, len(data)):
            if (state := table[state, data[pos]]) == self.dead:
                break
            if accepts[state]:
                end = pos + 1
        return end


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts the matches of a pattern."""
    nfa = _Positions(backwards=False)
    return nfa.determinise([nfa.add(pattern)], restart=False)


def compile_reverse_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text backwards and accepts each pattern where its matches start."""
    if len(patterns) > 63:
        raise ValueError("one automaton takes at most 63 patterns")
    nfa = _Positions(backwards=True)
    return nfa.determinise([nfa.add(pattern) for pattern in patterns], restart=True)


class _Fragment(NamedTuple):
    """A subexpression: whether it can match the empty string, and its first and last bitsets."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _Positions:
    """A Glushkov NFA, with a position and a follow set for each byte-matching pattern element.

    Position 0 is the start state shared by all patterns.
    """

    def __init__(self, backwards: bool):
        self._backwards = backwards
        self._follow = [0]
        self._takers = [0] * 256

    def add(self, pattern: str) -> int:
        """Add a pattern and return the bitset of its accepting positions."""
        parsed = syntax.parse(pattern.encode())
        start = _Fragment(optional=False, first=1, last=1)
        return self._chain([start, self._sequence(parsed, parsed.state.flags)]).last

    def determinise(self, finals: Sequence[int], restart: bool) -> Automaton:
        """Build a minimal DFA by subset construction. ``restart`` lets matches begin anywhere."""
        byte_classes = sorted(set(self._takers))
        subsets, state_ids, table = [1], {1: 0}, []
        for subset in subsets:
            reachable = reduce(
                or_, (self._follow[position] for position in _members(subset)), 0
            )
            targets = [reachable & mask | restart for mask in byte_classes]
            for target in targets:
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            if len(subsets) > MAX_STATES:
                raise ValueError(f"the patterns need more than {MAX_STATES} states")
            table.append([state_ids[target] for target in targets])
        accepts = [
            sum(1 << n for n, mask in enumerate(finals) if mask & s) for s in subsets
        ]
        table, accepts = _minimise(np.array(table), np.array(accepts))
        dead = np.flatnonzero(
            (table.T == np.arange(len(table))).all(axis=0) & (accepts == 0)
        )
        by_byte = table[:, [byte_classes.index(mask) for mask in self._takers]]
        return Automaton(
            by_byte.astype(np.uint16, "C"), accepts, next(iter(dead.tolist()), None)
        )

    def _sequence(self, nodes: Iterable, flags: int) -> _Fragment:
        fragments = [self._node(opcode, value, flags) for opcode, value in nodes]
        return self._chain(fragments[::-1] if self._backwards else fragments)

    def _node(self, opcode, value, flags: int) -> _Fragment:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, nodes = value
            return self._sequence(nodes, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            branches = [self._sequence(nodes, flags) for nodes in value[1]]
            return _Fragment(*(reduce(or_, field) for field in zip(*branches)))
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*value, flags)
        position_bit = 1 << len(self._follow)
        self._follow.append(0)
        for byte in _matched_bytes(opcode, value, flags) - {SEPARATOR}:
            self._takers[byte] |= position_bit
        return _Fragment(False, position_bit, position_bit)

    def _repeat(self, n_min: int, n_max: int, nodes: Iterable, flags: int) -> _Fragment:
        no_limit = n_max is syntax.MAXREPEAT
        copies = [
            self._sequence(nodes, flags)
            for _ in range(max(n_min, 1) if no_limit else n_max)
        ]
        if no_limit:
            self._link(copies[-1].last, copies[-1].first)
        return self._chain(
            copies[:n_min] + [c._replace(optional=True) for c in copies[n_min:]]
        )

    def _chain(self, fragments: Iterable[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments:
            self._link(combined.last, fragment.first)
            combined = _Fragment(
                combined.optional and fragment.optional,
                combined.first | (fragment.first if combined.optional else 0),
                fragment.last | (combined.last if fragment.optional else 0),
            )
        return combined

    def _link(self, sources: int, targets: int) -> None:
        for position in _members(sources):
            self._follow[position] |= targets


def _matched_bytes(opcode, value, flags: int) -> set[int]:
    if opcode is syntax.LITERAL:
        return _matched_bytes(syntax.RANGE, (value, value), flags)
    if opcode is syntax.RANGE:
        members = bytes(range(value[0], value[1] + 1))
        return set(members + members.swapcase() if flags & re.IGNORECASE else members)
    if opcode is syntax.CATEGORY:
        return set(b"".join(re.findall(_CATEGORIES[value.name], _ALL_BYTES)))
    if opcode is syntax.ANY:
        return set(_ALL_BYTES) - set(b"" if flags & re.DOTALL else b"\n")
    if opcode is syntax.NOT_LITERAL:
        return set(_ALL_BYTES) - _matched_bytes(syntax.LITERAL, value, flags)
    if opcode is syntax.IN:
        negated = value[0][0] is syntax.NEGATE
        members = set().union(
            *(_matched_bytes(*item, flags) for item in value[negated:])
        )
        return set(_ALL_BYTES) - members if negated else members
    raise ValueError(f"a deterministic automaton cannot match {opcode}")


def _members(bitset: int) -> Iterator[int]:
    while bitset:
        yield (highest_bit := bitset.bit_length() - 1)
        bitset ^= 1 << highest_bit


def _minimise(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states by partition refinement, keeping state 0 as the start state."""
    blocks, n_blocks = accepts, 0
    while True:
        signatures = np.column_stack([blocks, blocks[table]])
        _, first_idx, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_idx) == n_blocks:
            states = np.sort(first_idx)
            return (
                np.searchsorted(states, first_idx[blocks])[table[states]],
                accepts[states],
            )
        n_blocks = len(first_idx)
