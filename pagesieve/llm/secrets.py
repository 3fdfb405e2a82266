"""Credential scanning with a single combined automaton.

One pass over the bytes finds the match start offsets for all rules, at one table lookup per byte
regardless of the number of rules. Only matched bytes are rescanned to find the end offsets. The
scan is a narrow transformation and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesieve.functions import ragged
from pagesieve.llm import buffers
from pagesieve.llm.automaton import SEPARATOR, compile_matcher, compile_reverse_matcher
from pagesieve.llm.rows import utf8_bytes

_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret: the prefix pattern ``lead`` followed by ``value``.

    Matches are leftmost-longest and non-overlapping. Those with fewer than ``min_bytes`` after the
    longest ``lead`` match are filtered out afterwards, because enforcing the length in the pattern
    would multiply the number of states in the combined automaton.
    """

    kind: str
    lead: str
    value: str
    min_bytes: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]+",
        min_bytes=8,
    ),
    Rule("access", "AKIA", "[A-Z0-9]+", min_bytes=12),
    Rule("hex", "", "[0-9a-f]{32,}"),
)

# Credentials with publicly documented formats.
FORMAT_RULES = (
    Rule("private_key", "-----BEGIN ", "([A-Z]+ )?PRIVATE KEY( BLOCK)?-----"),
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]+", min_bytes=36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", min_bytes=20),
    Rule("stripe", "[rs]k_live_", "[A-Za-z0-9]+", min_bytes=20),
    Rule("jwt", "eyJ", r"[\w-]+\.eyJ[\w-]+\.[\w-]+", min_bytes=30),
    Rule("bearer", "Bearer ", "[A-Za-z0-9+/_.=-]+", min_bytes=24),
    Rule("url_password", r"://[\w-]+:", r"[^\s/:@]+@", min_bytes=4),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with each match's ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points. Matches are sorted by start offset, then by rule order; matches of
    different kinds may overlap. Null and empty texts produce an empty array. Only the text column
    is read, and duplicate rows get the same result.
    """
    scanner = Scanner(rules)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        blocks = ragged.blocks(ragged.byte_sizes(texts), _BLOCK_BYTES)
        return pa.concat_arrays([scanner.scan(texts[block]) for block in blocks])

    return documents.withColumn("secrets", scan(utf8_bytes(text_column)))


class Scanner:
    """Scans text for secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[Rule]):
        patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        self._rules = rules
        self._finder = compile_reverse_matcher(patterns)
        self._wholes = [compile_matcher(pattern) for pattern in patterns]
        self._leads = [compile_matcher(rule.lead) for rule in rules]
        if self._finder.accepts[0]:
            raise ValueError("a rule must not match the empty text")

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each UTF-8 text in a batch."""
        data, sizes = buffers.flatten(texts)
        data = np.insert(data, np.cumsum(sizes), SEPARATOR)
        starts, rule_indices, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        row_offsets = ragged.row_offsets(sizes + 1)
        row_indices = np.searchsorted(row_offsets, starts, "right") - 1

        continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
        byte_offsets = np.stack([row_offsets[row_indices], starts, ends])
        row_start, start, end = byte_offsets - continuation_offsets.searchsorted(
            byte_offsets
        )
        fields = [
            pa.array([rule.kind for rule in self._rules], pa.string()).take(
                rule_indices
            ),
            pa.array(start - row_start, pa.int32()),
            pa.array(end - row_start, pa.int32()),
        ]
        matches = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
        return ragged.to_list_array(
            matches, np.bincount(row_indices, minlength=len(sizes))
        )

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        states = self._finder.states(data[::-1])
        hits = np.flatnonzero((self._finder.accepts > 0).take(states))[::-1]
        starts = len(data) - 1 - hits
        rule_masks = self._finder.accepts[states[hits]]
        text = data.tobytes()
        for rule_index, rule in enumerate(self._rules):
            end = 0
            for start in starts[rule_masks >> rule_index & 1 > 0].tolist():
                if start >= end:
                    end = self._wholes[rule_index].longest_match(text, start)
                    if (
                        end - self._leads[rule_index].longest_match(text, start)
                        >= rule.min_bytes
                    ):
                        yield start, rule_index, end
