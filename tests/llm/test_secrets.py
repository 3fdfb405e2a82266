"""Secret scanner tests. All credentials in this file are fake."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagesieve.llm import automaton, secrets
from tests.helpers import to_multiset
from tests.llm import brute_force, corpus

FRAGMENTS = [
    "token",
    "SECRET",
    "Api_Key",
    "apikey",
    "passw",
    "ord",
    "d",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "ABCDEF12",
    "0123456789abcdef",
    "é",
    "😀",
    "\n",
    "x" * 250,
    "toKen",
]
PATTERNS = ["a(b|c)*a?", "(ab){2,3}|c+", r"(?i:A)[^a]\w", "(a?b?)+c", ".b"]
SCANNER = secrets.Scanner(secrets.BASE_RULES)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1)
)
def test_base_rules_match_backtracking_regex_engine(texts):
    result = SCANNER.scan(pa.array(texts).cast(pa.binary())).to_pylist()
    spans = [[tuple(span.values()) for span in text_spans] for text_spans in result]
    assert spans == [brute_force.find_base_secrets(text) for text in texts]


@pytest.mark.parametrize("pattern", PATTERNS)
def test_automata_accept_same_strings_as_regex(pattern):
    matcher = automaton.compile_matcher(pattern)
    reverse_matcher = automaton.compile_reverse_matcher(["cc", pattern])
    for text in map("".join, product("abc\n", repeat=5)):
        match_ends = [end for end in range(6) if re.fullmatch(pattern, text[:end])]
        assert matcher.longest_match(text.encode(), 0) == max(match_ends, default=0)
        last_state = reverse_matcher.states(
            np.frombuffer(text.encode()[::-1], np.uint8)
        )[-1]
        assert reverse_matcher.accepts[last_state] == text.startswith("cc") + 2 * bool(
            match_ends
        )


def test_automata_are_minimal():
    assert len(automaton.compile_matcher("(a|b)*abb").transitions) == 5
    assert len(automaton.compile_matcher("ac+|bc+|ac*c").transitions) == 4


@pytest.mark.parametrize("value", ["^a", r"(a)\1", "a+?", "a*"])
def test_rejects_unsupported_patterns(value):
    with pytest.raises(ValueError):
        secrets.Scanner([secrets.Rule("kind", "", value)])


def test_detects_known_credential_formats():
    samples = {
        "private_key": "-----BEGIN MADEUP PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "made-up-" * 3,
        "stripe": "sk_live_" + "x" * 24,
        "jwt": "eyJ" + "x" * 12 + ".eyJ" + "y" * 12 + ".zzzz",
        "bearer": "Bearer " + "x" * 30,
        "url_password": "://nobody:made-up@",
    }
    texts = pa.array([f"é {sample} ghp_short".encode() for sample in samples.values()])
    assert secrets.Scanner(secrets.FORMAT_RULES).scan(texts).to_pylist() == [
        [{"kind": kind, "start": 2, "end": 2 + len(sample)}]
        for kind, sample in samples.items()
    ]


def test_edge_case_rows_are_fully_scanned(spark):
    texts = [
        None,
        "",
        "token=",
        "abcdefghij",
        "token=secret = abcdefghij",
        "token==1234567",
        "é" * 700_000 + "AKIA" + "A" * 12,
        "secret:" + " " * 900 + "f" * 70_000 + " token=12345678",
    ]
    rows = [
        *enumerate(texts),
        (None, "PASSWD: 'made-up-1'"),
        (None, "PASSWD: 'made-up-1'"),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    result = secrets.find_secrets(
        docs_df.withColumn("secrets", docs_df.doc_id)
    ).collect()
    corpus.assert_conflicting_columns_preserved(result)
    actual = ((row.doc_id, list(map(tuple, row.secrets))) for row in result)
    assert to_multiset(actual) == to_multiset(
        (doc_id, brute_force.find_base_secrets(text)) for doc_id, text in rows
    )
    assert secrets.find_secrets(corpus.documents(spark, [])).collect() == []
