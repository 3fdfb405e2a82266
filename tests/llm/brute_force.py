"""Brute-force reference implementations of the operators. Input rows start with (id, text)."""

import base64
import hashlib
import os
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

from pagesieve.llm import buffers, chunking, plans, pretokens

BASE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def remove_repeated_spans(rows, window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[pos : pos + window] for t in texts for pos in range(len(t) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        remove_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                remove_mask[pos : pos + window] = True
        kept_bytes = np.frombuffer(text, np.uint8)[~remove_mask].tobytes()
        results.append(
            (doc_id, list(zip(*buffers.find_true_runs(remove_mask))), kept_bytes)
        )
    return results


def find_chunk_boundaries(text: bytes) -> list[int]:
    """Compute content-defined chunk boundaries by scanning the text one byte at a time."""
    radius = chunking.ChunkingConfig.radius
    max_bytes = chunking.ChunkingConfig.max_bytes
    padding = b"\x80" * 64
    padded = padding + text + padding
    costs = [1 << 32]
    rolling_hash = 0
    for prev_byte, byte in zip(padded, padded[1:]):
        rolling_hash = ((rolling_hash << 1) + int(chunking._GEAR[prev_byte])) % (
            1 << 16
        )
        costs.append(
            1 << 32 if byte >> 6 == 2 else rolling_hash + (prev_byte > 32 and 1 << 16)
        )
    boundaries = [0]
    for pos in range(1, len(text) + 1):
        window_costs = costs[64 + pos - radius : 64 + pos + radius + 1]
        if window_costs.pop(radius) < min(window_costs) or pos == len(text):
            for forced_pos in range(boundaries[-1] + max_bytes, pos, max_bytes):
                boundaries.append(
                    max(
                        n
                        for n in range(forced_pos - 3, forced_pos + 1)
                        if text[n] >> 6 != 2
                    )
                )
            boundaries.append(pos)
    return boundaries


def deduplicate_chunks(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: -1 if row[0] is None else row[0]
    ):
        data = (text or "").encode()
        remove_mask = np.zeros(len(data), bool)
        boundaries = find_chunk_boundaries(data)
        for start, end in zip(boundaries, boundaries[1:]):
            remove_mask[start:end] = data[start:end] in seen
            seen.add(data[start:end])
        for start, end in zip(*buffers.find_true_runs(remove_mask)):
            remove_mask[start:end] = (
                end - start >= chunking.ChunkingConfig.min_span_bytes
            )
        kept_bytes = np.frombuffer(data, np.uint8)[~remove_mask].tobytes()
        results[doc_id] = (
            doc_id,
            list(zip(*buffers.find_true_runs(remove_mask))),
            kept_bytes,
        )
    return [results[doc_id] for doc_id, _ in rows]


def simhash(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in bits))


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % (1 << 64)).bit_count()


def cluster_by_simhash(rows) -> list[tuple]:
    fingerprints = [simhash(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    labelled_ids = [
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ]
    min_ids = {label: doc_id for doc_id, label in sorted(labelled_ids, reverse=True)}
    return [
        (*row, fingerprint, min_ids.get(label))
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    ]


def size(text) -> int:
    return len((text or "").encode().split())


def compute_mix_targets(rows, mix) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    source_names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {
        name: mix.weights[i % len(mix.weights)] for i, name in enumerate(source_names)
    }
    capped_targets = {}
    while True:
        remaining_words = mix.volume * sizes.total() - sum(capped_targets.values())
        uncapped = [name for name in source_names if name not in capped_targets]
        targets = {
            name: remaining_words * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        over_cap = [
            name for name in uncapped if targets[name] > mix.max_epochs * sizes[name]
        ]
        if not over_cap:
            return capped_targets | targets
        capped_targets |= {name: mix.max_epochs * sizes[name] for name in over_cap}


def find_base_secrets(text) -> list[tuple]:
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, min_length) in BASE_SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def build_tiktoken_encoder():
    lines = Path(os.environ["TOKENIZER_DIR"], plans.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=pretokens.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary


def build_warc_records(rows, min_revisit_bytes: int = 0) -> list[tuple]:
    pages = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {
        payload: n
        for n, payload in sorted(page for page in pages if page[0] is not None)
    }
    records = []
    for page_id, payload in pages:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if len(payload) >= min_revisit_bytes and max_id_by_payload[payload] != page_id:
            records.append(
                (
                    page_id,
                    len(payload),
                    digest,
                    "revisit",
                    max_id_by_payload[payload],
                    None,
                )
            )
        else:
            records.append((page_id, len(payload), digest, "response", None, payload))
    return records
