"""Brute-force, pure Python reference implementations of the library's core computations."""

import re
import zlib
from collections import Counter, defaultdict, namedtuple
from itertools import combinations

BLANK_CHARS = "".join(chr(code_point) for code_point in range(33))

Record = namedtuple(
    "Record", "file_path number headers kind url declared bad_length payload short"
)


def tokens(text):
    return re.split("[ \t-\r]", (text or "").lower().rstrip(" \t\n\v\f\r"))


def distance(left, right):
    return 1.0 - len(left & right) / len(left | right)


def url_pairs(documents, threshold=0.1):
    """Compare all document pairs; return matches as ``{(language, url_a, url_b): distance}``."""
    labelled = (d for d in documents if d.language is not None)
    rows = [(d.language, d.url, set(tokens(d.raw_text))) for d in labelled]
    pairs = {}
    for (lang_a, url_a, tokens_a), (lang_b, url_b, tokens_b) in combinations(rows, 2):
        if (
            lang_a == lang_b
            and url_a != url_b
            and (dist := distance(tokens_a, tokens_b)) < threshold
        ):
            key = (lang_a, *sorted([url_a, url_b]))
            pairs[key] = min(dist, pairs.get(key, 1.0))
    return pairs


def survivor_sort_key(d):
    return d.processed_at, d.url, d.file_path, d.raw_text is not None, d.raw_text


def clusters(documents, threshold=0.1):
    """Return ``(rows, hops)`` per cluster: its rows, survivor first, and each URL's hop count."""
    neighbours = defaultdict(set)
    rows = defaultdict(list)
    for language, url_a, url_b in url_pairs(documents, threshold):
        neighbours[language, url_a].add(url_b)
        neighbours[language, url_b].add(url_a)
    for d in sorted(
        (d for d in documents if d.language is not None), key=survivor_sort_key
    ):
        rows[d.language, d.url].append(d)

    components = []
    while rows:
        language, start = next(iter(rows))
        hops, queue = {start: 0}, [start]
        for url in queue:
            for neighbour in neighbours[language, url] - hops.keys():
                hops[neighbour] = hops[url] + 1
                queue.append(neighbour)
        components.append(
            ([d for url in queue for d in rows.pop((language, url))], hops)
        )
    return components


def trigrams(text):
    lowered = text.lower() if text and text.strip(BLANK_CHARS) else ""
    return [lowered[i : i + 3] for i in range(len(lowered) - 2)]


def profiles(samples, size=300):
    counts_by_language = defaultdict(Counter)
    for _, language, text in samples:
        if language is not None:
            counts_by_language[language].update(trigrams(text))
    return {
        language: set(
            sorted(counts, key=lambda trigram: (-counts[trigram], trigram))[:size]
        )
        for language, counts in counts_by_language.items()
    }


def label(text, profiles):
    counts = Counter(trigrams(text))
    scores = [
        (-sum(counts[t] for t in profile), language)
        for language, profile in profiles.items()
    ]
    return min(scores)[1] if scores and min(scores)[0] else None


def decompress_valid_members(content):
    """Return the leading valid gzip members, decompressed, and whether they cover the whole file."""
    decompressed, remaining = b"", content
    while remaining:
        decompressor = zlib.decompressobj(31)
        try:
            member_data = decompressor.decompress(remaining)
        except zlib.error:
            break
        if not decompressor.eof:
            break
        decompressed = decompressed + member_data
        remaining = decompressor.unused_data
    return decompressed, bool(content) and not remaining


def records(file_path, data):
    parsed = []
    while data:
        line, _, data = data.partition(b"\n")
        if not line.startswith(b"WARC/1.0"):
            continue
        headers = {}
        while data:
            line, _, data = data.partition(b"\n")
            text = line.decode("utf-8", "replace")
            if not text.strip(BLANK_CHARS):
                break
            if text.find(":") > 0:
                name, value = text.split(":", 1)
                headers[name.strip(BLANK_CHARS).lower()] = value.strip(BLANK_CHARS)
        raw_length = headers.get("content-length")
        length_str = "0" if raw_length is None else raw_length
        bad_length = not (
            re.fullmatch("[-+]?[0-9]+", length_str)
            and -(2**31) <= int(length_str) < 2**31
        )
        length = 0 if bad_length else max(int(length_str), 0)
        payload, data = data[:length], data[length:]
        kind = headers.get("warc-type", "").lower()
        url = headers.get("warc-target-uri") or None
        number = len(parsed) + 1
        truncated = len(payload) < length
        parsed.append(
            Record(
                file_path,
                number,
                headers,
                kind,
                url,
                raw_length,
                bad_length,
                payload,
                truncated,
            )
        )
    return parsed


def is_page(record):
    return (
        record.kind != "warcinfo" and record.url is not None and not record.bad_length
    )


def pages(records):
    page_records = filter(is_page, records)
    return [
        (r.url, r.payload.decode("utf-8", "replace"), r.file_path) for r in page_records
    ]


def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute the 32-bit x86 variant of MurmurHash3."""
    mask = 2**32 - 1

    def rotate(value, bits):
        return (value << bits | value >> (32 - bits)) & mask

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15) * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = (rotate(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    return state ^ state >> 16
