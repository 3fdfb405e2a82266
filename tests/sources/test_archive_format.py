"""Test archive parsing with synthetic archives, some of them deliberately corrupted."""

from hypothesis import given
from hypothesis import strategies as st

from pagesieve.sources import archive_format
from tests import brute_force, odd_tables
from tests.helpers import make_archive, make_warc_record

WARC_FRAGMENTS = [
    b"WARC/1.0",
    b"\r\n",
    b"\n",
    b" \t",
    b":",
    b"\xff",
    b"Content-Length: 9\n",
    b"content-length:-1\n",
    b"WARC-Target-URI: u\n",
    make_warc_record(payload="größer".encode()),
]


@given(
    st.lists(st.sampled_from(WARC_FRAGMENTS), max_size=30).map(b"".join),
    st.integers(0, 200),
)
def test_parser_matches_reference_across_gzip_member_boundaries(data, split_offset):
    decompressed = archive_format.decompress(
        make_archive(data[:split_offset], data[split_offset:])
    )
    actual = [
        (r.headers, r.payload) for r in archive_format.records(decompressed.stream)
    ]
    assert actual == [(r.headers, r.payload) for r in brute_force.records("", data)]


def test_decompress_recovers_gzip_members_before_corruption():
    archive = make_archive(
        make_warc_record(payload=b"one"), make_warc_record(payload=b"two" * 50)
    )
    for offset in range(len(archive)):
        corrupted = (
            archive[:offset] + bytes([archive[offset] ^ 0x55]) + archive[offset + 1 :]
        )
        for content in (archive[:offset], corrupted):
            stream, size, complete = archive_format.decompress(content)
            expected, expected_complete = brute_force.decompress_valid_members(content)
            assert (stream.read(), size, complete) == (
                expected,
                len(expected),
                expected_complete,
            )


def test_results_are_unchanged_when_archive_exceeds_buffer_limit(monkeypatch):
    def read_all():
        decompressed = map(archive_format.decompress, odd_tables.FILES.values())
        return [
            (list(archive_format.records(stream)), *rest)
            for stream, *rest in decompressed
        ]

    in_memory_results = read_all()
    monkeypatch.setattr(archive_format, "MAX_HELD_BYTES", 100)
    assert read_all() == in_memory_results
