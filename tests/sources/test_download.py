import io
import urllib.request
from urllib.error import HTTPError

import pytest

from pagesieve.sources.download import Downloader

# Placeholder URL; the tests make no network requests.
URL = "https://data.example.org/a.wet.gz"


@pytest.mark.parametrize(
    "answers, expected, requests",
    [
        ([503, TimeoutError(), b"content"], b"content", 3),
        ([503, 503, 503, b"too late"], None, 3),
        ([404, b"never asked for"], None, 1),
    ],
)
def test_retries_only_transient_failures(monkeypatch, answers, expected, requests):
    requested_urls = []

    def fake_urlopen(url, timeout):
        response = answers[len(requested_urls)]
        requested_urls.append(url)
        if isinstance(response, bytes):
            return io.BytesIO(response)
        raise (
            HTTPError(url, response, "", {}, None)
            if isinstance(response, int)
            else response
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert Downloader("", pause_seconds=0).get(URL) == expected
    assert requested_urls == [URL] * requests
