from pagesieve.operators.sites import extract_host
from tests.helpers import to_multiset, frame

# All URLs and usernames are fake.
HOSTS_BY_URL = {
    "HTTPS://WWW.A.Example:443/x://y": "www.a.example",
    "ftp://no:body@x@b.example?q=@": "b.example",
    "http://[::1]:80#top": "[::1]",
    "http://c.example:8a": "c.example:8a",
    "http://d.example:8\n": "d.example:8\n",
    "file:///a": None,
    "http://nobody@:80/": None,
    "e.example/a": None,
}


def test_extracts_host_from_url(spark):
    urls_df = frame(spark, zip(HOSTS_BY_URL), "url string")
    assert to_multiset(urls_df.select("url", extract_host("url"))) == to_multiset(
        HOSTS_BY_URL.items()
    )
