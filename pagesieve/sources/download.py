"""Download a crawl's chunks on the executors."""

import http.client
import logging
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

_PERMANENT_STATUSES = (http.HTTPStatus.NOT_FOUND, http.HTTPStatus.GONE)


@dataclass(frozen=True)
class Downloader:
    """Downloads manifest paths relative to ``base_url``, at most ``connections`` at a time."""

    base_url: str
    connections: int = 10
    attempts: int = 3
    pause_seconds: float = 5
    timeout_seconds: float = 300

    def __call__(self, chunks: DataFrame) -> DataFrame:
        """Download each ``chunk_path`` into a ``path, content`` row, skipping failed downloads."""
        base_url = self.base_url.rstrip("/") + "/"

        def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_path in batch["chunk_path"].to_pylist():
                    if (content := self.get(base_url + quote(chunk_path))) is not None:
                        yield pa.record_batch(
                            {"path": [base_url + chunk_path], "content": [content]}
                        )

        chunk_paths = chunks.select("chunk_path").repartition(
            self.connections, "chunk_path"
        )
        return chunk_paths.mapInArrow(download, "path string, content binary")

    def get(self, url: str) -> bytes | None:
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * attempt)
            try:
                with urllib.request.urlopen(
                    url, timeout=self.timeout_seconds
                ) as response:
                    return response.read()
            except (OSError, http.client.HTTPException) as error:
                log.warning("Could not fetch %s: %s", url, error)
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code in _PERMANENT_STATUSES
                ):
                    break
        return None
