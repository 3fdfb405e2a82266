"""Ingest archives as they arrive in a staging folder."""

import math
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagesieve import scratch
from pagesieve.jobs.corpus import IncrementalCorpus
from pagesieve.jobs.ingest import IngestJob
from pagesieve.sources.staging import StagingFolder
from pagesieve.streaming import runner

# Finding zero-byte archives requires listing the whole folder, so it runs infrequently.
_EMPTY_SEARCH_SECONDS = 3600


@dataclass(frozen=True)
class ArchiveStream:
    """Streams staged archives into an :class:`IngestJob`, at most ``max_files`` per batch.

    Without ``max_files`` the limit is ``runner.DEFAULT_MAX_FILES``, except that a backlog of
    small archives is drained in batches limited by total size in bytes.

    Each archive is stored exactly once across restarts: the ``checkpoint`` records which files
    belong to each batch, and a replayed batch overwrites its own output.

    ``before_commit`` is called with the id of each batch once its output is written. If it raises,
    the stream stops and the batch is replayed on restart.
    """

    staging: StagingFolder
    ingest: IngestJob
    checkpoint: str
    max_files: int | None = None
    before_commit: Callable[[int], None] | None = None

    @property
    def usual_files(self) -> int:
        return runner.DEFAULT_MAX_FILES if self.max_files is None else self.max_files

    def start(
        self, interval: float = runner.DEFAULT_INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Poll for new archives every ``interval`` seconds until the query is stopped."""
        sink = self._sink(_EMPTY_SEARCH_SECONDS)
        return runner.start(
            self.staging.stream(self.usual_files), sink, self.checkpoint, interval
        )

    def drain(self) -> None:
        """Ingest the currently staged archives and return, without relisting the folder per batch."""
        sink = self._sink(search_seconds=math.inf)
        source = self.staging.backlog if self.max_files is None else self.staging.stream
        runner.drain(source(self.usual_files), sink, self.checkpoint)
        self.staging.release()

    def merging_into(self, corpus: IncrementalCorpus) -> "ArchiveStream":
        """Return a stream that also merges each batch's documents into a deduplicated corpus."""

        def merge_batch(batch_id: int) -> None:
            batch_name = f"{runner.get_checkpoint_id(self.ingest.spark)}-{batch_id}"
            corpus.merge(self.ingest.documents_of(batch_id), batch_name)

        return replace(self, before_commit=merge_batch)

    def _sink(self, search_seconds: float) -> runner.Sink:
        next_search_time, is_known_new = -math.inf, False

        def write_batch(files: DataFrame, batch_id: int) -> None:
            nonlocal next_search_time, is_known_new
            runner.bind_output_to_checkpoint(files, self.ingest.folder)
            # Spark emits no rows for zero-byte files, but they must still be reported as invalid.
            if time.monotonic() >= next_search_time:
                next_search_time = time.monotonic() + search_seconds
                if empty_paths := self.staging.find_empty():
                    files = files.union(self._unreported(empty_paths, batch_id))
            self.ingest.write_batch(files, batch_id, is_known_new)
            # Only the first batch after startup can be a replay.
            is_known_new = True
            if self.before_commit:
                self.before_commit(batch_id)

        return write_batch

    def _unreported(self, empty_paths: Collection[str], batch_id: int) -> DataFrame:
        rejected_df = self.ingest.ledger().filter(
            f"NOT valid AND batch_id != {batch_id}"
        )
        reported_df = rejected_df.selectExpr("file_path AS path")
        return scratch.checkpoint(
            self.staging.read_empty(empty_paths).join(reported_df, "path", "anti")
        )
