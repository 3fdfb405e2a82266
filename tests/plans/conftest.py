"""Fixtures for testing every plan on sample, edge-case and empty tables."""

from functools import cached_property

import duckdb
import pyarrow.parquet as pq
import pytest

from pagesieve.sources.tables import SCHEMAS
from tests import brute_force, odd_tables
from tests.helpers import Document


class Tables:
    """A directory of Parquet tables, with reference results from pure Python and DuckDB."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")

    def sql(self, statement):
        return self._database.sql(statement).to_arrow_table()

    def rows(self, table_name):
        table = pq.read_table(f"{self.folder}/{table_name}.parquet")
        return [tuple(row.values()) for row in table.to_pylist()]

    @cached_property
    def documents(self):
        return [Document(*row) for row in self.rows("stored_docs")]

    @cached_property
    def clusters(self):
        return brute_force.clusters(self.documents)

    @cached_property
    def archives(self):
        """Return ``{path: (decompressed bytes of valid members, is_valid)}`` for completed archives."""
        files = (row for row in self.rows("wet_files") if row[0].endswith(".wet.gz"))
        return {
            path: brute_force.decompress_valid_members(content)
            for path, *_, content in files
        }

    def records(self, valid=True):
        matching_archives = [
            (path, data)
            for path, (data, is_valid) in self.archives.items()
            if is_valid == valid
        ]
        return [
            record
            for path, data in matching_archives
            for record in brute_force.records(path, data)
        ]

    @cached_property
    def labelled_pages(self):
        profiles = brute_force.profiles(self.rows("lang_samples"))
        pages = brute_force.pages(self.records())
        return [(*page, brute_force.label(page[1], profiles)) for page in pages]


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def tables(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return Tables(data_dir / "sf0.01")
    folder = tmp_path_factory.mktemp(request.param)
    odd_tables.write(folder, odd_tables.ROWS_BY_TABLE if request.param == "odd" else {})
    return Tables(folder)
