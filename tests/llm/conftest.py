"""Fixtures for the corpus operators. All texts and credentials in these tests are synthetic."""

import pyarrow.parquet as pq
import pytest

from farebox.operators.frames import create_local_df
from farebox.sources.tables import table_path


@pytest.fixture
def docs(spark):
    """Return a factory that builds a documents DataFrame from texts (numbered from 0) or (doc_id, text) tuples."""

    def create_docs_df(*entries):
        rows = [
            entry if isinstance(entry, tuple) else (doc_id, entry)
            for doc_id, entry in enumerate(entries)
        ]
        return create_local_df(
            spark, rows, {"doc_id": "bigint", "text": "string"}
        ).coalesce(2)

    return create_docs_df


@pytest.fixture(scope="session")
def sample_column(sample_dir):
    """Return a function that reads one column of a sample table into a dict keyed by the table's first column."""

    def read_column(table_name, column):
        table = pq.read_table(table_path(sample_dir, table_name))
        return dict(zip(table[0].to_pylist(), table[column].to_pylist()))

    return read_column
