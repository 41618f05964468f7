"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from farebox.layouts import RAW_TABLE_SCHEMAS
from farebox.sources.tables import table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_duckdb_sql(sql: str, data_dir: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a DuckDB query over the tables in a data directory. Return its schema, as Spark types, and its rows."""
    with duckdb.connect() as connection:
        for name in RAW_TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        return dict(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the DuckDB query, ignoring column and row order."""
    expected_schema, expected_rows = run_duckdb_sql(sql, data_dir)
    assert (
        dict(result.dtypes) == expected_schema
    ), f"{result.dtypes} is not {expected_schema}"
    assert_rows_equal(result.select(*expected_schema), expected_rows)


def assert_rows_equal(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point summation error."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (result.collect(), expected)
    )
    for actual_row, row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(row) and all(
            map(_values_equal, actual_row, row)
        ), f"{actual_row} is not {row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _row_sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right
