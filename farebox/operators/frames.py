"""Helpers for creating, reshaping and combining DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.names import canonicalize_names, quoted
from farebox.layouts import Schema, to_ddl


def conform_to_schema(
    rows: DataFrame, schema: Schema, *, lenient: bool = False
) -> DataFrame:
    """Select exactly the columns in ``schema`` and cast them to its types.

    Missing columns are filled with null. Invalid timestamps become null; any other invalid value fails the job,
    unless ``lenient`` is set.
    """
    existing_cols = {name.lower() for name in rows.columns}

    def build_cast_expr(name: str, data_type: str) -> str:
        cast = "try_cast" if lenient or data_type == "timestamp_ntz" else "cast"
        value = quoted(name) if name.lower() in existing_cols else "NULL"
        return f"{cast}({value} AS {data_type}) AS {quoted(name)}"

    return rows.selectExpr(
        *[build_cast_expr(name, data_type) for name, data_type in schema.items()]
    )


def with_canonical_names(rows: DataFrame) -> DataFrame:
    """Normalize column names and standardize those of times and locations. On a collision, keep the first column."""
    names = canonicalize_names(rows.columns)
    if len(set(names)) == len(names):
        return rows.toDF(*names)
    return rows.select(
        *[rows[names.index(name)].alias(name) for name in dict.fromkeys(names)]
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return create_local_df(spark, [], schema)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives the planner size statistics."""
    columns = [pa.array([row[index] for row in rows]) for index in range(len(schema))]
    return spark.createDataFrame(pa.table(columns, names=list(schema)), to_ddl(schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a new first column named ``label_col``."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def row_counts(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of several DataFrames in one query. Empty DataFrames get a count of 0."""
    counts = {name: df.agg(F.count("*").alias("row_count")) for name, df in dfs.items()}
    return union_with_label(label_col, counts)


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column while preventing downstream filters from recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push a filter below the generator that produces the column.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
