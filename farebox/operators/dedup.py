"""Deduplicate rows by key. Null keys are treated as equal."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_by_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the smallest ``order_by`` values for each key. Nulls sort lowest."""
    return _deduplicate_by(df, keys, order_by, F.min)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the largest ``order_by`` values for each key. Nulls sort lowest."""
    return _deduplicate_by(df, keys, order_by, F.max)


def _deduplicate_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Deduplicate with an aggregation, so each task shuffles only one candidate per key, even for hot keys.

    The remaining columns break ties, which makes the result deterministic.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("chosen")
    )
    return aggregated.select(*keys, "chosen.*").select(*df.columns)


def deduplicate_and_flag_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key and add a ``conflicting`` flag, true if the key's rows were not all identical."""
    values = F.struct(*[name for name in df.columns if name not in keys])
    min_max_df = df.groupBy(*keys).agg(
        F.min(values).alias("least"), F.max(values).alias("greatest")
    )
    deduplicated = min_max_df.selectExpr(
        *keys, "least.*", "NOT (least <=> greatest) AS conflicting"
    )
    return deduplicated.select(*df.columns, "conflicting")


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row of each group, allowing mixed sort directions. Intended for pre-aggregated data."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
