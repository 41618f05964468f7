"""Running aggregates over a global ordering, without shuffling all rows into a single partition.

The order column is split at its quantiles into range buckets of similar size. A small aggregate per bucket
gives the prefix aggregate of all preceding buckets, which is combined with a window function within each
bucket. The number of buckets depends on ``spark.sql.shuffle.partitions``, not on the row count.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from operator import add

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.frames import create_local_df
from farebox.session import get_shuffle_partitions


def with_global_index(
    df: DataFrame, output_col: str, files: Sequence[str], order: str
) -> DataFrame:
    """Add a consecutive zero-based row index, ordered by file and then by ``order`` within each file.

    ``files`` names the non-null columns that identify and order the files. ``order`` is a non-null
    numeric column that is unique within a file.
    """
    group_cols = [*files, "_slice"]
    bucketed_df = _with_prefix_aggregate(
        with_range_bucket(df, order), group_cols, F.count("*"), add, 0
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(order)
    )
    return bucketed_df.select(
        *df.columns, (F.col("_inherited") + local_row_number - 1).alias(output_col)
    )


def with_preceding_max(
    df: DataFrame, output_col: str, value_col: str, order: str, initial: object = None
) -> DataFrame:
    """Add the maximum of ``initial`` and ``value_col`` over all preceding rows. ``order`` must be numeric and unique."""
    bucketed_df = _with_prefix_aggregate(
        with_range_bucket(df, order), ["_slice"], F.max(value_col), greater, initial
    )
    preceding_window = (
        Window.partitionBy("_slice")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return bucketed_df.select(
        *df.columns,
        F.greatest("_inherited", F.max(value_col).over(preceding_window)).alias(
            output_col
        )
    )


def greater(left, right):
    """Return the greater of two values, ignoring None as SQL ignores nulls."""
    return max((value for value in (left, right) if value is not None), default=None)


def with_range_bucket(df: DataFrame, order: str) -> DataFrame:
    """Add the bucket id ``_slice``, non-decreasing in ``order``. Fixed boundaries keep it stable across task retries."""
    num_buckets = get_shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        order, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order, outputCol="_slice"
    ).transform(df)
    return bucketed_df.withColumn("_slice", F.col("_slice").cast("int"))


def _with_prefix_aggregate(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    agg_expr: Column,
    combine: Callable,
    initial: object,
) -> DataFrame:
    """Add ``_inherited``, the aggregates of all preceding groups reduced with ``combine``, and repartition by bucket."""
    aggregates_df = bucketed_df.groupBy(*group_cols).agg(agg_expr.alias("_inherited"))
    sorted_groups = sorted(aggregates_df.collect(), key=lambda row: row[:-1])
    prefix_values = accumulate([initial, *(row[-1] for row in sorted_groups)], combine)
    prefix_rows = [
        (*row[:-1], value) for row, value in zip(sorted_groups, prefix_values)
    ]
    joined_df = bucketed_df.join(
        create_local_df(
            bucketed_df.sparkSession, prefix_rows, dict(aggregates_df.dtypes)
        ),
        list(group_cols),
    )
    return joined_df.repartitionById(
        get_shuffle_partitions(bucketed_df.sparkSession), "_slice"
    )
