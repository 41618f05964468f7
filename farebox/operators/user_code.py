"""Run user-defined Python functions over Arrow batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.layouts import Schema
from farebox.operators.frames import conform_to_schema

BatchModel = Callable[[pd.DataFrame], Sequence[float]]
CombineFn = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def predict(model: BatchModel, feature_cols: Sequence[str]) -> Column:
    """Apply a model that maps a pandas DataFrame of features to one numeric prediction per row.

    Only the feature columns are serialized to Python, one Arrow batch at a time. A NaN prediction becomes null.
    """

    @F.pandas_udf("double")
    def prediction(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(model(batch), dtype="float64")

    return prediction(F.struct(*feature_cols))


@dataclass(frozen=True)
class ReduceSpec:
    """Specification of a user-defined aggregation.

    ``keep`` filters rows, and ``key`` and ``value`` map each row to named expressions. ``combine``
    takes two pandas DataFrames of equal length and merges their values row by row; it must be associative
    and commutative. ``layout`` is the schema of the key and value columns in the result.
    """

    keep: Column
    key: Mapping[str, Column]
    value: Mapping[str, Column]
    combine: CombineFn
    layout: Schema


def reduce_by_key(df: DataFrame, spec: ReduceSpec) -> DataFrame:
    """Reduce the values of each key to a single row.

    A map-side combine runs before the shuffle, so each task emits at most one row per key.
    Both stages stream over sorted batches and hold only one batch in memory.
    """
    projections = [
        column.alias(name) for name, column in {**spec.key, **spec.value}.items()
    ]
    key_value_df = conform_to_schema(
        df.where(spec.keep).select(*projections), spec.layout
    )
    keys = list(spec.key)
    reduce_batches = partial(_reduce_sorted_batches, keys=keys, combine=spec.combine)
    partial_agg_df = key_value_df.sortWithinPartitions(*keys).mapInArrow(
        reduce_batches, key_value_df.schema
    )
    return (
        partial_agg_df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(reduce_batches, key_value_df.schema)
    )


def _reduce_sorted_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str], combine: CombineFn
) -> Iterator[pa.RecordBatch]:
    """Reduce batches sorted by key. Each batch's last key is carried over, as it may continue in the next batch."""
    carryover = []
    for batch in batches:
        if batch.num_rows:
            reduced = _reduce_sorted_table(
                pa.Table.from_batches([*carryover, batch]), keys, combine
            )
            yield from reduced[:-1].to_batches()
            carryover = reduced.take([reduced.num_rows - 1]).to_batches()
    yield from carryover


def _reduce_sorted_table(
    table: pa.Table, keys: list[str], combine: CombineFn
) -> pa.Table:
    """Tree-reduce each group by merging adjacent rows pairwise until one row per key remains."""
    to_pandas = partial(pa.Table.to_pandas, types_mapper=pd.ArrowDtype)
    index_in_group = (
        to_pandas(table.select(keys))
        .groupby(keys, dropna=False, sort=False)
        .cumcount()
        .to_numpy()
    )
    first_rows = table.filter(index_in_group == 0)
    values = table.drop_columns(keys)
    while index_in_group.any():
        is_left = index_in_group % 2 == 0
        right_indices = np.flatnonzero(~is_left)
        merged = combine(
            to_pandas(values.take(right_indices - 1)),
            to_pandas(values.take(right_indices)),
        )
        source_indices = np.arange(len(index_in_group))
        source_indices[right_indices - 1] = len(index_in_group) + np.arange(
            len(right_indices)
        )
        merged = pa.Table.from_pandas(merged, values.schema, preserve_index=False)
        values = pa.concat_tables([values, merged]).take(source_indices[is_left])
        index_in_group = index_in_group[is_left] // 2
    columns = [
        (first_rows if name in keys else values)[name] for name in table.column_names
    ]
    return pa.table(columns, schema=table.schema)
