"""Declarative data-quality checks.

A row check judges each row alone, and a key check the rows that share a key. A table's row checks and the checks of
its first key share one scan. A table check needs its own aggregation. Checks only report: they never remove a row.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.frames import create_local_df, union_all, union_with_label

log = logging.getLogger(__name__)

WHOLE_ROW = "*"


@dataclass(frozen=True)
class RowCheck:
    """Fails for each row on which ``violated`` is true. A null verdict passes."""

    name: str
    column: str
    violated: Callable[[Column], Column]

    def fails(self) -> Column:
        """Return the verdict for each row."""
        return self.violated(F.col(self.column))


@dataclass(frozen=True)
class KeyCheck:
    """Fails for each value of ``key`` as often as ``failures`` says, given the number of rows that have it."""

    name: str
    column: str
    key: tuple[str, ...]
    failures: Callable[[Column], Column]


@dataclass(frozen=True)
class TableCheck:
    """Fails as often as ``measure`` says in the column ``failures`` of its single row."""

    name: str
    column: str
    measure: Callable[[DataFrame], DataFrame]


Check = RowCheck | KeyCheck | TableCheck


def not_null(column: str) -> RowCheck:
    """Fail for each null."""
    return RowCheck("not_null", column, F.isnull)


def accepted_values(column: str, values: Sequence) -> RowCheck:
    """Fail for each value outside a list."""
    return RowCheck("accepted_values", column, lambda value: ~value.isin(*values))


def non_negative(column: str, decimals: int | None = None) -> RowCheck:
    """Fail for each value below zero, optionally judged at a number of decimals."""
    if decimals is None:
        return RowCheck("non_negative", column, lambda value: value < 0)
    return RowCheck("non_negative", column, lambda value: F.round(value, decimals) < 0)


def positive(column: str) -> RowCheck:
    """Fail for each value of zero or less."""
    return RowCheck("positive", column, lambda value: value <= 0)


def valid_duration(start: str, end: str) -> RowCheck:
    """Fail for each row that ends at or before its start."""
    return RowCheck("valid_duration", end, lambda value: value <= F.col(start))


def unique(column: str) -> KeyCheck:
    """Fail once for each non-null value that occurs more than once."""
    return KeyCheck(
        "unique",
        column,
        (column,),
        lambda copies: F.when(F.isnotnull(column) & (copies > 1), 1),
    )


def primary_key(*columns: str) -> KeyCheck:
    """Fail for each row whose key holds a null or recurs."""

    def failures(copies: Column) -> Column:
        return F.when(reduce(or_, map(F.isnull, columns), copies > 1), copies)

    return KeyCheck("primary_key", WHOLE_ROW, columns, failures)


def custom_sql_check(name: str, query: str, expected: object) -> TableCheck:
    """Fail once unless a scalar query gives ``expected``. ``{table}`` in it names the checked table."""

    def measure(rows: DataFrame) -> DataFrame:
        answer = rows.sparkSession.sql(query, table=rows).toDF("answer")
        matches = (F.count("*") == 1) & F.every(F.col("answer").eqNullSafe(expected))
        return answer.agg(F.when(matches, 0).otherwise(1).alias("failures"))

    return TableCheck(name, WHOLE_ROW, measure)


def evaluate_checks(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Plan the checks declared for the given tables as one query with one row per check.

    The columns are ``asset``, ``column_name``, ``check_name``, ``rows_checked``, ``failures`` and
    ``passed``.
    """
    measured = {
        name: _compute_check_metrics(rows, checks[name])
        for name, rows in tables.items()
        if name in checks
    }
    return (
        union_with_label("asset", measured)
        .groupBy("asset", "column_name", "check_name")
        .agg(
            F.max("rows_checked").alias("rows_checked"),
            F.sum("failures").alias("failures"),
        )
        .withColumn("passed", F.expr("failures = 0"))
    )


def _compute_check_metrics(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One scan per key gives every check its row count; table checks add their failures in a second row."""
    by_key = {check.key: [] for check in checks if isinstance(check, KeyCheck)} or {
        (): []
    }
    for check in checks:
        by_key[check.key if isinstance(check, KeyCheck) else next(iter(by_key))].append(
            check
        )
    table_checks = [check for check in checks if isinstance(check, TableCheck)]
    extra = [
        check.measure(rows).select(*_check_id_columns(check), "failures")
        for check in table_checks
    ]
    return union_all(
        [*[_scan(rows, key, sharing) for key, sharing in by_key.items()], *extra]
    )


def _scan(rows: DataFrame, key: Sequence[str], checks: Sequence[Check]) -> DataFrame:
    """Count the rows and their failures for each value of ``key``, and add them up into one row per check."""
    counted = {
        check: f"_failures{number}"
        for number, check in enumerate(checks)
        if isinstance(check, RowCheck)
    }
    counts = [F.count_if(check.fails()).alias(name) for check, name in counted.items()]
    groups = rows.groupBy(*key).agg(F.count("*").alias("_copies"), *counts)

    def verdict(check: Check) -> Column:
        failures = (
            check.failures(F.col("_copies"))
            if isinstance(check, KeyCheck)
            else counted.get(check, F.lit(0))
        )
        return F.struct(
            *_check_id_columns(check), F.zeroifnull(F.sum(failures)).alias("failures")
        )

    total = F.zeroifnull(F.sum("_copies")).alias("rows_checked")
    return groups.agg(total, F.array(*map(verdict, checks)).alias("checks")).select(
        "rows_checked", F.inline("checks")
    )


def _check_id_columns(check: Check) -> list[Column]:
    return [
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
    ]


def run_checks(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Evaluate the checks now, log each one that fails, and return the verdicts of all."""
    planned = evaluate_checks(tables, checks)
    verdicts = sorted(planned.collect())
    for asset, column, check, _, failures, passed in verdicts:
        if not passed:
            log.warning(
                "Check %s on %s.%s failed %d times", check, asset, column, failures
            )
    return create_local_df(planned.sparkSession, verdicts, dict(planned.dtypes))


def all_passed(verdicts: DataFrame) -> bool:
    """Tell whether no check failed."""
    return verdicts.filter("NOT passed").isEmpty()


def failed_check_names(checks: Sequence[RowCheck]) -> Column:
    """Join the names of the checks that a row fails with commas. A clean row gets the empty text."""
    return F.concat_ws(",", *[F.when(check.fails(), check.name) for check in checks])


def require_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Return ``rows`` if it has all the columns, and fail before any work is done if not."""
    missing = [column for column in columns if column not in rows.columns]
    if missing:
        raise ValueError(f"Required columns {missing} are not among {rows.columns}")
    return rows
