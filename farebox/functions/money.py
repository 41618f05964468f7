"""Deterministic aggregation and ordering of taximeter amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(column: str) -> Column:
    """Sum a double column, ignoring nulls, without floating-point drift.

    A plain sum depends on the order in which tasks finish. Whole cents sum exactly in any order,
    and much faster than decimals. Sub-cent remainders are summed separately, so they are not lost.
    """
    cents = f"rint(`{column}` * 100)"
    return F.expr(f"sum({cents}) / 100 + sum(`{column}` - {cents} / 100)")


def desc_by_amount(column: str) -> Column:
    """Return a descending sort expression on the amount rounded to cents, with nulls last."""
    return F.round(column, 2).desc_nulls_last()
