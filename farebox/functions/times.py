"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Trip timestamps have no time zone. Several Spark functions, such as ``date_trunc`` and ``date_format``, first
convert them to the session time zone, which shifts values that fall in the daylight saving gap. The expressions
here are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
_SECONDS_BEFORE_EPOCH = int((_EPOCH - datetime.min).total_seconds())


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def truncate_to_month(column: str) -> Column:
    """Return the first day of a timestamp's month, as a date."""
    return F.trunc(F.to_date(column), "month")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.timestamp_add(
        "HOUR", F.hour(column), F.to_date(column).cast("timestamp_ntz")
    )


def _to_whole_seconds(column: str) -> Column:
    """Return whole seconds since year 1. The value is never negative, so the cast always rounds down."""
    return (F.col(column) - timestamp_literal(datetime.min)).cast("bigint")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, after truncating each to whole seconds."""
    return _to_whole_seconds(end) - _to_whole_seconds(start)


def format_timestamp(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(F.col(column).cast("string"), ".", 1)


def ntz_to_utc(column: str) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC, truncated to seconds. Watermarks require a time-zone-aware timestamp."""
    return F.timestamp_seconds(_to_whole_seconds(column) - _SECONDS_BEFORE_EPOCH)


def utc_to_ntz(column: str) -> Column:
    """Convert a UTC timestamp back to ``timestamp_ntz``. This is the inverse of ``ntz_to_utc``."""
    return F.timestamp_add("SECOND", F.unix_seconds(column), timestamp_literal(_EPOCH))
