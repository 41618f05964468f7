"""Hash-based surrogate keys for trips, which have no natural key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.times import format_timestamp
from farebox.layouts import Schema

# Enough optional decimal places to format any double without scientific notation.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def surrogate_key(*columns: str) -> Column:
    """Hash categorical, numeric and timestamp columns so that two rows share a key only if all values match.

    Nulls are replaced with a sentinel and values are delimited, so neither (1, 23) and (12, 3) nor (null, 5) and
    (5, null) collide. Do not include free-text columns, which could contain the sentinel or the delimiter.
    """
    string_cols = [
        F.expr(f"coalesce(CAST(`{column}` AS string), '<null>')") for column in columns
    ]
    return F.md5(F.concat_ws("|", *string_cols))


def row_hash(schema: Schema, separator: str = "") -> Column:
    """Hash values formatted as a SQL database would format them, so that ids computed there stay valid.

    Nulls become empty strings, timestamps use ``yyyy-MM-dd HH:mm:ss`` and doubles use their shortest plain
    notation, such as ``7`` and ``0.5``. Without a separator, (1, 23) and (12, 3) collide.
    """
    string_cols = [
        F.coalesce(_to_sql_string(name, data_type), F.lit(""))
        for name, data_type in schema.items()
    ]
    return F.md5(F.concat_ws(separator, *string_cols))


def _to_sql_string(column: str, data_type: str) -> Column:
    if data_type == "timestamp_ntz":
        return format_timestamp(column)
    if data_type == "double":
        return F.call_function(
            "format_number",
            normalize_negative_zero(column),
            F.lit(_PLAIN_DECIMAL_FORMAT),
        )
    return F.col(column).cast("string")


def normalize_negative_zero(column: str) -> Column:
    """Convert -0.0 to 0.0. The two compare equal but format differently, so their hashes would differ."""
    return F.col(column) + 0.0
