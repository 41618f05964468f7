"""Strict parsing of strings into typed values.

Spark's casts also accept surrounding whitespace, ``NaN``, ``1d`` or a bare year. Here a value must first match the
format documented for the source feeds. Anything else, including an out-of-range value, becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A-?\d+\z"
_CSV_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\A-?(?:\d++\.?\d*+|\.\d++)\z",
    "timestamp_ntz": r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
}
_JSON_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_MAX_EXACT_DOUBLE = 2**53


def matches_type_format(text: Column, data_type: str) -> Column:
    """Check whether a CSV field matches the format of ``data_type``, without checking its range."""
    return text.rlike(_CSV_TYPE_PATTERNS[data_type])


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a CSV field as ``data_type``. Empty and malformed fields become null; strings are never trimmed."""
    if data_type == "string":
        return F.when(text != "", text)
    return F.when(matches_type_format(text, data_type), text.try_cast(data_type))


def parse_json_field(text: Column, data_type: str) -> Column:
    """Parse a JSON timestamp, number or quoted number. Integer types accept ``1.0`` but not ``1.5``."""
    if data_type == "timestamp_ntz":
        return parse_field(text, data_type)
    double_value = text.try_cast("double")
    if data_type == "double":
        return F.when(
            text.rlike(_JSON_NUMBER_PATTERN) & (F.abs(double_value) < float("inf")),
            double_value,
        )
    is_integral = text.rlike(_JSON_NUMBER_PATTERN) & (double_value % 1 == 0)
    decimal_value = text.try_cast("decimal(38, 19)")
    return (
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
        .when(
            is_integral & (F.abs(double_value) < _MAX_EXACT_DOUBLE),
            double_value.try_cast(data_type),
        )
        .when(is_integral & (decimal_value % 1 == 0), decimal_value.try_cast(data_type))
    )
