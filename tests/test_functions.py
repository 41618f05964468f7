"""Test column expressions and periods against hand-computed values."""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from farebox.functions.keys import row_hash, surrogate_key
from farebox.functions.labels import base_label, map_code_to_name
from farebox.functions.money import exact_sum
from farebox.functions.names import canonicalize_names, clean_name, parse_header_names
from farebox.functions.parsing import parse_field, parse_json_field
from farebox.functions.times import (
    ntz_to_utc,
    utc_to_ntz,
    truncate_to_hour,
    seconds_between,
    format_timestamp,
)
from farebox.operators.frames import create_local_df
from farebox.periods import Period
from tests.builders import at


def evaluate_expression(spark, values, data_type, expression):
    """Evaluate an expression over the column ``x`` and return a mapping from each input value to its result."""
    return dict(
        create_local_df(spark, [(value,) for value in values], {"x": data_type})
        .select("x", expression)
        .collect()
    )


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        ("int", {"7": 7, "-007": -7}, ["", " 7", "+7", "7.0", "7\n", "2147483648"]),
        (
            "double",
            {"7": 7.0, "7.00": 7.0, ".50": 0.5, "-2.5": -2.5},
            ["", ".", "1e3", "1d", "NaN", "1.2.3"],
        ),
        ("string", {" ": " ", "NA": "NA"}, [""]),
        (
            "timestamp_ntz",
            {"2020-03-08 02:30:00": at("2020-03-08 02:30")},
            [
                "2021-02-29 00:00:00",
                "2021-01-01 24:00:00",
                "2021-01-01 00:00:60",
                "2021-01-01",
                "2021-1-1 0:0:0",
            ],
        ),
    ],
)
def test_csv_fields_are_parsed_strictly(spark, data_type, good, bad):
    expected = good | dict.fromkeys([*bad, None])
    assert (
        evaluate_expression(
            spark, expected, "string", parse_field(F.col("x"), data_type)
        )
        == expected
    )


def test_json_integers_are_parsed_without_precision_loss(spark):
    expected = {
        "1.0": 1,
        "1e2": 100,
        "9007199254740993": 2**53 + 1,
        "1.5": None,
        "1e30": None,
        "true": None,
    }
    assert (
        evaluate_expression(
            spark, expected, "string", parse_json_field(F.col("x"), "bigint")
        )
        == expected
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    df = create_local_df(
        spark,
        [(at("2020-03-08 01:59:59.9"), at("2020-03-08 02:30:00.1"))],
        dict.fromkeys("ab", "timestamp_ntz"),
    )
    result_df = df.withColumn("instant", ntz_to_utc("b")).select(
        truncate_to_hour("b"),
        format_timestamp("b"),
        seconds_between("a", "b"),
        utc_to_ntz("instant"),
    )
    assert result_df.first() == (
        at("2020-03-08 02:00"),
        "2020-03-08 02:30:00",
        1801,
        at("2020-03-08 02:30"),
    )


def test_exact_sum_adds_cents_exactly_and_preserves_sub_cent_amounts(spark):
    def sum_values(*values):
        return (
            create_local_df(spark, [(value,) for value in values], {"x": "double"})
            .agg(exact_sum("x"))
            .first()[0]
        )

    assert sum_values(0.1, 0.2, None) == 0.3
    assert sum_values(0.001, 0.0002) == pytest.approx(0.0012)
    assert sum_values(None) is None


def test_surrogate_keys_distinguish_column_boundaries_and_null_positions(spark):
    df = create_local_df(
        spark,
        [(1, 23), (12, 3), (None, 5), (5, None), (None, None), (1, 23)],
        {"a": "int", "b": "int"},
    )
    keys = [key for (key,) in df.select(surrogate_key("a", "b")).collect()]
    assert None not in keys and len(set(keys)) == 5 and keys[0] == keys[-1]


def test_row_hash_uses_shortest_non_scientific_notation(spark):
    schema = {
        "code": "string",
        "time": "timestamp_ntz",
        "large": "double",
        "small": "double",
        "missing": "double",
    }
    df = create_local_df(
        spark, [("01", at("2020-01-02 03:04:05"), 1e7, 0.00005, None)], schema
    )
    formatted_values = ["01", "2020-01-02 03:04:05", "10000000", "0.00005", ""]
    expected = tuple(
        hashlib.md5(separator.join(formatted_values).encode()).hexdigest()
        for separator in ("", "|")
    )
    assert df.select(row_hash(schema), row_hash(schema, "|")).first() == expected


def test_base_labels(spark):
    expected = {
        "B02884": "s/b44",
        "B00021": "s/015",
        "b00003": "a/003",
        "B65536 ": "e/10000",
        "B": None,
        None: None,
    }
    assert evaluate_expression(spark, expected, "string", base_label("x")) == expected


def test_unmapped_code_is_returned_unchanged(spark):
    expected = {"eng": "English", "ENG": "ENG", None: None}
    assert (
        evaluate_expression(
            spark, expected, "string", map_code_to_name("x", {"eng": "English"})
        )
        == expected
    )


def test_canonicalize_names_avoids_collisions():
    names = [
        "tpep_pickup_datetime",
        "Pickup_Datetime",
        "pu_location_id",
        "PULocationID",
        " Trip-Distance ",
    ]
    expected = [
        "tpep_pickup_datetime",
        "pickup_datetime",
        "pu_location_id",
        "pickup_location_id",
        "trip_distance",
    ]
    assert canonicalize_names(names) == expected


def test_headers_are_cleaned_like_column_names(spark):
    header = " Trip-Distance ,Total  Amount,a___b,FareAmount,,  ,\tx y\r"
    assert evaluate_expression(
        spark, [header], "string", parse_header_names(F.col("x"))
    )[header] == [*map(clean_name, header.split(","))]


@pytest.mark.parametrize(
    ("start", "end", "months"),
    [
        ("2021-12-15", "2022-02-01", [date(2021, 12, 1), date(2022, 1, 1)]),
        ("2022-01-31", "2022-02-01 00:00:01", [date(2022, 1, 1), date(2022, 2, 1)]),
        ("2022-01-15", "2022-01-15", []),
        ("2022-01-15", "2022-01-10", []),
    ],
)
def test_period_lists_overlapping_months(start, end, months):
    assert Period.between(start, end).months() == months


def test_widening_preserves_already_aligned_boundaries():
    assert Period.between("2022-01-01 12:00", "2022-01-03").widened(
        "day"
    ) == Period.between("2022-01-01", "2022-01-03")
