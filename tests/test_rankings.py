"""Tests for tie-breaking, null handling and boundary cases in ranking queries, against hand-computed results."""

import json
from datetime import date

import pytest

from farebox.layouts import RAW_TABLE_SCHEMAS
from farebox.plans import zone_reports
from farebox.sources.tables import table_path
from tests.builders import at
from tests.comparison import assert_rows_equal
from tests.odd_tables import write_rows

MONDAY = at("2020-03-02 10:00")
TUESDAY = at("2020-03-03 10:00")
ZONE_NAMES = {1: "Quay", 2: "Quay", 3: "Zoo", 4: "abbey", 5: None, 6: "Unvisited"}
GREEN_COLUMNS = (
    "lpep_pickup_datetime",
    "pulocationid",
    "dolocationid",
    "total_amount",
    "tip_amount",
    "trip_distance",
)
HIGH_VOLUME_COLUMNS = (
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    green_trips = [
        (MONDAY, 1, 4, 0.1, 2.0, 1.0),
        (MONDAY, 2, 3, 0.2, 2.0, 99.9),
        (MONDAY, 3, 5, 0.301, 1.0, 100.0),
        (MONDAY, 5, 1, 0.3, 9.0, None),
        (TUESDAY, 4, 99, -5.0, 8.0, 99.9),
        (TUESDAY, 1, 5, None, 2.0, -1.0),
        (TUESDAY, 99, 1, 0.0, 7.0, 1.01),
        (None, 4, 1, 50.0, 9.0, 99.9),
    ]
    high_volume_trips = [
        ("b1", TUESDAY, at("2020-03-03 10:01:00.9"), 1, 3),
        ("B2", at("2020-03-02 10:00:00.9"), at("2020-03-02 10:01"), 2, 3),
        (None, at("2020-03-04 10:00"), at("2020-03-04 09:59:30"), 5, 3),
        (" B3", None, MONDAY, 3, 1),
        (" B3", at("2020-03-05"), None, 1, 99),
    ]
    english_doc = {"language": ["eng"]}
    documents = [
        {"language": ["ger", "ENG", None, "ger"]},
        {**english_doc, "editions": {"docs": [english_doc]}},
    ]
    rows_by_table = {
        "taxi_zones": [
            {"locationid": location_id, "zone_name": name}
            for location_id, name in ZONE_NAMES.items()
        ],
        "green_trips": [dict(zip(GREEN_COLUMNS, trip)) for trip in green_trips],
        "yellow_trips": [
            {"pulocationid": location_id} for location_id in (1, 2, 3, 4, 5, 99)
        ],
        "fhvhv_trips": [
            dict(zip(HIGH_VOLUME_COLUMNS, trip)) for trip in high_volume_trips
        ],
        "book_pages": [("s", 0, json.dumps({"numFound": 2, "docs": documents}))],
    }
    data_dir = str(tmp_path_factory.mktemp("rankings"))
    for name, rows in rows_by_table.items():
        write_rows(table_path(data_dir, name), RAW_TABLE_SCHEMAS[name], rows)
    return data_dir


def test_zone_rankings_return_one_top_row_per_day_and_per_zone(spark, tables):
    expected_top_zones = [(MONDAY.date(), "Quay", 0.3), (TUESDAY.date(), "abbey", -5.0)]
    assert_rows_equal(zone_reports.top_pickup_zone(spark, tables), expected_top_zones)
    expected_largest_tips = [
        (date(2020, 3, 1), "Quay", "Zoo", 2.0),
        (date(2020, 3, 1), "Zoo", None, 1.0),
    ]
    assert_rows_equal(
        zone_reports.largest_tip_dropoff(spark, tables), expected_largest_tips
    )
