"""Test that jobs preserve every row under data skew, when one group of duplicates makes up much of the input."""

from farebox.layouts import CSV_LINE_SCHEMA
from farebox.plans import for_hire, trip_audits
from farebox.sources.csv_lines import read_lines
from tests.comparison import assert_rows_equal

NUM_COPIES = 30_000


def test_transitive_matches_through_hot_key_form_one_group(spark, folder):
    """Consecutive rows from 0 to 20 match alternately on vendor and on fare. All later rows duplicate row 20."""
    trips_df = spark.range(-1, NUM_COPIES).selectExpr(
        "id AS row_no",
        "if(id < 0, 'yellow', 'green') AS service_type",
        "least(id, 20) DIV 2 AS vendor_id",
        "if(id < 0, 99, double((least(id, 20) + 1) DIV 2)) AS fare_amount",
        "TIMESTAMP_NTZ '2020-01-01' AS pickup_datetime",
        "CAST(NULL AS timestamp_ntz) AS dropoff_datetime",
        "1 AS pickup_location_id",
        "2 AS dropoff_location_id",
    )
    groups = trip_audits.group_duplicate_trips(trips_df, folder).groupBy(
        "lead_taxi_type", "lead_row_no", "group_size"
    )
    assert_rows_equal(groups.count(), [("green", 0, NUM_COPIES, NUM_COPIES)])


def test_skewed_file_is_loaded_or_rejected_in_full(spark, folder):
    lines_df = spark.range(2 * NUM_COPIES).selectExpr(
        "if(id % 2 = 0, 'good.csv', 'short.csv')",
        "id DIV 2 + 1",
        "if(id % 2 = 0, 'B1,,,,,,', 'B1')",
    )
    lines_df.toDF(*CSV_LINE_SCHEMA).write.parquet(f"{folder}/lines.parquet")
    report_df = for_hire.load_raw(
        read_lines(spark, f"{folder}/lines.parquet"), folder
    ).report()
    data_lines = NUM_COPIES - 1
    expected = [
        ("good.csv", data_lines, 0, data_lines, "loaded"),
        ("short.csv", data_lines, data_lines, 0, "rejected"),
    ]
    assert_rows_equal(report_df, expected)
