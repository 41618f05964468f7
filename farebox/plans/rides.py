"""Load rides from a paginated JSON API that doesn't report its total page count.

This loader stores only the six fields the reports need. ``farebox.plans.record_feeds`` stores all fields.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import exact_sum
from farebox.functions.parsing import parse_json_field
from farebox.layouts import to_ddl
from farebox.sources.csv_lines import build_field_cast_sql
from farebox.sources.json_pages import write_parsed_pages
from farebox.sources.pages import RecordedPageSource, PageSource, read_pages_until_empty
from farebox.sources.tables import read_table
from farebox.workspace import new_output_path, scratch

_RIDE_SCHEMA = {
    "trip_pickup_date_time": "timestamp_ntz",
    "trip_dropoff_date_time": "timestamp_ntz",
    "payment_type": "string",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
}


def typed_rides(pages: DataFrame) -> DataFrame:
    """Explode the ``body`` of each parsed page into one typed row per ride. Fields that fail to cast become null."""
    rides_array = F.col("body").try_cast(
        f"array<struct<{to_ddl(dict.fromkeys(_RIDE_SCHEMA, 'string'))}>>"
    )
    exploded_df = pages.select(
        "page_no", F.posexplode(rides_array).alias("ride_index", "ride")
    )
    typed_columns = {
        name: parse_json_field(F.col(name), data_type)
        for name, data_type in _RIDE_SCHEMA.items()
        if data_type != "string"
    }
    return exploded_df.select("page_no", "ride_index", "ride.*").withColumns(
        typed_columns
    )


def load_rides(spark: SparkSession, source: PageSource, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the rides from all pages before the first empty page."""
    with scratch(spark) as scratch_dir:
        return write_parsed_pages(
            read_pages_until_empty(source, scratch_dir), typed_rides, path
        )


def summarize_rides(rides: DataFrame) -> DataFrame:
    """Compute the pickup time range, ride count, percentage paid by credit card and total tips."""
    credit_card_count = F.count_if(F.col("payment_type") == "Credit")
    return rides.agg(
        F.min("trip_pickup_date_time").alias("first_pickup"),
        F.max("trip_pickup_date_time").alias("last_pickup"),
        F.count("*").alias("total_rides"),
        F.try_divide(credit_card_count * 100.0, F.count("*")).alias(
            "credit_card_percentage"
        ),
        exact_sum("tip_amount").alias("total_tips"),
    )


def rides_api_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded ride feed into a typed table and return it."""
    return load_rides(
        spark,
        RecordedPageSource(read_table(spark, data_dir, "ride_pages")),
        new_output_path(spark, "rides"),
    )


def rides_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded ride feed and return a single-row summary."""
    return summarize_rides(rides_api_load(spark, data_dir))


RIDES_API_LOAD_SQL = f"""
WITH pages AS (
    SELECT page_no, try_cast(response AS JSON)->'$[*]' AS rides FROM ride_pages
    WHERE json_type(try_cast(response AS JSON)) = 'ARRAY'
),
rides AS (
    SELECT page_no, unnest(range(len(rides)))::INT AS ride_index, unnest(rides) AS ride FROM pages
    WHERE NOT EXISTS (FROM pages AS earlier WHERE earlier.page_no < pages.page_no AND len(earlier.rides) = 0)
)
SELECT page_no, ride_index,
       {build_field_cast_sql("(ride->>'trip_pickup_date_time')", "timestamp_ntz")} AS trip_pickup_date_time,
       {build_field_cast_sql("(ride->>'trip_dropoff_date_time')", "timestamp_ntz")} AS trip_dropoff_date_time,
       ride->>'payment_type' AS payment_type, try_cast(ride->>'trip_distance' AS DOUBLE) AS trip_distance,
       try_cast(ride->>'fare_amount' AS DOUBLE) AS fare_amount, try_cast(ride->>'tip_amount' AS DOUBLE) AS tip_amount
FROM rides
"""

RIDES_SUMMARY_SQL = f"""
SELECT min(trip_pickup_date_time) AS first_pickup, max(trip_pickup_date_time) AS last_pickup, count(*) AS total_rides,
       100 * count(*) FILTER (payment_type = 'Credit') / nullif(count(*), 0) AS credit_card_percentage,
       sum(tip_amount) AS total_tips
FROM ({RIDES_API_LOAD_SQL})
"""
