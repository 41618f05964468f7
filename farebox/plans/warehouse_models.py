"""Warehouse models as pure DataFrame transformations, from raw trips to the monthly revenue mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.keys import surrogate_key
from farebox.functions.money import exact_sum
from farebox.functions.names import canonicalize_names
from farebox.functions.times import truncate_to_month
from farebox.layouts import RAW_TABLE_SCHEMAS, ZONES_SCHEMA
from farebox.operators.frames import conform_to_schema, union_all, with_canonical_names
from farebox.periods import Period

MODEL_PERIOD = Period.between("2019-01-01", "2021-01-01")

CANONICAL_TRIP_SCHEMA = {
    "vendor_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecode_id": "bigint",
    "store_and_fwd_flag": "string",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "trip_type": "bigint",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "service_type": "string",
}

# Trip times and locations. Together with service and vendor, these form the natural key hashed into ``trip_id``.
JOURNEY_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
)
TRIP_KEY = ("service_type", "vendor_id", *JOURNEY_COLUMNS)
MART_KEY = ("service_type", "revenue_month", "pickup_location_id")

_ID_COLUMN_RENAMES = {"vendorid": "vendor_id", "ratecodeid": "ratecode_id"}
_FACT_MEASURES = (
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
    "total_amount",
)


def stage_trips(
    raw_df: DataFrame, service: str, period: Period = MODEL_PERIOD
) -> DataFrame:
    """Conform one service's trips to canonical column names and types, and filter to pickups within ``period``."""
    source_cols = [
        _ID_COLUMN_RENAMES.get(name, name)
        for name in canonicalize_names(list(RAW_TABLE_SCHEMAS[f"{service}_trips"]))
    ]
    schema = {
        name: CANONICAL_TRIP_SCHEMA[name]
        for name in [*source_cols, "service_type"]
        if name in CANONICAL_TRIP_SCHEMA
    }
    trips_df = (
        with_canonical_names(raw_df)
        .withColumnsRenamed(_ID_COLUMN_RENAMES)
        .withColumn("service_type", F.lit(service))
    )
    return conform_to_schema(trips_df, schema).filter(period.holds("pickup_datetime"))


def union_trips(*staged_dfs: DataFrame) -> DataFrame:
    """Union the staged trips, filling columns that a service lacks with nulls."""
    return conform_to_schema(union_all(staged_dfs), CANONICAL_TRIP_SCHEMA)


def build_trip_facts(trips_df: DataFrame) -> DataFrame:
    """Build the trip fact table with a surrogate key. Duplicate trips are kept and share the same key."""
    return trips_df.select(
        surrogate_key(*TRIP_KEY).alias("trip_id"), *TRIP_KEY, *_FACT_MEASURES
    )


def build_zone_dimension(zones_df: DataFrame) -> DataFrame:
    """Cast the zone lookup to its schema, since its IDs may arrive as strings."""
    return conform_to_schema(zones_df, ZONES_SCHEMA).withColumnRenamed(
        "locationid", "location_id"
    )


def aggregate_monthly_totals(trips_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum revenue and count trips per service, pickup month and location. Supports batch and streaming input."""
    month = truncate_to_month("pickup_datetime").alias("revenue_month")
    return trips_df.groupBy("service_type", month, "pickup_location_id").agg(
        exact_sum("total_amount").alias("revenue_monthly_total_amount"),
        F.count("*").alias("total_monthly_trips"),
        *extra_aggs,
    )


def with_pickup_zones(totals_df: DataFrame, dim_zones_df: DataFrame) -> DataFrame:
    """Add the pickup zone and borough to monthly totals. Joining after aggregation avoids skew from busy zones."""
    zone_names_df = dim_zones_df.selectExpr(
        "location_id AS pickup_location_id",
        "zone_name AS pickup_zone",
        "borough AS pickup_borough",
    )
    measure_cols = [name for name in totals_df.columns if name not in MART_KEY]
    joined_df = totals_df.join(zone_names_df, "pickup_location_id", "left")
    return joined_df.select(*MART_KEY, "pickup_zone", "pickup_borough", *measure_cols)
