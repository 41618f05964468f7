"""Revenue by hour and pickup zone, per service and pivoted for comparison across services."""

from collections.abc import Mapping
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import exact_sum
from farebox.functions.times import truncate_to_hour, timestamp_literal
from farebox.layouts import TAXI_SERVICES
from farebox.operators.frames import union_with_label
from farebox.operators.user_code import ReduceSpec, reduce_by_key
from farebox.plans.warehouse_models import build_zone_dimension
from farebox.sinks.files import repartition_evenly, write_parquet
from farebox.sources.tables import TAXI_TRIPS_SQL, read_table, read_trips
from farebox.workspace import new_output_path

DEFAULT_START_TIME = datetime(2020, 1, 1)
FILES_PER_SERVICE = 20


def write_hourly_revenue(
    trips_by_service: Mapping[str, DataFrame],
    path: str,
    since: datetime = DEFAULT_START_TIME,
    files: int | None = FILES_PER_SERVICE,
) -> DataFrame:
    """Overwrite ``path`` with revenue and trip counts per hour and zone, partitioned by service."""
    recent_trips = union_with_label("service_type", trips_by_service).where(
        F.col("pickup_datetime") >= timestamp_literal(since)
    )
    hourly_revenue = recent_trips.groupBy(
        "service_type",
        truncate_to_hour("pickup_datetime").alias("hour"),
        F.col("pickup_location_id").alias("zone"),
    ).agg(
        exact_sum("total_amount").alias("amount"), F.count("*").alias("number_records")
    )
    repartitioned = repartition_evenly(
        hourly_revenue,
        ["service_type"],
        [(service,) for service in trips_by_service],
        files,
        identity=["hour", "zone"],
    )
    return write_parquet(repartitioned, path, ["service_type"])


def pivot_by_service(hourly_revenue: DataFrame) -> DataFrame:
    """Pivot to one row per hour and zone, with nulls where a service had no trips.

    Conditional aggregation is equivalent to a full outer join here, but needs only one shuffle and no sort.
    """
    agg_exprs = [
        F.max(F.when(F.col("service_type") == service, F.col(measure))).alias(
            f"{service}_{measure}"
        )
        for service in ("green", "yellow")
        for measure in ("amount", "number_records")
    ]
    return hourly_revenue.groupBy("hour", F.col("zone").alias("location_id")).agg(
        *agg_exprs
    )


def compare_services(
    trips_by_service: Mapping[str, DataFrame],
    zones: DataFrame,
    folder: str,
    since: datetime = DEFAULT_START_TIME,
    files: int | None = None,
) -> DataFrame:
    """Write the hourly revenue, its pivot by service, and the pivot inner-joined with the zone dimension."""
    hourly_revenue = write_hourly_revenue(
        trips_by_service, f"{folder}/by_service", since, files
    )
    pivoted = write_parquet(pivot_by_service(hourly_revenue), f"{folder}/combined")
    enriched = pivoted.join(build_zone_dimension(zones), "location_id")
    return write_parquet(
        enriched.select(*pivoted.columns, "borough", "zone_name", "service_zone"),
        f"{folder}/with_zones",
    )


def add_skipping_nulls(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Add two pandas DataFrames element-wise. The result is null only where both inputs are null."""
    return left.add(right, fill_value=0)


def build_hourly_revenue_rules(since: datetime = DEFAULT_START_TIME) -> ReduceSpec:
    """Build the ``ReduceSpec`` for hourly revenue, as a template for aggregations with no Spark built-in."""
    return ReduceSpec(
        keep=F.col("pickup_datetime") >= timestamp_literal(since),
        key={
            "hour": truncate_to_hour("pickup_datetime"),
            "zone": F.col("pickup_location_id"),
        },
        value={"revenue": F.col("total_amount"), "trip_count": F.lit(1)},
        combine=add_skipping_nulls,
        layout={
            "hour": "timestamp_ntz",
            "zone": "bigint",
            "revenue": "double",
            "trip_count": "bigint",
        },
    )


def hourly_zone_revenue(
    spark: SparkSession, data_dir: str, files: int | None = FILES_PER_SERVICE
) -> DataFrame:
    """Write and return revenue and trip counts per service, hour and pickup zone from 2020 onward."""
    return write_hourly_revenue(
        _read_trips_by_service(spark, data_dir),
        new_output_path(spark, "hourly-revenue"),
        files=files,
    )


def service_revenue_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare green and yellow hourly revenue, enriched with pickup zone attributes."""
    zones = read_table(spark, data_dir, "taxi_zones")
    return compare_services(
        _read_trips_by_service(spark, data_dir),
        zones,
        new_output_path(spark, "hourly-revenue"),
    )


def green_revenue_custom_rules(
    spark: SparkSession, data_dir: str, rules: ReduceSpec | None = None
) -> DataFrame:
    """Aggregate green taxi trips with a custom ``ReduceSpec`` (hourly revenue by default) and write the result."""
    reduced = reduce_by_key(
        read_trips(spark, data_dir, "green"), rules or build_hourly_revenue_rules()
    )
    return write_parquet(reduced, new_output_path(spark, "green-revenue"))


def _read_trips_by_service(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {service: read_trips(spark, data_dir, service) for service in TAXI_SERVICES}


HOURLY_ZONE_REVENUE_SQL = f"""
SELECT service_type, date_trunc('hour', pickup_datetime) AS "hour", pulocationid AS "zone",
       sum(total_amount) AS amount, count(*) AS number_records
FROM ({TAXI_TRIPS_SQL}) WHERE pickup_datetime >= '2020-01-01' GROUP BY ALL
"""

SERVICE_REVENUE_COMPARE_SQL = f"""
WITH hourly AS ({HOURLY_ZONE_REVENUE_SQL})
SELECT "hour", locationid AS location_id, green.amount AS green_amount,
       green.number_records AS green_number_records, yellow.amount AS yellow_amount,
       yellow.number_records AS yellow_number_records, borough, zone_name, service_zone
FROM (FROM hourly WHERE service_type = 'green') AS green
FULL JOIN (FROM hourly WHERE service_type = 'yellow') AS yellow USING ("hour", "zone")
JOIN taxi_zones ON "zone" = locationid
"""

GREEN_REVENUE_CUSTOM_RULES_SQL = f"""
SELECT "hour", "zone", amount AS revenue, number_records AS trip_count
FROM ({HOURLY_ZONE_REVENUE_SQL}) WHERE service_type = 'green'
"""
