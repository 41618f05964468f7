"""Build and test the warehouse: staging, union, fact, zone dimension and monthly mart."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farebox.concurrency import run_concurrently
from farebox.layouts import ZONES_SCHEMA
from farebox.operators.frames import row_counts
from farebox.operators.quality import (
    accepted_values,
    evaluate_checks,
    not_null,
    run_checks,
    unique,
)
from farebox.periods import Period
from farebox.plans import for_hire
from farebox.plans.warehouse_models import (
    MODEL_PERIOD,
    aggregate_monthly_totals,
    stage_trips,
    build_trip_facts,
    union_trips,
    with_pickup_zones,
    build_zone_dimension,
)
from farebox.sinks.files import write_parquet
from farebox.sources.csv_lines import read_lines
from farebox.sources.seeds import read_seed
from farebox.sources.tables import TAXI_TRIPS_SQL, read_table, table_path
from farebox.workspace import new_output_path

PAYMENT_TYPE_IDS = (1, 2, 3, 4, 5)

MODEL_TESTS = {
    "taxi_zones": [not_null("locationid"), unique("locationid")],
    "stg_yellow_trips": [accepted_values("payment_type", PAYMENT_TYPE_IDS)],
    "stg_green_trips": [accepted_values("payment_type", PAYMENT_TYPE_IDS)],
    "dim_zones": [not_null("location_id"), unique("location_id")],
    "fct_trips": [not_null("trip_id"), unique("trip_id")],
    "monthly_zone_revenue": [not_null("service_type"), not_null("revenue_month")],
}

Models = dict[str, DataFrame]


class BuildResult(NamedTuple):
    """The materialized models by name, and their test results."""

    models: Models
    verdicts: DataFrame


def plan_models(
    yellow_df: DataFrame,
    green_df: DataFrame,
    zones_df: DataFrame,
    period: Period = MODEL_PERIOD,
    process_layer: Callable[..., Models] = dict,
) -> Models:
    """Define the models in dependency order.

    Each layer is passed to ``process_layer``, which may materialize it. By default, all models stay lazy.
    """
    models = process_layer(
        taxi_zones=zones_df,
        stg_yellow_trips=stage_trips(yellow_df, "yellow", period),
        stg_green_trips=stage_trips(green_df, "green", period),
    )
    models |= process_layer(
        dim_zones=build_zone_dimension(models["taxi_zones"]),
        trips_unioned=union_trips(
            models["stg_yellow_trips"], models["stg_green_trips"]
        ),
    )
    models |= process_layer(fct_trips=build_trip_facts(models["trips_unioned"]))
    mart_df = with_pickup_zones(
        aggregate_monthly_totals(models["fct_trips"]), models["dim_zones"]
    )
    return models | process_layer(monthly_zone_revenue=mart_df)


def build_warehouse(
    yellow_df: DataFrame,
    green_df: DataFrame,
    zones_df: DataFrame,
    warehouse_dir: str,
    period: Period = MODEL_PERIOD,
) -> BuildResult:
    """Create or replace every model under ``warehouse_dir``, then test them. Failed tests do not remove any data."""

    def materialize_layer(**models: DataFrame) -> Models:
        return run_concurrently(
            zones_df.sparkSession,
            models,
            lambda name: write_parquet(models[name], f"{warehouse_dir}/{name}"),
        )

    materialized_models = plan_models(
        yellow_df, green_df, zones_df, period, materialize_layer
    )
    return BuildResult(
        materialized_models, run_checks(materialized_models, MODEL_TESTS)
    )


def build_model(name: str, df: DataFrame, warehouse_dir: str) -> DataFrame:
    """Create or replace a single model under ``warehouse_dir``, log any test failures and return the model."""
    materialized_df = write_parquet(df, f"{warehouse_dir}/{name}")
    if name in MODEL_TESTS:
        run_checks({name: materialized_df}, MODEL_TESTS)
    return materialized_df


def load_zones(spark: SparkSession, seed_path: str, warehouse_dir: str) -> DataFrame:
    """Rebuild the zone dimension under ``warehouse_dir`` from the seed CSV, and test its primary key."""
    return build_model(
        "dim_zones",
        build_zone_dimension(read_seed(spark, seed_path, ZONES_SCHEMA)),
        warehouse_dir,
    )


def check_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Run all model tests against an existing warehouse."""
    return run_checks(
        {name: spark.read.parquet(f"{warehouse_dir}/{name}") for name in MODEL_TESTS},
        MODEL_TESTS,
    )


def raw_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the yellow trips, green trips and zones from ``data_dir``."""
    return [
        read_table(spark, data_dir, name)
        for name in ("yellow_trips", "green_trips", "taxi_zones")
    ]


def plan_staging_model(
    spark: SparkSession, data_dir: str, service: str, period: Period
) -> DataFrame:
    """Return one service's staging model from ``data_dir`` without materializing it."""
    return stage_trips(read_table(spark, data_dir, f"{service}_trips"), service, period)


def united(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Return the union of the yellow and green staging models without materializing it."""
    return union_trips(
        plan_staging_model(spark, data_dir, "yellow", period),
        plan_staging_model(spark, data_dir, "green", period),
    )


def monthly_zone_revenue(
    spark: SparkSession, data_dir: str, period: Period = MODEL_PERIOD
) -> DataFrame:
    """Build and test the whole warehouse, and return revenue and trip counts per service, month and zone."""
    build_result = build_warehouse(
        *raw_inputs(spark, data_dir), new_output_path(spark, "warehouse"), period
    )
    return build_result.models["monthly_zone_revenue"]


def stg_yellow_trips(
    spark: SparkSession, data_dir: str, period: Period = MODEL_PERIOD
) -> DataFrame:
    """Build and test the staging table for yellow trips."""
    return build_model(
        "stg_yellow_trips",
        plan_staging_model(spark, data_dir, "yellow", period),
        new_output_path(spark, "warehouse"),
    )


def stg_green_trips(
    spark: SparkSession, data_dir: str, period: Period = MODEL_PERIOD
) -> DataFrame:
    """Build and test the staging table for green trips."""
    return build_model(
        "stg_green_trips",
        plan_staging_model(spark, data_dir, "green", period),
        new_output_path(spark, "warehouse"),
    )


def trips_unioned(
    spark: SparkSession, data_dir: str, period: Period = MODEL_PERIOD
) -> DataFrame:
    """Build the canonical trips table from the staged yellow and green trips."""
    return build_model(
        "trips_unioned",
        united(spark, data_dir, period),
        new_output_path(spark, "warehouse"),
    )


def fct_trips(
    spark: SparkSession, data_dir: str, period: Period = MODEL_PERIOD
) -> DataFrame:
    """Build the trip fact table and test its surrogate key."""
    return build_model(
        "fct_trips",
        build_trip_facts(united(spark, data_dir, period)),
        new_output_path(spark, "warehouse"),
    )


def model_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures for each model test without materializing the models."""
    results_df = evaluate_checks(plan_models(*raw_inputs(spark, data_dir)), MODEL_TESTS)
    return results_df.withColumnRenamed("asset", "model").drop("rows_checked")


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every layer to show where rows are dropped between the raw data and the mart."""
    yellow_df, green_df, zones_df = raw_inputs(spark, data_dir)
    models = plan_models(yellow_df, green_df, zones_df)
    trip_models = {
        name: df
        for name, df in models.items()
        if name not in ("taxi_zones", "dim_zones")
    }
    lines_df = read_lines(spark, table_path(data_dir, "fhv_csv_lines"))
    raw_fhv_df = for_hire.load_raw(lines_df, new_output_path(spark, "warehouse")).trips
    raw_tables = {"raw_yellow": yellow_df, "raw_green": green_df, "raw_fhv": raw_fhv_df}
    return row_counts(
        "model",
        {
            **raw_tables,
            **trip_models,
            "stg_fhv_trips": for_hire.stage_for_hire(raw_fhv_df),
        },
    )


TRIPS_UNIONED_SQL = f"""
SELECT vendorid AS vendor_id, pickup_datetime, dropoff_datetime, passenger_count::BIGINT AS passenger_count,
       trip_distance, ratecodeid AS ratecode_id, store_and_fwd_flag, pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, ehail_fee, improvement_surcharge, total_amount, trip_type::BIGINT AS trip_type,
       congestion_surcharge, airport_fee, service_type
FROM ({TAXI_TRIPS_SQL}) WHERE year(pickup_datetime) IN (2019, 2020)
"""

STG_YELLOW_TRIPS_SQL = f"""
SELECT * EXCLUDE (ehail_fee, trip_type) FROM ({TRIPS_UNIONED_SQL}) WHERE service_type = 'yellow'
"""

STG_GREEN_TRIPS_SQL = f"SELECT * EXCLUDE (airport_fee) FROM ({TRIPS_UNIONED_SQL}) WHERE service_type = 'green'"

FCT_TRIPS_SQL = f"""
SELECT md5(concat_ws('|', service_type, coalesce(vendor_id::VARCHAR, '<null>'),
           coalesce(pickup_datetime::VARCHAR, '<null>'), coalesce(dropoff_datetime::VARCHAR, '<null>'),
           coalesce(pickup_location_id::VARCHAR, '<null>'), coalesce(dropoff_location_id::VARCHAR, '<null>')
       )) AS trip_id,
       * EXCLUDE (ratecode_id, store_and_fwd_flag, trip_type)
FROM ({TRIPS_UNIONED_SQL})
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS revenue_month, pickup_location_id,
       zone_name AS pickup_zone, borough AS pickup_borough,
       sum(total_amount) AS revenue_monthly_total_amount, count(*) AS total_monthly_trips
FROM ({TRIPS_UNIONED_SQL}) LEFT JOIN taxi_zones ON pickup_location_id = locationid
GROUP BY ALL
"""

MODEL_TEST_SUITE_SQL = f"""
WITH trips AS ({TRIPS_UNIONED_SQL}),
mart AS ({MONTHLY_ZONE_REVENUE_SQL}),
zone_tests(check_name, failures) AS (
    SELECT 'not_null', count(*) FROM taxi_zones WHERE locationid IS NULL
    UNION ALL
    SELECT 'unique', count(*) FROM (SELECT 1 FROM taxi_zones GROUP BY locationid HAVING count(locationid) > 1)
),
results(model, column_name, check_name, failures) AS (
    SELECT 'taxi_zones', 'locationid', * FROM zone_tests
    UNION ALL SELECT 'dim_zones', 'location_id', * FROM zone_tests
    UNION ALL SELECT 'stg_yellow_trips', 'payment_type', 'accepted_values', count(*)
              FROM trips WHERE service_type = 'yellow' AND payment_type NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'stg_green_trips', 'payment_type', 'accepted_values', count(*)
              FROM trips WHERE service_type = 'green' AND payment_type NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'fct_trips', 'trip_id', 'not_null', 0
    UNION ALL SELECT 'fct_trips', 'trip_id', 'unique', count(*) FROM (
        SELECT 1 FROM trips
        GROUP BY service_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
        HAVING count(*) > 1)
    UNION ALL SELECT 'monthly_zone_revenue', 'service_type', 'not_null', count(*)
              FROM mart WHERE service_type IS NULL
    UNION ALL SELECT 'monthly_zone_revenue', 'revenue_month', 'not_null', count(*)
              FROM mart WHERE revenue_month IS NULL
)
SELECT *, failures = 0 AS passed FROM results
"""

MODEL_ROW_COUNTS_SQL = f"""
WITH trips AS ({TRIPS_UNIONED_SQL})
SELECT 'raw_yellow' AS model, count(*) AS row_count FROM yellow_trips
UNION ALL SELECT 'raw_green', count(*) FROM green_trips
UNION ALL SELECT 'stg_yellow_trips', count(*) FROM trips WHERE service_type = 'yellow'
UNION ALL SELECT 'stg_green_trips', count(*) FROM trips WHERE service_type = 'green'
UNION ALL SELECT 'trips_unioned', count(*) FROM trips
UNION ALL SELECT 'fct_trips', count(*) FROM trips
UNION ALL SELECT 'monthly_zone_revenue', count(*) FROM ({MONTHLY_ZONE_REVENUE_SQL})
UNION ALL SELECT 'raw_fhv', count(*) FROM ({for_hire.LOADED_LINES_SQL})
UNION ALL SELECT 'stg_fhv_trips', count(*) FROM ({for_hire.STG_FHV_TRIPS_SQL})
"""
