"""The daily volume job: ingest trips with generated IDs, deduplicate them into staging, and report daily volumes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import exact_sum
from farebox.layouts import TAXI_SERVICES
from farebox.operators.dedup import deduplicate_by_max
from farebox.operators.quality import non_negative, primary_key
from farebox.periods import Period
from farebox.plans.ingestion import (
    EARLY_2022,
    INGEST_NUMBERED_TRIPS_SQL,
    ingest_with_trip_ids,
    open_numbered_table,
)
from farebox.plans.layers import LOOKUP_CHECKS, LOOKUP_CHECKS_SQL, PipelineLayers
from farebox.sinks.tables import MutableTable
from farebox.sources.monthly import MonthlySource
from farebox.sources.tables import read_table
from farebox.workspace import new_output_path

STAGING_SCHEMA = {
    "trip_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "taxi_type": "string",
    "payment_type_name": "string",
}
REPORT_KEY_SCHEMA = {
    "report_date": "date",
    "taxi_type": "string",
    "payment_type_name": "string",
}
REPORT_MEASURES_SCHEMA = {
    "total_trips": "bigint",
    "total_passengers": "bigint",
    "total_distance": "double",
}
CHECKS = {
    "payment_lookup": LOOKUP_CHECKS,
    "report": [
        *[non_negative(name, decimals=2) for name in REPORT_MEASURES_SCHEMA],
        primary_key(*REPORT_KEY_SCHEMA),
    ],
}


def stage_latest_trips(landing: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Deduplicate on ``trip_id``, keeping the latest pickup, and join the payment type name.

    Ties are broken by the landing table's remaining columns, such as ``run_id``, in column order.
    """
    latest_trips = deduplicate_by_max(landing, ["trip_id"], ["pickup_datetime"])
    return latest_trips.join(payment_types, "payment_type_id", "left").select(
        *STAGING_SCHEMA
    )


def summarize_volumes(staged: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and miles by day, service and payment type."""
    report_date = F.to_date("pickup_datetime").alias("report_date")
    return staged.groupBy(report_date, "taxi_type", "payment_type_name").agg(
        F.count("*").alias("total_trips"),
        F.sum("passenger_count").alias("total_passengers"),
        exact_sum("trip_distance").alias("total_distance"),
    )


def open_staging_table(spark: SparkSession, path: str) -> MutableTable:
    """Open the staging table that stores the output of ``stage_latest_trips``."""
    return MutableTable(spark, path, STAGING_SCHEMA, "pickup_datetime")


class DailyVolumeJob:
    """Refreshes and validates the daily volume tables stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.layers = PipelineLayers(
            f"{folder}/payment_lookup",
            open_numbered_table(spark, f"{folder}/ingestion"),
            open_staging_table(spark, f"{folder}/staging"),
            MutableTable(
                spark,
                f"{folder}/report",
                REPORT_KEY_SCHEMA | REPORT_MEASURES_SCHEMA,
                "report_date",
                "year",
            ),
        )

    def run(
        self,
        source: MonthlySource,
        payment_types: DataFrame,
        period: Period,
        services: Sequence[str] = TAXI_SERVICES,
    ) -> DataFrame:
        """Refresh all layers for a period and return the data quality check results.

        Trip IDs restart at 0 on every run, so only the current load is staged: the same ID may refer to a
        different trip in another load. Afterwards, the period contains only the given services. Nothing is
        written if a monthly file is missing.
        """
        ingested_trips = ingest_with_trip_ids(
            source, self.layers.ingestion, period, services
        )
        self.layers.staging.replace_period(
            stage_latest_trips(ingested_trips, self.layers.load_lookup(payment_types)),
            period,
        )
        self.layers.refresh_report(summarize_volumes, period)
        return self.check(period)

    def check(self, period: Period) -> DataFrame:
        """Run the data quality checks on the stored lookup and report tables without modifying them."""
        return self.layers.check(CHECKS, period)


def daily_volume_report(
    spark: SparkSession, data_dir: str, period: Period = EARLY_2022
) -> DataFrame:
    """Run the daily volume job and return trips, passengers and miles per day, service and payment type."""
    job = DailyVolumeJob(spark, new_output_path(spark, "daily-volume"))
    job.run(
        MonthlySource.in_data_folder(data_dir),
        read_table(spark, data_dir, "payment_lookup"),
        period,
    )
    return job.layers.report.read()


def volume_report_checks(
    spark: SparkSession, data_dir: str, period: Period = EARLY_2022
) -> DataFrame:
    """Run the daily volume job and return the results of its seven data quality checks."""
    job = DailyVolumeJob(spark, new_output_path(spark, "daily-volume"))
    return job.run(
        MonthlySource.in_data_folder(data_dir),
        read_table(spark, data_dir, "payment_lookup"),
        period,
    )


def stage_trips_latest(
    spark: SparkSession, data_dir: str, period: Period = EARLY_2022
) -> DataFrame:
    """Stage the latest record for each trip in the landing table, if its pickup falls within the period."""
    landing, payment_types = (
        read_table(spark, data_dir, name) for name in ("trip_batches", "payment_lookup")
    )
    table = open_staging_table(spark, new_output_path(spark, "staging"))
    table.replace_period(stage_latest_trips(landing, payment_types), period)
    return table.read()


DAILY_VOLUME_REPORT_SQL = f"""
SELECT pickup_datetime::DATE AS report_date, taxi_type, payment_type_name, count(*) AS total_trips,
       sum(passenger_count)::BIGINT AS total_passengers, sum(trip_distance) AS total_distance
FROM ({INGEST_NUMBERED_TRIPS_SQL}) LEFT JOIN payment_lookup USING (payment_type_id) GROUP BY ALL
"""

VOLUME_REPORT_CHECKS_SQL = f"""
WITH report AS (
    SELECT *, count(*) OVER (PARTITION BY report_date, taxi_type, payment_type_name) AS copies
    FROM ({DAILY_VOLUME_REPORT_SQL})
)
SELECT *, failures = 0 AS passed FROM (
    {LOOKUP_CHECKS_SQL}
    UNION ALL
    SELECT 'report', unnest(['total_trips', 'total_passengers', 'total_distance']), 'non_negative', count(*),
           unnest([count(*) FILTER (total_trips < 0), count(*) FILTER (total_passengers < 0),
                   count(*) FILTER (round(total_distance, 2) < 0)])
    FROM report
    UNION ALL
    SELECT 'report', '*', 'primary_key', count(*),
           count(*) FILTER (copies > 1 OR report_date IS NULL OR taxi_type IS NULL OR payment_type_name IS NULL)
    FROM report
)
"""

STAGE_TRIPS_LATEST_SQL = """
SELECT trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, taxi_type, payment_type_name
FROM trip_batches LEFT JOIN payment_lookup USING (payment_type_id)
QUALIFY pickup_datetime >= '2022-01-01' AND pickup_datetime < '2022-03-01' AND row_number() OVER (
    PARTITION BY trip_id
    ORDER BY pickup_datetime DESC NULLS LAST, run_id DESC, dropoff_datetime DESC NULLS LAST,
             passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST, taxi_type DESC NULLS LAST,
             payment_type_id DESC NULLS LAST) = 1
"""
