"""The daily fare job: ingest whole monthly files, deduplicate trips into staging, and aggregate fares per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.labels import service_rank
from farebox.functions.money import exact_sum
from farebox.layouts import TAXI_SERVICES
from farebox.operators.dedup import deduplicate_by_min
from farebox.operators.frames import create_local_df
from farebox.operators.quality import custom_sql_check, non_negative, not_null
from farebox.periods import Period
from farebox.plans.ingestion import (
    EARLY_2022,
    FULL_HISTORY,
    ingest_whole_files,
    open_whole_files_table,
)
from farebox.plans.layers import LOOKUP_CHECKS, LOOKUP_CHECKS_SQL, PipelineLayers
from farebox.plans.warehouse_models import JOURNEY_COLUMNS
from farebox.sinks.tables import MutableTable
from farebox.sources.monthly import MonthlySource
from farebox.sources.tables import TAXI_TRIPS_SQL, read_table
from farebox.workspace import new_output_path

STAGING_SCHEMA = {
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "fare_amount": "double",
    "total_amount": "double",
    "taxi_type": "string",
    "payment_type": "bigint",
    "payment_type_name": "string",
}
REPORT_SCHEMA = {
    "trip_date": "date",
    "taxi_type": "string",
    "payment_type": "string",
    "trip_count": "bigint",
    "total_fare": "double",
    "avg_fare": "double",
}
CHECKS = {
    "payment_lookup": LOOKUP_CHECKS,
    "staging": [
        not_null("pickup_datetime"),
        custom_sql_check(
            "row_count_positive", "SELECT count(*) > 0 FROM {table}", expected=True
        ),
    ],
    "report": [non_negative("trip_count")],
}


def stage_first_deliveries(
    ingested_df: DataFrame, payment_types_df: DataFrame
) -> DataFrame:
    """Deduplicate trips by journey and fare, keeping the first delivered row, and join the payment type name.

    The service is not part of the deduplication key, so a trip reported by both services is staged once, as yellow.
    """
    key_columns = [*JOURNEY_COLUMNS, "fare_amount"]
    order_columns = ["service_rank", "source_file", "row_no"]
    ranked_df = ingested_df.withColumn("service_rank", service_rank("taxi_type"))
    deduplicated_df = deduplicate_by_min(
        ranked_df.select(
            *key_columns, *order_columns, "total_amount", "taxi_type", "payment_type"
        ),
        key_columns,
        order_columns,
    )
    lookup_df = payment_types_df.withColumnRenamed("payment_type_id", "payment_type")
    return deduplicated_df.join(lookup_df, "payment_type", "left").select(
        *STAGING_SCHEMA
    )


def summarize_fares(staged: DataFrame) -> DataFrame:
    """Aggregate trip counts and fares by day, service and payment type name. Null fares count as 0."""
    trips_df = staged.selectExpr(
        "to_date(pickup_datetime) AS trip_date",
        "taxi_type",
        "coalesce(payment_type_name, 'unknown') AS payment_type",
        "coalesce(fare_amount, 0) AS fare_amount",
    )
    totals_df = trips_df.groupBy("trip_date", "taxi_type", "payment_type").agg(
        F.count("*").alias("trip_count"), exact_sum("fare_amount").alias("total_fare")
    )
    return totals_df.withColumn("avg_fare", F.expr("total_fare / trip_count"))


class DailyFareJob:
    """The job's tables under ``folder`` and the steps that refresh them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.layers = PipelineLayers(
            f"{folder}/payment_lookup",
            open_whole_files_table(spark, f"{folder}/ingestion"),
            MutableTable(spark, f"{folder}/staging", STAGING_SCHEMA, "pickup_datetime"),
            MutableTable(spark, f"{folder}/report", REPORT_SCHEMA, "trip_date", "year"),
        )

    def run(
        self,
        source: MonthlySource,
        payment_types_df: DataFrame,
        period: Period,
        services: Sequence[str] = TAXI_SERVICES,
        full_refresh: bool = False,
    ) -> DataFrame:
        """Refresh all layers for a period, truncating them first if ``full_refresh``, and return the check results."""
        if full_refresh:
            self.layers.truncate()
        self.stage(source, payment_types_df, period, services)
        self.summarize(period)
        return self.check(period)

    def stage(
        self,
        source: MonthlySource,
        payment_types_df: DataFrame,
        period: Period,
        services: Sequence[str] = TAXI_SERVICES,
    ) -> None:
        """Ingest the period's files, then rebuild the period in staging from all data ingested so far."""
        lookup_df = self.layers.load_lookup(payment_types_df)
        ingest_whole_files(source, self.layers.ingestion, period, services)
        self.layers.staging.replace_period(
            stage_first_deliveries(self.layers.ingestion.read(period), lookup_df),
            period,
        )

    def summarize(self, period: Period) -> None:
        """Recompute and overwrite the report rows for the period."""
        self.layers.refresh_report(summarize_fares, period)

    def check(self, period: Period) -> DataFrame:
        """Run data quality checks on the stored lookup, staging and report tables without modifying them."""
        return self.layers.check(CHECKS, period)


def daily_fare_report(
    spark: SparkSession, data_dir: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Run the daily fare job and return trip counts and fares per day, service and payment type."""
    job = DailyFareJob(spark, new_output_path(spark, "daily-fare"))
    job.run(*_load_inputs(spark, data_dir), period)
    return job.layers.report.read()


def stage_trips_dedup(
    spark: SparkSession, data_dir: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Run the daily fare job through staging and its data quality checks, and return the staging table."""
    job = DailyFareJob(spark, new_output_path(spark, "daily-fare"))
    job.stage(*_load_inputs(spark, data_dir), period)
    job.layers.check({"staging": CHECKS["staging"]}, period)
    return job.layers.staging.read()


def fare_report_checks(
    spark: SparkSession, data_dir: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Run the daily fare job and return the results of its six data quality checks."""
    return DailyFareJob(spark, new_output_path(spark, "daily-fare")).run(
        *_load_inputs(spark, data_dir), period
    )


def layer_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each layer's rows after a full refresh, a rerun and an overlapping run, to show that reruns are safe."""
    job = DailyFareJob(spark, new_output_path(spark, "daily-fare"))
    january = Period.between("2022-01-01", "2022-02-01")
    job.layers.truncate()
    layer_counts = []
    for run_no, period in enumerate([january, january, EARLY_2022], start=1):
        job.stage(*_load_inputs(spark, data_dir), period, ["yellow"])
        job.summarize(period)
        layer_counts += [(run_no, *row) for row in job.layers.row_counts().collect()]
    return create_local_df(
        spark, layer_counts, {"run_no": "int", "layer": "string", "row_count": "bigint"}
    )


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[MonthlySource, DataFrame]:
    return MonthlySource.in_data_folder(data_dir), read_table(
        spark, data_dir, "payment_lookup"
    )


def _staging_sql(file_filter: str, start: str, end: str) -> str:
    return f"""
    SELECT pickup_datetime, dropoff_datetime, pulocationid AS pickup_location_id,
           dolocationid AS dropoff_location_id, fare_amount, total_amount, service_type AS taxi_type,
           payment_type, payment_type_name
    FROM ({TAXI_TRIPS_SQL}) LEFT JOIN payment_lookup ON payment_type = payment_type_id
    WHERE {file_filter} AND file_month >= '{start}' AND file_month < '{end}'
      AND pickup_datetime >= '{start}' AND pickup_datetime < '{end}'
    QUALIFY row_number() OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, pulocationid, dolocationid, fare_amount
        ORDER BY service_rank, file_month, row_no) = 1
    """


def _report_sql(staging_sql: str) -> str:
    return f"""
    SELECT pickup_datetime::DATE AS trip_date, taxi_type, coalesce(payment_type_name, 'unknown') AS payment_type,
           count(*) AS trip_count, sum(coalesce(fare_amount, 0)) AS total_fare,
           avg(coalesce(fare_amount, 0)) AS avg_fare
    FROM ({staging_sql}) GROUP BY 1, 2, 3
    """


STAGE_TRIPS_DEDUP_SQL = _staging_sql("true", "2019-01-01", "2025-11-30")
DAILY_FARE_REPORT_SQL = _report_sql(STAGE_TRIPS_DEDUP_SQL)

FARE_REPORT_CHECKS_SQL = f"""
WITH staging AS ({STAGE_TRIPS_DEDUP_SQL}), report AS ({_report_sql("FROM staging")})
SELECT *, failures = 0 AS passed FROM (
    {LOOKUP_CHECKS_SQL}
    UNION ALL SELECT 'staging', 'pickup_datetime', 'not_null', count(*), count(*) - count(pickup_datetime) FROM staging
    UNION ALL SELECT 'staging', '*', 'row_count_positive', count(*), (count(*) = 0)::BIGINT FROM staging
    UNION ALL SELECT 'report', 'trip_count', 'non_negative', count(*), count(*) FILTER (trip_count < 0) FROM report
)
"""

LAYER_COUNT_RECONCILIATION_SQL = f"""
WITH one_month AS ({_staging_sql("service_type = 'yellow'", "2022-01-01", "2022-02-01")}),
two_months AS ({_staging_sql("service_type = 'yellow'", "2022-01-01", "2022-03-01")}),
files AS (
    SELECT count(*) FILTER (file_month = '2022-01-01') AS january,
           count(*) FILTER (file_month = '2022-02-01') AS february
    FROM yellow_trips
)
SELECT unnest([1, 2, 3]) AS run_no, 'ingestion' AS layer,
       unnest([january, 2 * january, 3 * january + february]) AS row_count FROM files
UNION ALL SELECT unnest([1, 2]), 'staging', count(*) FROM one_month
UNION ALL SELECT unnest([1, 2]), 'report', count(*) FROM ({_report_sql("FROM one_month")})
UNION ALL SELECT 3, 'staging', count(*) FROM two_months
UNION ALL SELECT 3, 'report', count(*) FROM ({_report_sql("FROM two_months")})
"""
