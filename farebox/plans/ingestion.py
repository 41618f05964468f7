"""Append monthly trip files to ingestion tables. Deduplication is left to the staging layer."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.times import truncate_to_month
from farebox.layouts import DELIVERED_TRIP_SCHEMA, TAXI_SERVICES
from farebox.operators.frames import (
    conform_to_schema,
    create_empty_df,
    create_local_df,
    union_all,
    union_with_label,
)
from farebox.operators.ordering import with_global_index
from farebox.periods import Period
from farebox.sinks.tables import AppendOnlyTable
from farebox.sources.monthly import MonthlySource, file_name
from farebox.sources.tables import TAXI_TRIPS_SQL, read_services
from farebox.workspace import new_output_path

FULL_HISTORY = Period.between("2019-01-01", "2025-11-30")
EARLY_2022 = Period.between("2022-01-01", "2022-03-01")

INGESTED_TRIP_SCHEMA = {
    "taxi_type": "string",
    "row_no": "bigint",
    "vendorid": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "ehail_fee": "double",
    "trip_type": "int",
    "source_file": "string",
    "extracted_at": "string",
}

NUMBERED_TRIP_SCHEMA = {
    name: data_type
    for name, data_type in DELIVERED_TRIP_SCHEMA.items()
    if name != "run_id"
}


def open_whole_files_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the target table for ``ingest_whole_files``."""
    return AppendOnlyTable(spark, path, INGESTED_TRIP_SCHEMA, "pickup_datetime")


def open_numbered_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the target table for ``ingest_with_trip_ids``."""
    return AppendOnlyTable(spark, path, NUMBERED_TRIP_SCHEMA, "pickup_datetime")


def ingest_whole_files(
    source: MonthlySource,
    table: AppendOnlyTable,
    period: Period,
    services: Sequence[str] = TAXI_SERVICES,
) -> None:
    """Append all rows from the files that overlap ``period``, adding the source file and extraction timestamp.

    Unpublished months are logged and skipped. Files without a pickup time fail the run. Columns that are not
    yet in the table schema are written too, and become visible once they are added to it.
    """
    trips_by_service = source.read(table.spark, services, period, skip_missing=True)
    if not trips_by_service:
        return
    audit_columns = {
        "source_file": file_name("taxi_type", "file_month"),
        "extracted_at": F.lit(datetime.now(UTC).isoformat()),
    }
    trips = (
        union_with_label("taxi_type", trips_by_service)
        .withColumns(audit_columns)
        .drop("file_month")
    )
    new_columns = dict(trips.drop(*table.layout).dtypes)
    replace(table, layout={**table.layout, **new_columns}).append(trips)


def ingest_with_trip_ids(
    source: MonthlySource,
    table: AppendOnlyTable,
    period: Period,
    services: Sequence[str] = TAXI_SERVICES,
) -> DataFrame:
    """Assign sequential trip IDs, append the trips picked up within ``period``, and return the appended rows.

    ``trip_id`` is the row's index across the period's files, ordered by service and month, so it is only unique
    within a run. A missing file would shift all subsequent IDs, so it fails the run before anything is written.
    """
    trips_by_service = source.read(table.spark, services, period, skip_missing=False)
    if not trips_by_service:
        return create_empty_df(table.spark, table.layout)
    all_trips = union_all(
        trips.withColumns(
            {"taxi_type": F.lit(service), "service_no": F.lit(service_index)}
        )
        for service_index, (service, trips) in enumerate(trips_by_service.items())
    )
    indexed_trips = with_global_index(
        all_trips, "trip_id", files=["service_no", "file_month"], order="row_no"
    )
    trips = conform_to_schema(
        indexed_trips.withColumnRenamed("payment_type", "payment_type_id"),
        NUMBERED_TRIP_SCHEMA,
    )
    return table.read_load(table.append(trips.filter(period.holds("pickup_datetime"))))


def compute_file_coverage(
    trips: DataFrame, period: Period, services: Sequence[str] = TAXI_SERVICES
) -> DataFrame:
    """List a period's expected files with counts of all rows and of rows whose pickup is not in the file's month."""
    file_key_schema = {"taxi_type": "string", "file_month": "date"}
    expected_files = [
        (service, month) for service in services for month in period.months()
    ]
    is_month_mismatch = ~truncate_to_month("pickup_datetime").eqNullSafe(
        F.col("file_month")
    )
    period_trips = trips.filter(period.widened("month").holds("file_month"))
    counts = period_trips.groupBy(*file_key_schema).agg(
        F.count("*").alias("rows"), F.count_if(is_month_mismatch).alias("strays")
    )
    coverage = create_local_df(
        trips.sparkSession, expected_files, file_key_schema
    ).join(counts, list(file_key_schema), "left")
    return coverage.select(
        *file_key_schema,
        file_name(*file_key_schema).alias("source_file"),
        F.isnotnull("rows").alias("present"),
        F.zeroifnull("rows").alias("row_count"),
        F.zeroifnull("strays").alias("stray_rows"),
    )


def ingest_monthly_trips(
    spark: SparkSession, data_dir: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Ingest all rows from a period's yellow and green files into a new table and return it."""
    table = open_whole_files_table(spark, new_output_path(spark, "ingestion"))
    ingest_whole_files(MonthlySource.in_data_folder(data_dir), table, period)
    return table.read()


def ingest_numbered_trips(
    spark: SparkSession, data_dir: str, period: Period = EARLY_2022
) -> DataFrame:
    """Ingest a period's yellow and green trips with sequential IDs into a new table and return it."""
    table = open_numbered_table(spark, new_output_path(spark, "ingestion"))
    return ingest_with_trip_ids(MonthlySource.in_data_folder(data_dir), table, period)


def month_file_coverage(
    spark: SparkSession, data_dir: str, period: Period = FULL_HISTORY
) -> DataFrame:
    """Report which monthly files of a backfill period are present, and how many rows fall outside their month."""
    return compute_file_coverage(
        read_services(spark, data_dir).withColumnRenamed("service_type", "taxi_type"),
        period,
    )


# The ingested rows, excluding ``extracted_at`` because it changes on every run.
INGESTED_ROWS_SQL = f"""
SELECT * EXCLUDE (file_month, service_rank)
         RENAME (service_type AS taxi_type, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id),
       service_type || strftime(file_month, '_tripdata_%Y-%m.parquet') AS source_file
FROM ({TAXI_TRIPS_SQL}) WHERE file_month BETWEEN '2019-01-01' AND '2025-11-01'
"""

INGEST_NUMBERED_TRIPS_SQL = f"""
SELECT row_number() OVER (ORDER BY service_rank, file_month, row_no) - 1 AS trip_id,
       pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       service_type AS taxi_type, payment_type AS payment_type_id
FROM ({TAXI_TRIPS_SQL}) WHERE file_month IN ('2022-01-01', '2022-02-01')
QUALIFY pickup_datetime >= '2022-01-01' AND pickup_datetime < '2022-03-01'
"""

MONTH_FILE_COVERAGE_SQL = f"""
SELECT taxi_type, needed.file_month,
       taxi_type || strftime(needed.file_month, '_tripdata_%Y-%m.parquet') AS source_file,
       count(row_no) > 0 AS present, count(row_no) AS row_count,
       count(row_no) FILTER (date_trunc('month', pickup_datetime) IS DISTINCT FROM needed.file_month) AS stray_rows
FROM (SELECT unnest(['yellow', 'green']) AS taxi_type, range::DATE AS file_month
      FROM range(DATE '2019-01-01', DATE '2025-11-30', INTERVAL 1 MONTH)) AS needed
LEFT JOIN ({TAXI_TRIPS_SQL}) AS trips ON taxi_type = service_type AND needed.file_month = trips.file_month
GROUP BY taxi_type, needed.file_month
"""
