"""Monthly revenue report: fare components aggregated by pickup zone, month and service."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import exact_sum
from farebox.functions.times import truncate_to_month
from farebox.operators.frames import (
    conform_to_schema,
    create_empty_df,
    union_with_label,
)
from farebox.periods import Period
from farebox.sinks.catalog import create_unique_database, replace_table
from farebox.sinks.files import write_single_file
from farebox.sources.monthly import MonthlySource, read_matching
from farebox.sources.tables import TAXI_TRIPS_SQL, table_path
from farebox.workspace import new_output_path

# Maps each summed report column (without the "revenue_monthly_" prefix) to its source trip column.
_SUM_COLUMNS = {
    "fare": "fare_amount",
    "extra": "extra",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge": "improvement_surcharge",
    "total_amount": "total_amount",
    "congestion_surcharge": "congestion_surcharge",
}
_AVG_COLUMNS = ("passenger_count", "trip_distance")
_INPUT_SCHEMA = {
    "pickup_datetime": "timestamp_ntz",
    "pickup_location_id": "bigint",
    **dict.fromkeys([*_SUM_COLUMNS.values(), *_AVG_COLUMNS], "double"),
}


def summarize_revenue(trips_by_service: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate each service's trips into the revenue report. Inputs must use the canonical column names."""
    grouped = union_with_label("service_type", trips_by_service).groupBy(
        F.col("pickup_location_id").alias("revenue_zone"),
        truncate_to_month("pickup_datetime")
        .cast("timestamp_ntz")
        .alias("revenue_month"),
        "service_type",
    )
    return grouped.agg(
        *[
            exact_sum(column).alias(f"revenue_monthly_{name}")
            for name, column in _SUM_COLUMNS.items()
        ],
        *[
            F.try_divide(exact_sum(name), F.count(name)).alias(f"avg_monthly_{name}")
            for name in _AVG_COLUMNS
        ],
    )


def write_report(
    spark: SparkSession, green_path: str, yellow_path: str, output_path: str
) -> DataFrame:
    """Overwrite ``output_path`` with the report as a single Parquet file. Inputs may be globs like ``green/*/*``."""
    input_paths = {"green": green_path, "yellow": yellow_path}
    trips_by_service = {
        service: read_matching(spark, pattern, _INPUT_SCHEMA)
        for service, pattern in input_paths.items()
    }
    return write_single_file(summarize_revenue(trips_by_service), output_path)


def export_report(
    spark: SparkSession,
    green_source: MonthlySource,
    yellow_source: MonthlySource,
    year: int,
    table_name: str,
    connector: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the report for one year's monthly files to a warehouse table and return that table.

    Only that year's files are read. All their trips are included, even those with a pickup in another year.
    """
    trips_by_service = {}
    for service, source in {"green": green_source, "yellow": yellow_source}.items():
        source_dfs = source.read(spark, [service], Period.year(year), skip_missing=True)
        trips_by_service[service] = (
            conform_to_schema(source_dfs[service], _INPUT_SCHEMA)
            if source_dfs
            else create_empty_df(spark, _INPUT_SCHEMA)
        )
    return replace_table(
        summarize_revenue(trips_by_service), table_name, connector, options
    )


def monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revenue report for all green and yellow trips to a single file and return it."""
    green_path = table_path(data_dir, "green_trips")
    yellow_path = table_path(data_dir, "yellow_trips")
    return write_report(
        spark, green_path, yellow_path, new_output_path(spark, "revenue-report")
    )


def revenue_report_to_warehouse(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Write the revenue report for one year's files to a catalog table and return that table."""
    source = MonthlySource.in_data_folder(data_dir)
    return export_report(
        spark,
        source,
        source,
        year,
        f"{create_unique_database(spark, 'reports')}.revenue_{year}",
    )


def _build_report_sql(file_predicate: str) -> str:
    sum_exprs = ", ".join(
        f"sum({column}) AS revenue_monthly_{name}"
        for name, column in _SUM_COLUMNS.items()
    )
    return f"""
    SELECT pulocationid AS revenue_zone, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
           service_type, {sum_exprs}, avg(passenger_count) AS avg_monthly_passenger_count,
           avg(trip_distance) AS avg_monthly_trip_distance
    FROM ({TAXI_TRIPS_SQL}) WHERE {file_predicate} GROUP BY ALL
    """


MONTHLY_REVENUE_REPORT_SQL = _build_report_sql("true")
REVENUE_REPORT_TO_WAREHOUSE_SQL = _build_report_sql("year(file_month) = 2020")
