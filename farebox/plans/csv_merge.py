"""Load monthly CSV files idempotently into one table per service, so reruns and redeliveries add no rows.

Trips have no natural key, so a hash of their main columns serves as the merge key. A file with any
malformed line is rejected entirely. Each run merges all its files at once, with the same result as
loading them one by one in file name order.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.concurrency import run_concurrently
from farebox.functions.keys import row_hash
from farebox.layouts import MONTHLY_CSV_SCHEMAS, TAXI_SERVICES, Schema
from farebox.operators.frames import union_all
from farebox.periods import Period
from farebox.sinks.files import write_parquet
from farebox.sinks.tables import AppendOnlyTable
from farebox.sources.csv_lines import (
    filter_accepted_lines,
    compute_file_statuses,
    log_rejected_files,
    build_parsed_lines_sql,
    read_monthly_lines,
    validate_lines,
)
from farebox.sources.tables import table_path
from farebox.workspace import new_output_path, scratch

_STRING_CODE_COLUMNS = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")


def get_file_schema(service: str) -> Schema:
    """Return the service's CSV schema, with the vendor, rate code and location IDs kept as strings."""
    return {
        **MONTHLY_CSV_SCHEMAS[service],
        **dict.fromkeys(_STRING_CODE_COLUMNS, "string"),
    }


def _get_timestamp_columns(service: str) -> list[str]:
    return [
        name
        for name, data_type in MONTHLY_CSV_SCHEMAS[service].items()
        if data_type == "timestamp_ntz"
    ]


def open_target_table(
    spark: SparkSession, base_path: str, service: str
) -> AppendOnlyTable:
    """Open a service's target table under ``base_path``. The first load creates it.

    The hash can't distinguish a row with only a pickup time from one with only a dropoff time, so the table is
    partitioned by the first non-null timestamp. This keeps rows with the same hash in the same partition.
    """
    schema = {
        "unique_row_id": "string",
        "filename": "string",
        **get_file_schema(service),
    }
    partition_time_expr = f"coalesce({', '.join(_get_timestamp_columns(service))})"
    return AppendOnlyTable(
        spark, f"{base_path}/{service}_tripdata", schema, partition_time_expr
    )


def merge_files(
    spark: SparkSession,
    source: str,
    base_path: str,
    service: str,
    period: Period | None = None,
) -> DataFrame:
    """Merge a service's files, optionally limited to ``period``, into its target table and return a per-file report.

    ``source`` is a directory tree of plain or gzip CSV files, or a table of their lines. ``rows_inserted`` counts a
    file's rows in the target table regardless of which run inserted them, so a rerun returns the same report.
    """
    schema = get_file_schema(service)
    hash_columns = [
        "vendorid",
        *_get_timestamp_columns(service),
        "pulocationid",
        "dolocationid",
        "fare_amount",
        "trip_distance",
    ]
    row_id = row_hash({name: schema[name] for name in hash_columns})
    run_log_path = f"{base_path}/{service}_runs/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    with scratch(spark) as scratch_space:
        lines_df = read_monthly_lines(spark, source, scratch_space, [service], period)
        validated_df = scratch_space.keep(
            validate_lines(lines_df, schema).withColumn("unique_row_id", row_id)
        )
        file_status_df = write_parquet(
            compute_file_statuses(lines_df, validated_df, max_bad_lines=0), run_log_path
        )
        accepted_df = filter_accepted_lines(
            validated_df, file_status_df, scratch_space
        ).withColumnRenamed("file_name", "filename")
        stored_df = open_target_table(spark, base_path, service).insert_new(
            accepted_df, key="unique_row_id", delivery="filename"
        )
    log_rejected_files(file_status_df, run_log_path)
    report_df = file_status_df.join(
        stored_df.groupBy(F.col("filename").alias("file_name")).count(),
        "file_name",
        "left",
    )
    rows_inserted = F.zeroifnull("count").alias("rows_inserted")
    return report_df.select(
        "file_name", "service", "file_month", "status", "data_lines", rows_inserted
    )


def backfill(
    spark: SparkSession,
    source: str,
    base_path: str,
    services: Sequence[str],
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Merge an inclusive range of months and return a per-file report. Rerun it to recover from an interruption."""
    period = Period.spanning(first_month, last_month, "month")
    reports = run_concurrently(
        spark,
        services,
        lambda service: merge_files(spark, source, base_path, service, period),
    )
    return union_all(reports.values())


def load_month(
    spark: SparkSession,
    source: str,
    base_path: str,
    service: str,
    year: int,
    month: int,
) -> DataFrame:
    """Merge the files for one service and month and return a per-file report."""
    return backfill(
        spark, source, base_path, [service], date(year, month, 1), date(year, month, 1)
    )


def yellow_csv_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all yellow CSV files into a new target table by row hash and return that table."""
    return _load_all_files(spark, data_dir, "yellow")


def green_csv_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all green CSV files into a new target table by row hash and return that table."""
    return _load_all_files(spark, data_dir, "green")


def _load_all_files(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    base_path = new_output_path(spark, "csv-merge")
    merge_files(spark, table_path(data_dir, "trip_csv_lines"), base_path, service)
    return open_target_table(spark, base_path, service).read()


def csv_backfill_restart(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2021, 1, 1),
    last_month: date = date(2021, 7, 1),
) -> DataFrame:
    """Load all months before ``first_month``, then backfill the range and return its per-file report."""
    source = table_path(data_dir, "trip_csv_lines")
    base_path = new_output_path(spark, "csv-merge")
    prior_period = Period.between(date.min, first_month)
    run_concurrently(
        spark,
        TAXI_SERVICES,
        lambda service: merge_files(spark, source, base_path, service, prior_period),
    )
    return backfill(spark, source, base_path, TAXI_SERVICES, first_month, last_month)


def _service_lines_sql(service: str) -> str:
    return build_parsed_lines_sql(
        f"(FROM trip_csv_lines WHERE service = '{service}')", get_file_schema(service)
    )


def _target_sql(
    service: str, load_order: str = "file_name", file_filter: str = "true"
) -> str:
    pickup_column, dropoff_column = _get_timestamp_columns(service)
    return f"""
    WITH lines AS ({_service_lines_sql(service)})
    SELECT md5(concat(vendorid, {pickup_column}, {dropoff_column}, pulocationid, dolocationid,
                      rtrim(rtrim(fare_amount::DECIMAL(28, 8)::VARCHAR, '0'), '.'),
                      rtrim(rtrim(trip_distance::DECIMAL(28, 8)::VARCHAR, '0'), '.'))) AS unique_row_id,
           file_name AS filename, {", ".join(get_file_schema(service))}
    FROM lines WHERE {file_filter} AND file_name NOT IN (SELECT file_name FROM lines WHERE bad)
    QUALIFY rank() OVER (PARTITION BY unique_row_id ORDER BY {load_order}) = 1
    """


def _backfill_sql(service: str) -> str:
    target_sql = _target_sql(
        service, "file_month >= '2021-01-01', file_name", "file_month < '2021-08-01'"
    )
    return f"""
    SELECT file_name, service, file_month,
           if(file_name IN (SELECT file_name FROM ({_service_lines_sql(service)}) WHERE bad),
              'rejected', 'loaded') AS status,
           count(*) FILTER (line_no > 1) AS data_lines, coalesce(max(in_target), 0) AS rows_inserted
    FROM trip_csv_lines
    LEFT JOIN (SELECT filename, count(*) AS in_target FROM ({target_sql}) GROUP BY ALL) ON filename = file_name
    WHERE service = '{service}' AND file_month BETWEEN '2021-01-01' AND '2021-07-01'
    GROUP BY file_name, service, file_month
    """


YELLOW_CSV_MERGE_LOAD_SQL = _target_sql("yellow")
GREEN_CSV_MERGE_LOAD_SQL = _target_sql("green")
CSV_BACKFILL_RESTART_SQL = (
    f"({_backfill_sql('yellow')}) UNION ALL ({_backfill_sql('green')})"
)
