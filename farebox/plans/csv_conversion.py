"""Convert raw monthly CSV files into typed, evenly sized Parquet files.

Fields are mapped by position and the header is ignored. No data line is dropped: an unparsable field
becomes null. Rows are partitioned by their source file's service and month, never by pickup time.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.functions.money import exact_sum
from farebox.functions.names import COLUMN_ALIASES
from farebox.layouts import (
    GREEN_CSV_SCHEMA,
    HIGH_VOLUME_CSV_SCHEMA,
    MONTHLY_CSV_SCHEMAS,
    TAXI_SERVICES,
    YELLOW_CSV_SCHEMA,
    Schema,
)
from farebox.operators.frames import conform_to_schema, create_local_df, union_all
from farebox.periods import Period
from farebox.sinks.files import (
    repartition_evenly,
    list_partition_values,
    read_partitions,
    overwrite_partitions,
    require_safe_overwrite,
    build_partition_path,
)
from farebox.sources.csv_lines import (
    parse_lines,
    build_parsed_lines_sql,
    read_monthly_lines,
)
from farebox.sources.tables import table_path
from farebox.workspace import new_output_path, scratch

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("service", "file_year", "file_month_no")
TAXI_FILES_PER_MONTH = 4
HIGH_VOLUME_FILES_PER_MONTH = 24

_TIMESTAMP_RENAMES = {
    alias: name
    for name in ("pickup_datetime", "dropoff_datetime")
    for alias in COLUMN_ALIASES[name]
}


def convert_files(
    spark: SparkSession,
    source: str,
    output: str,
    services: Sequence[str] = ("green", "yellow"),
    period: Period | None = None,
    *,
    files: int | None = TAXI_FILES_PER_MONTH,
    compression: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write one partition of ``files`` Parquet files per service, year and month, and return the written rows.

    ``source`` is a directory tree of plain or gzip CSV files, or a table of their lines. Only files for the selected
    services and months are read, and a single job converts them all. If any target partition already exists, nothing
    is written unless ``overwrite`` is set. Files in all other partitions are left untouched.
    """
    with scratch(spark) as scratch_space:
        lines_df = read_monthly_lines(
            spark, source, scratch_space, services, period
        ).filter("line_no <> 1")
        dated_lines_df = lines_df.withColumns(
            {"file_year": F.year("file_month"), "file_month_no": F.month("file_month")}
        )
        partition_values = list_partition_values(dated_lines_df, PARTITION_COLUMNS)
        partition_paths = [
            build_partition_path(output, PARTITION_COLUMNS, value)
            for value in partition_values
        ]
        existing_paths = (
            [path for path in partition_paths if storage.exists(spark, path)]
            if storage.exists(spark, output)
            else []
        )
        if existing_paths and not overwrite:
            raise FileExistsError(
                f"Output already exists and is left as it is: {', '.join(existing_paths)}"
            )
        for path in existing_paths:
            require_safe_overwrite(lines_df, path)
        trips_df = union_all(
            parse_lines(
                dated_lines_df.filter(F.col("service") == service),
                MONTHLY_CSV_SCHEMAS[service],
            ).withColumnsRenamed(_TIMESTAMP_RENAMES)
            for service in services
        )
        repartitioned_df = repartition_evenly(
            trips_df,
            PARTITION_COLUMNS,
            partition_values,
            files,
            identity=["file_name", "line_no"],
        )
        overwrite_partitions(
            conform_to_schema(repartitioned_df, get_output_schema(services)),
            output,
            PARTITION_COLUMNS,
            compression,
        )
    return read_partitions(spark, output, partition_paths, get_output_schema(services))


def get_output_schema(services: Sequence[str]) -> Schema:
    """Return the output schema. Both taxi services share one schema, regardless of which is converted first."""
    schema_services = [
        *(("green", "yellow") if set(services) & set(TAXI_SERVICES) else ()),
        *services,
    ]
    data_schema = {
        _TIMESTAMP_RENAMES.get(name, name): data_type
        for service in schema_services
        for name, data_type in MONTHLY_CSV_SCHEMAS[service].items()
    }
    return dict(zip(PARTITION_COLUMNS, ("string", "int", "int"))) | data_schema


def csv_conversion_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five conversions into one dataset and return statistics per partition.

    One run overwrites a month, and another is rejected because its partition already exists.
    """
    source = table_path(data_dir, "trip_csv_lines")
    output = new_output_path(spark, "trips")
    runs = [
        ("green", None, False),
        ("yellow", Period.between(date.min, "2021-01-01"), False),
        ("yellow", Period.since(date(2021, 1, 1)), False),
        ("green", Period.between("2020-01-01", "2020-02-01"), True),
        ("yellow", Period.between("2021-01-01", "2021-02-01"), False),
    ]
    schema = get_output_schema(TAXI_SERVICES)
    first_run_by_file = {}
    for run_no, (service, period, overwrite) in enumerate(runs, start=1):
        try:
            convert_files(spark, source, output, [service], period, overwrite=overwrite)
        except FileExistsError as error:
            log.warning("Run %d was refused. %s", run_no, error)
        for path in read_partitions(spark, output, [output], schema).inputFiles():
            first_run_by_file.setdefault(path.rpartition("/")[2], run_no)
    file_runs_df = create_local_df(
        spark, list(first_run_by_file.items()), {"file_name": "string", "run": "int"}
    )
    trips_df = read_partitions(spark, output, [output], schema).select(
        "*", "_metadata.file_name"
    )
    return (
        trips_df.join(file_runs_df, "file_name")
        .groupBy("service", _file_month())
        .agg(
            F.max("run").alias("written_in_run"),
            F.count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            exact_sum("total_amount").alias("total_amount"),
        )
    )


def _file_month() -> Column:
    return F.make_date("file_year", "file_month_no", F.lit(1)).alias("file_month")


def taxi_csv_to_parquet(
    spark: SparkSession, data_dir: str, files: int | None = TAXI_FILES_PER_MONTH
) -> DataFrame:
    """Convert all yellow and green CSV files and return the written trips."""
    return convert_files(
        spark,
        table_path(data_dir, "trip_csv_lines"),
        new_output_path(spark, "trips"),
        files=files,
    )


def fhvhv_csv_to_parquet(
    spark: SparkSession,
    data_dir: str,
    files: int | None = HIGH_VOLUME_FILES_PER_MONTH,
    compression: str | None = None,
) -> DataFrame:
    """Convert all high-volume for-hire CSV files and return the written trips with their source file's month."""
    source = table_path(data_dir, "trip_csv_lines")
    output = new_output_path(spark, "trips")
    trips_df = convert_files(
        spark, source, output, ["fhvhv"], files=files, compression=compression
    )
    return trips_df.select(_file_month(), *HIGH_VOLUME_CSV_SCHEMA)


TAXI_CSV_TO_PARQUET_SQL = f"""
SELECT year(file_month)::INT AS file_year, month(file_month)::INT AS file_month_no,
       * EXCLUDE (file_name, line_no, line_text, file_month, fields, bad)
FROM (
    SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
    FROM ({build_parsed_lines_sql("trip_csv_lines", YELLOW_CSV_SCHEMA)}) WHERE service = 'yellow'
    UNION ALL BY NAME
    SELECT * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
    FROM ({build_parsed_lines_sql("trip_csv_lines", GREEN_CSV_SCHEMA)}) WHERE service = 'green'
)
"""

CSV_CONVERSION_BY_MONTH_SQL = f"""
SELECT service, make_date(file_year, file_month_no, 1) AS file_month,
       if(service = 'green', if(file_month = '2020-01-01', 4, 1), if(file_year < 2021, 2, 3)) AS written_in_run,
       count(*) AS row_count, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       sum(total_amount) AS total_amount
FROM ({TAXI_CSV_TO_PARQUET_SQL}) GROUP BY service, file_year, file_month_no
"""

FHVHV_CSV_TO_PARQUET_SQL = f"""
SELECT file_month, {", ".join(HIGH_VOLUME_CSV_SCHEMA)}
FROM ({build_parsed_lines_sql("trip_csv_lines", HIGH_VOLUME_CSV_SCHEMA)}) WHERE service = 'fhvhv'
"""
