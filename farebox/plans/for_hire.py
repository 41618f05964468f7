"""Load for-hire trips from concatenated CSV files.

These files contain repeated headers and some malformed lines. A few malformed lines are dropped, but many
indicate a problem with the file itself, so a file that exceeds the bad-line threshold is rejected entirely.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.layouts import FOR_HIRE_CSV_SCHEMA
from farebox.operators.frames import with_canonical_names
from farebox.sinks.files import write_parquet
from farebox.sources.csv_lines import (
    filter_accepted_lines,
    compute_file_statuses,
    log_rejected_files,
    build_parsed_lines_sql,
    read_lines,
    validate_lines,
)
from farebox.sources.tables import table_path
from farebox.workspace import new_output_path, scratch

MAX_BAD_LINES = 100


class RawLoadResult(NamedTuple):
    """The raw trips and per-file load statuses written by ``load_raw``."""

    trips: DataFrame
    verdicts: DataFrame

    def report(self) -> DataFrame:
        """Return line counts and load status per file, with ``rows_loaded`` counted from the written table."""
        loaded_counts = self.trips.groupBy("file_name").count()
        return self.verdicts.join(loaded_counts, "file_name", "left").select(
            "file_name",
            "data_lines",
            "bad_lines",
            F.zeroifnull("count").alias("rows_loaded"),
            "status",
        )


def load_raw(
    lines: DataFrame, folder: str, max_bad_lines: int = MAX_BAD_LINES
) -> RawLoadResult:
    """Overwrite the raw table under ``folder`` with the valid lines of files within the bad-line threshold."""
    validated = validate_lines(lines, FOR_HIRE_CSV_SCHEMA)
    statuses_path = f"{folder}/raw_fhv_files"
    file_statuses = write_parquet(
        compute_file_statuses(lines, validated, max_bad_lines), statuses_path
    )
    log_rejected_files(file_statuses, statuses_path)
    with scratch(lines.sparkSession) as scratch_space:
        trips = filter_accepted_lines(validated, file_statuses, scratch_space).select(
            "file_name", *FOR_HIRE_CSV_SCHEMA
        )
        return RawLoadResult(write_parquet(trips, f"{folder}/raw_fhv"), file_statuses)


def stage_for_hire(raw_trips: DataFrame) -> DataFrame:
    """Apply canonical column names and drop trips with a null dispatching base."""
    return with_canonical_names(raw_trips.select(*FOR_HIRE_CSV_SCHEMA)).filter(
        "dispatching_base_num IS NOT NULL"
    )


def build_staging(raw_trips: DataFrame, folder: str) -> DataFrame:
    """Create or replace the staging table under ``folder``."""
    return write_parquet(stage_for_hire(raw_trips), f"{folder}/stg_fhv_trips")


def fhv_tolerant_load(
    spark: SparkSession, data_dir: str, max_bad_lines: int = MAX_BAD_LINES
) -> DataFrame:
    """Load the for-hire files and report data lines, bad lines, loaded rows and status per file."""
    return load_raw(
        _read_fhv_lines(spark, data_dir),
        new_output_path(spark, "for-hire"),
        max_bad_lines,
    ).report()


def stg_fhv_trips(
    spark: SparkSession, data_dir: str, max_bad_lines: int = MAX_BAD_LINES
) -> DataFrame:
    """Load the for-hire files and build the staging table from trips with a non-null dispatching base."""
    folder = new_output_path(spark, "for-hire")
    return build_staging(
        load_raw(_read_fhv_lines(spark, data_dir), folder, max_bad_lines).trips, folder
    )


def fhv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line that counts toward a file's bad-line threshold, with the field that failed validation."""
    validated = validate_lines(_read_fhv_lines(spark, data_dir), FOR_HIRE_CSV_SCHEMA)
    return validated.filter("defect IS NOT NULL").select(
        "file_name", "line_no", "defect"
    )


def _read_fhv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "fhv_csv_lines"))


_PARSED_LINES_SQL = build_parsed_lines_sql("fhv_csv_lines", FOR_HIRE_CSV_SCHEMA)

LOADED_LINES_SQL = f"""
SELECT * FROM ({_PARSED_LINES_SQL}) QUALIFY NOT bad AND sum(bad::INT) OVER (PARTITION BY file_name) <= 100
"""

FHV_TOLERANT_LOAD_SQL = f"""
SELECT file_name, count(line_no) AS data_lines, count(*) FILTER (bad) AS bad_lines,
       if(bad_lines <= 100, data_lines - bad_lines, 0) AS rows_loaded,
       if(bad_lines <= 100, 'loaded', 'rejected') AS status
FROM (SELECT DISTINCT file_name FROM fhv_csv_lines) LEFT JOIN ({_PARSED_LINES_SQL}) USING (file_name)
GROUP BY file_name
"""

STG_FHV_TRIPS_SQL = f"""
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id, sr_flag, affiliated_base_number
FROM ({LOADED_LINES_SQL}) WHERE dispatching_base_num IS NOT NULL
"""

FHV_BAD_LINES_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN len(fields) <> 7 THEN 'field_count'
            WHEN pickup_datetime IS NULL AND fields[2] <> '' THEN 'pickup_datetime'
            WHEN dropoff_datetime IS NULL AND fields[3] <> '' THEN 'dropoff_datetime'
            WHEN pulocationid IS NULL AND fields[4] <> '' THEN 'pulocationid'
            WHEN dolocationid IS NULL AND fields[5] <> '' THEN 'dolocationid'
            ELSE 'sr_flag' END AS defect
FROM ({_PARSED_LINES_SQL}) WHERE bad
"""
