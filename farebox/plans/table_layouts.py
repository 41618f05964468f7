"""Trip storage layouts for different read patterns: external, native, partitioned, or evenly sized files."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox import storage
from farebox.layouts import RAW_TABLE_SCHEMAS, Schema
from farebox.operators.frames import union_with_label
from farebox.periods import Period
from farebox.sinks.catalog import (
    create_external_table,
    create_unique_database,
    replace_table,
)
from farebox.sinks.dataset import Dataset
from farebox.sinks.files import (
    repartition_evenly,
    compute_file_stats,
    list_partition_values,
    read_partitions,
    overwrite_partitions,
    build_partition_path,
)
from farebox.sinks.tables import MutableTable
from farebox.sources.tables import read_table
from farebox.workspace import new_output_path

log = logging.getLogger(__name__)

DROPOFF_COLUMN = "tpep_dropoff_datetime"


def set_up_tables(
    spark: SparkSession,
    name: str,
    uri: str,
    patterns: Sequence[str],
    fallback_schema: Schema,
) -> dict[str, DataFrame]:
    """Register the matching files as the table ``<name>_external`` and copy it to the native table ``name``."""
    external_df = create_external_table(
        spark, f"{name}_external", uri, patterns, fallback_schema
    )
    return {"external": external_df, "native": replace_table(external_df, name)}


def create_raw_tables(dataset: Dataset, name: str, patterns: Sequence[str]) -> None:
    """Register the matching files, if any, as ``external_<name>`` and copy it to the native table ``name``."""
    if storage.glob_visible_paths(dataset.spark, patterns):
        dataset.replace_native(
            name, dataset.replace_external(f"external_{name}", patterns)
        )
    else:
        log.warning(
            "No tables were made for %s, because nothing matches %s",
            name,
            ", ".join(patterns),
        )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct pickup locations and zero-fare trips in each table, for comparing copies."""
    metrics = [
        F.count("*").alias("row_count"),
        F.count_distinct("pulocationid").alias("distinct_pulocation_ids"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"),
    ]
    return union_with_label(
        "table_kind",
        {table_kind: trips.agg(*metrics) for table_kind, trips in tables.items()},
    )


def preview(spark: SparkSession, name: str, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of a catalog table or view, with all columns and a ``preview_no``."""
    return preview_with_row_numbers(spark.table(name), num_rows)


def preview_with_row_numbers(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Preview a DataFrame. Each task stops reading after ``num_rows`` rows, and only the returned rows are numbered."""
    return df.limit(num_rows).select(
        F.row_number().over(Window.orderBy(F.lit(0))).alias("preview_no"), "*"
    )


def partition_by_dropoff(trips: DataFrame, path: str) -> MutableTable:
    """Create or replace a copy of the trips, partitioned by dropoff date and sorted by vendor within each file."""
    table = MutableTable(
        trips.sparkSession, path, dict(trips.dtypes), DROPOFF_COLUMN, "day"
    )
    table.rebuild(trips, cluster_by=["vendorid"])
    return table


def rebalance_months(
    trips: DataFrame, path: str, num_files: int | None = 4
) -> DataFrame:
    """Overwrite each ``file_month`` partition in ``trips`` with evenly sized files and return their file stats.

    Other partitions are left unchanged.
    """
    partition_cols = ["file_month"]
    months = list_partition_values(trips, partition_cols)
    overwrite_partitions(
        repartition_evenly(
            trips, partition_cols, months, num_files, identity=["row_no"]
        ),
        path,
        partition_cols,
    )
    partition_paths = [
        build_partition_path(path, partition_cols, month) for month in months
    ]
    return compute_file_stats(
        read_partitions(trips.sparkSession, path, partition_paths, dict(trips.dtypes)),
        partition_cols,
    )


def partitioned_trip_table(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Partition one year's yellow trip files by dropoff date and count the stored trips per date and vendor."""
    table = partition_by_dropoff(
        _read_yellow_year(spark, data_dir, year),
        new_output_path(spark, "trips-by-dropoff"),
    )
    grouped = table.read().groupBy(
        F.to_date(DROPOFF_COLUMN).alias("dropoff_date"), "vendorid"
    )
    return grouped.agg(F.count("*").alias("trip_count"))


def vendors_in_range(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    first: datetime = datetime(2024, 3, 1),
    last: datetime = datetime(2024, 3, 15),
) -> DataFrame:
    """Count dropoffs per vendor from ``first`` to ``last`` inclusive, on an unpartitioned and a partitioned table.

    Both return the same result, but partition pruning limits the partitioned table's scan to those dates.
    """
    period = Period(first, last + timedelta.resolution)
    unpartitioned_df = _read_yellow_year(spark, data_dir, year)
    partitioned_table = partition_by_dropoff(
        unpartitioned_df, new_output_path(spark, "trips-by-dropoff")
    )
    tables = {
        "plain": unpartitioned_df.filter(period.holds(DROPOFF_COLUMN)),
        "partitioned": partitioned_table.read(period),
    }
    grouped = union_with_label("table_kind", tables).groupBy("table_kind", "vendorid")
    return grouped.agg(F.count("*").alias("trip_count"))


def rebalanced_file_stats(
    spark: SparkSession, data_dir: str, num_files: int | None = 4
) -> DataFrame:
    """Rewrite each monthly yellow trip file as evenly sized Parquet files and report their count and mean size."""
    return rebalance_months(
        read_table(spark, data_dir, "yellow_trips"),
        new_output_path(spark, "balanced"),
        num_files,
    )


def table_preview(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "yellow_trips",
    num_rows: int = 10,
) -> DataFrame:
    """Register a raw table as an external table and preview up to ``num_rows`` arbitrary rows through the catalog."""
    qualified_name = f"{create_unique_database(spark, 'preview')}.{table_name}"
    create_external_table(
        spark,
        qualified_name,
        data_dir,
        [f"{table_name}.parquet"],
        RAW_TABLE_SCHEMAS[table_name],
    )
    return preview(spark, qualified_name, num_rows)


def _read_yellow_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return read_table(spark, data_dir, "yellow_trips").filter(
        Period.year(year).holds("file_month")
    )


PARTITIONED_TRIP_TABLE_SQL = """
SELECT tpep_dropoff_datetime::DATE AS dropoff_date, vendorid, count(*) AS trip_count
FROM yellow_trips WHERE year(file_month) = 2024 GROUP BY ALL
"""

VENDORS_IN_RANGE_SQL = """
SELECT unnest(['plain', 'partitioned']) AS table_kind, vendorid, count(*) AS trip_count
FROM yellow_trips
WHERE year(file_month) = 2024 AND tpep_dropoff_datetime BETWEEN '2024-03-01' AND '2024-03-15'
GROUP BY vendorid
"""
