"""Read the raw tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farebox.layouts import RAW_TABLE_SCHEMAS, TAXI_SERVICES, to_ddl
from farebox.operators.frames import union_with_label, with_canonical_names
from farebox.periods import Period


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which is a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(to_ddl(RAW_TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Read one service's trips with canonical names for the timestamp and location columns."""
    return with_canonical_names(read_table(spark, data_dir, f"{service}_trips"))


def read_services(
    spark: SparkSession, data_dir: str, services: Sequence[str] = TAXI_SERVICES
) -> DataFrame:
    """Read and union the trips of several services, labeling each row with its ``service_type``."""
    return union_with_label(
        "service_type",
        {service: read_trips(spark, data_dir, service) for service in services},
    )


def filter_by_pickup_period(trips_df: DataFrame, period: Period | None) -> DataFrame:
    """Keep the trips picked up within ``period`` or, if it is None, all trips with a non-null pickup time."""
    return trips_df.filter(
        period.holds("pickup_datetime") if period else "pickup_datetime IS NOT NULL"
    )


TAXI_TRIPS_SQL = """
SELECT 'yellow' AS service_type, 0 AS service_rank,
       * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
FROM yellow_trips
UNION ALL BY NAME
SELECT 'green' AS service_type, 1 AS service_rank,
       * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
FROM green_trips
"""
