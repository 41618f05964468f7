"""Incrementally update the monthly zone revenue mart as monthly trip files land.

A file can contain late trips from any earlier month, so no watermark is used. The state holds one total per
service, month and location, and each micro-batch rewrites only the month partitions whose totals changed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.layouts import RAW_TABLE_SCHEMAS, to_ddl
from farebox.operators.frames import union_with_label, with_canonical_names
from farebox.plans.warehouse_models import (
    MART_KEY,
    aggregate_monthly_totals,
    with_pickup_zones,
    build_zone_dimension,
)
from farebox.sinks.tables import MutableTable
from farebox.streaming.jobs import StreamJob, for_each_batch
from farebox.streaming.topics import UNLIMITED_FILE_AGE


def stream_landing_files(spark: SparkSession, path: str, service: str) -> DataFrame:
    """Stream the Parquet files that land under ``path``, processing each file once.

    A missing ``file_month`` defaults to the last ``YYYY-MM`` in the file path, as in ``trips_2020-04.parquet``.
    """
    reader = spark.readStream.schema(
        to_ddl(RAW_TABLE_SCHEMAS[f"{service}_trips"])
    ).option("recursiveFileLookup", True)
    trips = reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(path)
    month_from_path = F.regexp_extract(
        "_metadata.file_path", r".*[/_=](\d{4}-\d\d)[/._]", 1
    ).try_cast("date")
    return with_canonical_names(
        trips.withColumn("file_month", F.coalesce("file_month", month_from_path))
    )


def build_revenue_mart_job(
    landing_dirs: Mapping[str, str], zones: DataFrame, job_dir: str
) -> StreamJob:
    """Build a job that aggregates new files from each service's landing directory into the mart under ``job_dir``."""
    spark = zones.sparkSession
    trips = union_with_label(
        "service_type",
        {
            name: stream_landing_files(spark, path, name)
            for name, path in landing_dirs.items()
        },
    )
    totals = aggregate_monthly_totals(
        trips.filter("pickup_datetime IS NOT NULL"),
        F.max("file_month").alias("last_file_month"),
    )
    dim_zones = build_zone_dimension(zones)
    mart = MutableTable(
        spark,
        f"{job_dir}/table",
        dict(with_pickup_zones(totals, dim_zones).dtypes),
        "revenue_month",
    )
    writer = for_each_batch(
        totals,
        job_dir,
        lambda batch_df, _: mart.upsert(
            with_pickup_zones(batch_df, dim_zones), MART_KEY
        ),
    )
    return StreamJob(writer, mart.read)
