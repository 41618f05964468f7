"""Approximate aggregations using mergeable sketches, whose size stays bounded even for heavily skewed keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.times import seconds_between
from farebox.sources.tables import read_services

# A theta sketch keeps the 2^14 smallest hashes. It is exact up to that many distinct values, has a standard error
# of 0.8 percent above that, and unlike Spark's HLL sketch doesn't depend on row order.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2000
_PERCENTILES = (50, 90, 99)


def estimate_distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate distinct pickup locations and routes per service and file month, with a rollup per service.

    Rollup rows have a null ``file_month`` and are computed by merging the monthly sketches.
    """
    pickup_col = "pickup_location_id"
    dropoff_col = "dropoff_location_id"
    route_hash = F.when(
        F.isnotnull(pickup_col) & F.isnotnull(dropoff_col),
        F.xxhash64(pickup_col, dropoff_col),
    )
    sketch_inputs = {
        "approx_pickup_locations": F.col(pickup_col),
        "approx_routes": route_hash,
    }
    monthly_sketches = trips.groupBy("service_type", "file_month").agg(
        F.count("*").alias("trip_count"),
        *[
            F.theta_sketch_agg(expr, _SKETCH_BITS).alias(name)
            for name, expr in sketch_inputs.items()
        ],
    )
    grouped = monthly_sketches.groupingSets(
        [["service_type", "file_month"], ["service_type"]], "service_type", "file_month"
    )
    return grouped.agg(
        F.sum("trip_count").alias("trip_count"),
        *[
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
            for name in sketch_inputs
        ],
    )


def estimate_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of positive trip durations per service and pickup location."""
    duration_seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    quantiles = F.percentile_approx(
        duration_seconds,
        [percentile / 100 for percentile in _PERCENTILES],
        _PERCENTILE_ACCURACY,
    )
    valid_trips = trips.filter("dropoff_datetime > pickup_datetime")
    return valid_trips.groupBy(
        "service_type", F.col("pickup_location_id").alias("pulocationid")
    ).agg(
        F.count("*").alias("trip_count"),
        *[
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(_PERCENTILES)
        ],
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pickup locations and routes for each monthly taxi file and each service."""
    return estimate_distinct_routes(read_services(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles for all three services, as a baseline for identifying long trips."""
    return estimate_duration_percentiles(
        read_services(spark, data_dir, ["yellow", "green", "fhvhv"])
    )
