"""Trip counts and maximum distance and duration reports over the raw trips, without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.times import truncate_to_month, seconds_between
from farebox.layouts import TAXI_SERVICES
from farebox.operators.frames import row_counts
from farebox.periods import Period
from farebox.sources.tables import (
    TAXI_TRIPS_SQL,
    filter_by_pickup_period,
    read_services,
    read_trips,
)


def count_per_year_and_month(trips: DataFrame) -> DataFrame:
    """Count trips per service at monthly and yearly grain. Yearly counts are rolled up from the monthly counts."""
    monthly_counts = trips.groupBy(
        "service_type", truncate_to_month("pickup_datetime").alias("month")
    ).count()
    stacked_counts = monthly_counts.selectExpr(
        "service_type",
        "stack(2, 'month', month, 'year', trunc(month, 'year')) AS (grain, period_start)",
        "count",
    )
    return stacked_counts.groupBy("service_type", "grain", "period_start").agg(
        F.sum("count").alias("trip_count")
    )


def count_per_day(trips: DataFrame) -> DataFrame:
    """Count trips per service and pickup date."""
    grouped = trips.groupBy(
        "service_type", F.to_date("pickup_datetime").alias("pickup_date")
    )
    return grouped.agg(F.count("*").alias("trip_count"))


def count_short_trips(trips: DataFrame, miles: float) -> DataFrame:
    """Count trips of at most ``miles`` per pickup month. Months with only longer trips have a count of 0."""
    grouped = trips.groupBy(truncate_to_month("pickup_datetime").alias("pickup_month"))
    return grouped.agg(F.count_if(F.col("trip_distance") <= miles).alias("short_trips"))


def find_max_distance_day(trips: DataFrame, implausible_miles: float) -> DataFrame:
    """Find the pickup day with the maximum trip distance, breaking ties by earliest day.

    Distances of ``implausible_miles`` or more are excluded as meter errors.
    """
    plausible_trips = trips.filter(F.col("trip_distance") < implausible_miles)
    distances = plausible_trips.selectExpr(
        "to_date(pickup_datetime) AS pickup_day", "trip_distance AS max_trip_distance"
    )
    return distances.orderBy(
        F.desc("max_trip_distance"), F.asc_nulls_last("pickup_day")
    ).limit(1)


def max_duration_hours_per_file(trips: DataFrame) -> DataFrame:
    """Return the maximum positive trip duration, in hours, for each ``file_month``."""
    max_hours = F.max(seconds_between("pickup_datetime", "dropoff_datetime")) / 3600
    grouped = trips.filter("dropoff_datetime > pickup_datetime").groupBy("file_month")
    return grouped.agg(max_hours.alias("max_duration_hours"))


def trips_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per taxi service without reading any columns. Services with no trips are omitted."""
    counts = row_counts(
        "service_type",
        {service: read_trips(spark, data_dir, service) for service in TAXI_SERVICES},
    )
    return counts.filter("row_count > 0").withColumnRenamed("row_count", "trip_count")


def trips_in_period(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Count each service's trips per pickup year and per pickup month, regardless of source file."""
    return count_per_year_and_month(
        filter_by_pickup_period(read_services(spark, data_dir), period)
    )


def trips_on_day(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Count yellow and high-volume for-hire trips per pickup date."""
    return count_per_day(
        filter_by_pickup_period(
            read_services(spark, data_dir, ["yellow", "fhvhv"]), period
        )
    )


def short_trips(
    spark: SparkSession, data_dir: str, miles: float = 1.0, period: Period | None = None
) -> DataFrame:
    """Count green trips of at most ``miles`` per pickup month."""
    return count_short_trips(
        filter_by_pickup_period(read_trips(spark, data_dir, "green"), period), miles
    )


def longest_distance_day(
    spark: SparkSession, data_dir: str, implausible_miles: float = 100.0
) -> DataFrame:
    """Find the pickup day of the longest green trip under ``implausible_miles``."""
    return find_max_distance_day(
        read_trips(spark, data_dir, "green"), implausible_miles
    )


def longest_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum trip duration, in hours, for each monthly yellow trip file."""
    return max_duration_hours_per_file(read_trips(spark, data_dir, "yellow"))


TRIPS_PER_SERVICE_SQL = (
    f"SELECT service_type, count(*) AS trip_count FROM ({TAXI_TRIPS_SQL}) GROUP BY ALL"
)

TRIPS_IN_PERIOD_SQL = f"""
SELECT service_type, grain, date_trunc(grain, pickup_datetime)::DATE AS period_start, count(*) AS trip_count
FROM (SELECT *, unnest(['year', 'month']) AS grain FROM ({TAXI_TRIPS_SQL}))
WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

TRIPS_ON_DAY_SQL = """
SELECT service_type, pickup::DATE AS pickup_date, count(*) AS trip_count
FROM (SELECT 'yellow' AS service_type, tpep_pickup_datetime AS pickup FROM yellow_trips
      UNION ALL SELECT 'fhvhv', pickup_datetime FROM fhvhv_trips)
WHERE pickup IS NOT NULL GROUP BY ALL
"""

SHORT_TRIPS_SQL = """
SELECT date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month,
       count(*) FILTER (trip_distance <= 1) AS short_trips
FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""

LONGEST_DISTANCE_DAY_SQL = """
SELECT lpep_pickup_datetime::DATE AS pickup_day, max(trip_distance) AS max_trip_distance
FROM green_trips WHERE trip_distance < 100
GROUP BY ALL ORDER BY max_trip_distance DESC, pickup_day NULLS LAST LIMIT 1
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT file_month, max(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)) / 3600 AS max_duration_hours
FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime GROUP BY ALL
"""
