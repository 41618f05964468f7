"""Reports and extracts for high-volume for-hire trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.labels import base_label
from farebox.functions.times import seconds_between
from farebox.sources.tables import read_table


def rank_days_by_max_duration(trips: DataFrame, count: int) -> DataFrame:
    """Rank pickup dates by maximum trip duration. Outliers, such as meters left running, are kept and rank first."""
    trips_by_date = trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
    max_seconds = F.max(seconds_between("pickup_datetime", "dropoff_datetime"))
    max_durations = trips_by_date.agg(
        max_seconds.alias("duration_seconds"),
        (max_seconds / 60).alias("duration_minutes"),
    )
    return max_durations.orderBy(
        F.desc_nulls_last("duration_seconds"), F.asc_nulls_last("pickup_date")
    ).limit(count)


def rank_bases_by_trip_count(trips: DataFrame, count: int) -> DataFrame:
    """Rank dispatching bases by trip count. Base codes are case- and whitespace-sensitive."""
    trip_counts = trips.groupBy("dispatching_base_num").agg(
        F.count("*").alias("trip_count")
    )
    return trip_counts.orderBy(
        F.desc("trip_count"), F.asc_nulls_last("dispatching_base_num")
    ).limit(count)


def label_by_base(trips: DataFrame) -> DataFrame:
    """Select each trip's dispatching base label and its pickup and dropoff dates and locations."""
    return trips.select(
        base_label("dispatching_base_num").alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "pulocationid",
        "dolocationid",
    )


def longest_duration_days(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Find the days with the longest high-volume for-hire trips."""
    return rank_days_by_max_duration(read_table(spark, data_dir, "fhvhv_trips"), count)


def top_dispatch_bases(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the dispatching bases with the most high-volume for-hire trips."""
    return rank_bases_by_trip_count(read_table(spark, data_dir, "fhvhv_trips"), count)


def trips_for_license(
    spark: SparkSession, data_dir: str, license_num: str = "HV0003"
) -> DataFrame:
    """Extract the times and locations of one operator's trips."""
    trips = read_table(spark, data_dir, "fhvhv_trips").filter(
        F.col("hvfhs_license_num") == license_num
    )
    return trips.select(
        "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid"
    )


def base_id_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each high-volume for-hire trip with a code derived from its dispatching base."""
    return label_by_base(read_table(spark, data_dir, "fhvhv_trips"))


LONGEST_DURATION_DAYS_SQL = """
SELECT pickup_datetime::DATE AS pickup_date,
       max(date_diff('second', pickup_datetime, dropoff_datetime)) AS duration_seconds,
       duration_seconds / 60 AS duration_minutes
FROM fhvhv_trips GROUP BY 1 ORDER BY duration_seconds DESC NULLS LAST, pickup_date NULLS LAST LIMIT 10
"""

TOP_DISPATCH_BASES_SQL = """
SELECT dispatching_base_num, count(*) AS trip_count
FROM fhvhv_trips GROUP BY ALL ORDER BY trip_count DESC, dispatching_base_num NULLS LAST LIMIT 5
"""

TRIPS_FOR_LICENSE_SQL = """
SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid FROM fhvhv_trips WHERE hvfhs_license_num = 'HV0003'
"""

BASE_ID_LABELS_SQL = """
SELECT CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END || printf('%03x', n) AS base_id,
       pickup_datetime::DATE AS pickup_date, dropoff_datetime::DATE AS dropoff_date, pulocationid, dolocationid
FROM (SELECT *, regexp_replace(dispatching_base_num[2:], '^ +| +$', '', 'g') AS digits,
             CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN digits::BIGINT END AS n
      FROM fhvhv_trips)
"""
