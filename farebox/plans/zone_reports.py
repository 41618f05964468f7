"""Rankings by zone name.

Zone names are not unique, so location IDs that share a name are grouped together. Each report pre-aggregates
by location ID before joining the zone lookup, so the joins process few rows per zone regardless of data skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import exact_sum, desc_by_amount
from farebox.functions.times import truncate_to_month
from farebox.operators.dedup import first_per_group
from farebox.periods import Period
from farebox.plans.warehouse_models import build_zone_dimension
from farebox.sources.tables import filter_by_pickup_period, read_trips, table_path


def with_zone(df: DataFrame, zones_df: DataFrame, prefix: str, how: str) -> DataFrame:
    """Join on ``<prefix>_location_id`` to add ``<prefix>_zone``, where ``prefix`` is pickup or dropoff."""
    zone_names_df = build_zone_dimension(zones_df).selectExpr(
        f"location_id AS {prefix}_location_id", f"zone_name AS {prefix}_zone"
    )
    return df.join(zone_names_df, f"{prefix}_location_id", how)


def find_top_revenue_zone_per_day(
    trips_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Find the pickup zone with the largest total amount per day, excluding locations missing from the lookup."""
    total_amount = exact_sum("total_amount").alias("total_amount")
    location_totals_df = trips_df.groupBy(
        F.to_date("pickup_datetime").alias("pickup_day"), "pickup_location_id"
    ).agg(total_amount)
    # Repartition by day so the aggregation by zone name and the ranking share one shuffle.
    grouped_by_zone = (
        with_zone(location_totals_df, zones_df, "pickup", "inner")
        .repartition("pickup_day")
        .groupBy("pickup_day", "pickup_zone")
    )
    order_by = [desc_by_amount("total_amount"), F.asc_nulls_last("pickup_zone")]
    return first_per_group(grouped_by_zone.agg(total_amount), ["pickup_day"], order_by)


def find_largest_tip_dropoff_zone(
    trips_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Find the dropoff zone of the largest single tip per month and pickup zone.

    Locations missing from the lookup and pickup zones with a null name are excluded.
    """
    month = truncate_to_month("pickup_datetime").alias("pickup_month")
    grouped_by_route = trips_df.filter("tip_amount IS NOT NULL").groupBy(
        month, "pickup_location_id", "dropoff_location_id"
    )
    max_tips_df = grouped_by_route.agg(F.max("tip_amount").alias("max_tip"))
    joined_df = with_zone(
        with_zone(max_tips_df, zones_df, "pickup", "inner"),
        zones_df,
        "dropoff",
        "inner",
    )
    tips_df = joined_df.filter("pickup_zone IS NOT NULL").select(
        "pickup_month", "pickup_zone", "dropoff_zone", "max_tip"
    )
    return first_per_group(
        tips_df,
        ["pickup_month", "pickup_zone"],
        [F.desc("max_tip"), F.asc_nulls_last("dropoff_zone")],
    )


def rank_least_frequent_zones(
    trips_df: DataFrame, zones_df: DataFrame, count: int
) -> DataFrame:
    """Rank zones with at least one pickup by ascending pickup count. Unnamed locations are grouped under null."""
    joined_df = with_zone(
        trips_df.groupBy("pickup_location_id").count(), zones_df, "pickup", "left"
    )
    zone_counts_df = joined_df.groupBy(F.col("pickup_zone").alias("zone_name")).agg(
        F.sum("count").alias("pickup_count")
    )
    return zone_counts_df.orderBy("pickup_count", F.asc_nulls_first("zone_name")).limit(
        count
    )


def rank_most_frequent_routes(
    trips_df: DataFrame, zones_df: DataFrame, count: int
) -> DataFrame:
    """Rank ``pickup zone / dropoff zone`` pairs by trip count. Routes missing a zone name are grouped under null."""
    route_counts_df = trips_df.groupBy(
        "pickup_location_id", "dropoff_location_id"
    ).count()
    joined_df = with_zone(
        with_zone(route_counts_df, zones_df, "pickup", "left"),
        zones_df,
        "dropoff",
        "left",
    )
    route_label = F.concat("pickup_zone", F.lit(" / "), "dropoff_zone").alias(
        "pu_do_pair"
    )
    pair_counts_df = joined_df.groupBy(route_label).agg(
        F.sum("count").alias("trip_count")
    )
    return pair_counts_df.orderBy(
        F.desc("trip_count"), F.asc_nulls_last("pu_do_pair")
    ).limit(count)


def top_pickup_zone(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Find the pickup zone with the largest total amount from green trips for each day."""
    return find_top_revenue_zone_per_day(
        filter_by_pickup_period(read_trips(spark, data_dir, "green"), period),
        _read_zones(spark, data_dir),
    )


def largest_tip_dropoff(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Find the dropoff zone of the green trip with the largest tip for each pickup zone and month."""
    return find_largest_tip_dropoff_zone(
        filter_by_pickup_period(read_trips(spark, data_dir, "green"), period),
        _read_zones(spark, data_dir),
    )


def least_frequent_zones(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Find the zone names with the fewest yellow pickups."""
    return rank_least_frequent_zones(
        read_trips(spark, data_dir, "yellow"), _read_zones(spark, data_dir), count
    )


def top_zone_pairs(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the most frequent pickup and dropoff zone pairs among high-volume for-hire trips."""
    return rank_most_frequent_routes(
        read_trips(spark, data_dir, "fhvhv"), _read_zones(spark, data_dir), count
    )


def _read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup without enforcing a schema, since its IDs may be stored as strings."""
    return spark.read.parquet(table_path(data_dir, "taxi_zones"))


TOP_PICKUP_ZONE_SQL = """
SELECT * FROM (
    SELECT lpep_pickup_datetime::DATE AS pickup_day, zone_name AS pickup_zone, sum(total_amount) AS total_amount
    FROM green_trips JOIN taxi_zones ON pulocationid = locationid
    WHERE lpep_pickup_datetime IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (
    PARTITION BY pickup_day ORDER BY round(total_amount, 2) DESC NULLS LAST, pickup_zone NULLS LAST) = 1
"""

LARGEST_TIP_DROPOFF_SQL = """
SELECT date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month, origin.zone_name AS pickup_zone,
       destination.zone_name AS dropoff_zone, tip_amount AS max_tip
FROM green_trips
JOIN taxi_zones AS origin ON pulocationid = origin.locationid
JOIN taxi_zones AS destination ON dolocationid = destination.locationid
WHERE lpep_pickup_datetime IS NOT NULL AND tip_amount IS NOT NULL AND origin.zone_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pickup_month, pickup_zone ORDER BY tip_amount DESC, dropoff_zone NULLS LAST) = 1
"""

LEAST_FREQUENT_ZONES_SQL = """
SELECT zone_name, count(*) AS pickup_count
FROM yellow_trips LEFT JOIN taxi_zones ON pulocationid = locationid
GROUP BY ALL ORDER BY pickup_count, zone_name NULLS FIRST LIMIT 10
"""

TOP_ZONE_PAIRS_SQL = """
SELECT origin.zone_name || ' / ' || destination.zone_name AS pu_do_pair, count(*) AS trip_count
FROM fhvhv_trips
LEFT JOIN taxi_zones AS origin ON pulocationid = origin.locationid
LEFT JOIN taxi_zones AS destination ON dolocationid = destination.locationid
GROUP BY ALL ORDER BY trip_count DESC, pu_do_pair NULLS LAST LIMIT 5
"""
