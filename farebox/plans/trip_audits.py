"""Data quality audits for invalid trips, duplicate trip keys, and trips duplicated under different keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.keys import surrogate_key, normalize_negative_zero
from farebox.functions.labels import service_rank
from farebox.operators.components import connected_components
from farebox.operators.quality import (
    RowCheck,
    accepted_values,
    failed_check_names,
    non_negative,
    not_null,
    positive,
    valid_duration,
)
from farebox.operators.salting import KEY_ROWS, count_key_rows, salted_join
from farebox.periods import Period
from farebox.plans.warehouse import PAYMENT_TYPE_IDS
from farebox.plans.warehouse_models import JOURNEY_COLUMNS, MODEL_PERIOD, TRIP_KEY
from farebox.sinks.files import write_parquet
from farebox.sources.tables import TAXI_TRIPS_SQL, read_services
from farebox.workspace import (
    ScratchDir,
    create_persistent_scratch_dir,
    new_output_path,
    scratch,
)

TRIP_CHECKS = (
    not_null("pickup_datetime"),
    accepted_values("payment_type", PAYMENT_TYPE_IDS),
    non_negative("fare_amount"),
    positive("trip_distance"),
    valid_duration("pickup_datetime", "dropoff_datetime"),
)


class QuarantineResult(NamedTuple):
    """The stored trips that passed all checks, and the quarantined trips with their ``failed_checks``."""

    clean: DataFrame
    quarantine: DataFrame


def quarantine_invalid(
    trips: DataFrame, path: str, checks: Sequence[RowCheck] = TRIP_CHECKS
) -> QuarantineResult:
    """Write each trip to the ``verdict=clean`` or ``verdict=quarantine`` partition in a single pass."""
    checked_df = trips.withColumn("failed_checks", failed_check_names(checks))
    labelled_df = checked_df.withColumn(
        "verdict", F.expr("if(failed_checks = '', 'clean', 'quarantine')")
    )
    stored_df = write_parquet(labelled_df, path, ["verdict"])
    return QuarantineResult(
        clean=stored_df.filter("verdict = 'clean'").drop("verdict", "failed_checks"),
        quarantine=stored_df.filter("verdict = 'quarantine'").drop("verdict"),
    )


def filter_duplicate_candidates(trips: DataFrame, work: ScratchDir) -> DataFrame:
    """Keep only rows whose journey hash occurs more than once, which filters out the vast majority of trips.

    Hash collisions can produce false positives, so the caller must still compare full keys.
    """
    hashed_df = trips.withColumn("journey_hash", F.xxhash64(*JOURNEY_COLUMNS))
    duplicate_hashes = work.keep(
        hashed_df.groupBy("journey_hash")
        .agg(count_key_rows())
        .filter(F.col(KEY_ROWS) > 1)
    )
    return salted_join(
        hashed_df, duplicate_hashes, "journey_hash", ["row_no"], work, "left_semi"
    ).drop("journey_hash")


def find_duplicate_keys(trips: DataFrame) -> DataFrame:
    """Return each duplicated trip key with its counts of rows, distinct files and distinct fares."""
    key_stats = trips.groupBy(*TRIP_KEY).agg(
        F.count("*").alias("copies"),
        F.count_distinct("file_month").alias("distinct_files"),
        F.count_distinct("fare_amount").alias("distinct_fares"),
    )
    return key_stats.filter("copies > 1")


def group_duplicate_trips(trips: DataFrame, path: str) -> DataFrame:
    """Write and return all rows that have a duplicate, each with a reference to the first row of its group.

    The warehouse deduplicates on journey, service and vendor, while staging deduplicates on journey and
    fare. A group is a connected component of rows that match on either key.
    """
    with scratch(trips.sparkSession) as work:
        candidates = work.keep(
            _with_match_keys(
                filter_duplicate_candidates(
                    trips.filter("pickup_datetime IS NOT NULL"), work
                )
            )
        )
        duplicates_df = salted_join(
            candidates,
            _cluster_trip_keys(candidates, work),
            "trip_key",
            ["member"],
            work,
        ).selectExpr(
            "member.service_type AS taxi_type",
            "member.row_no",
            "lead.service_type AS lead_taxi_type",
            "lead.row_no AS lead_row_no",
            "group_size",
        )
        return write_parquet(duplicates_df, path)


def _cluster_trip_keys(candidates: DataFrame, work: ScratchDir) -> DataFrame:
    """Map each trip key in a group of two or more rows to that group's ``lead`` and ``group_size``.

    Rows are aggregated to one per (trip key, fare key) pair, so the number of duplicates doesn't affect graph size.
    """
    key_pairs = work.keep(
        candidates.groupBy("trip_key", "fare_key").agg(
            F.min("member").alias("lead"), count_key_rows()
        )
    )
    # Link each trip key to the minimum trip key of its fare key, which connects them all without a pairwise self-join.
    min_trip_keys = work.keep(
        key_pairs.groupBy("fare_key").agg(
            F.min("trip_key").alias("hub"), count_key_rows()
        )
    )
    edges = salted_join(
        key_pairs.select("trip_key", "fare_key"),
        min_trip_keys,
        "fare_key",
        ["trip_key"],
        work,
    )
    components = connected_components(edges.select("trip_key", "hub"), work)
    agg_exprs = [F.min("lead").alias("lead"), F.sum(KEY_ROWS).alias(KEY_ROWS)]
    trip_keys = (
        key_pairs.groupBy("trip_key")
        .agg(*agg_exprs)
        .join(components.toDF("trip_key", "root"), "trip_key", "left")
    )
    trip_keys = work.keep(trip_keys.withColumn("root", F.coalesce("root", "trip_key")))
    groups = (
        trip_keys.groupBy("root")
        .agg(*agg_exprs)
        .withColumn("group_size", F.col(KEY_ROWS))
        .filter("group_size > 1")
    )
    return work.keep(
        salted_join(
            trip_keys.drop("lead"), work.keep(groups), "root", ["trip_key"], work
        ).drop("root")
    )


def _with_match_keys(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "fare_amount", normalize_negative_zero("fare_amount")
    ).select(
        F.struct(
            service_rank("service_type").alias("service_rank"), "row_no", "service_type"
        ).alias("member"),
        surrogate_key(*TRIP_KEY).alias("trip_key"),
        surrogate_key(*JOURNEY_COLUMNS, "fare_amount").alias("fare_key"),
    )


def invalid_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all taxi trips and return the quarantined ones with their failed checks."""
    trips = read_services(spark, data_dir).withColumnRenamed(
        "service_type", "taxi_type"
    )
    quarantine_df = quarantine_invalid(
        trips, new_output_path(spark, "quarantine")
    ).quarantine
    return quarantine_df.select("taxi_type", "row_no", "failed_checks")


def duplicate_trip_keys(
    spark: SparkSession, data_dir: str, period: Period = MODEL_PERIOD
) -> DataFrame:
    """List the trip keys that fail the fact table's uniqueness test, to distinguish duplicates from rebilled trips."""
    trips = _read_audit_trips(spark, data_dir).filter(period.holds("pickup_datetime"))
    return find_duplicate_keys(
        filter_duplicate_candidates(trips, create_persistent_scratch_dir(spark))
    )


def trip_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the taxi rows that represent the same trip, matching on either the warehouse key or the staging key."""
    return group_duplicate_trips(
        _read_audit_trips(spark, data_dir), new_output_path(spark, "trip-identities")
    )


def _read_audit_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_services(spark, data_dir).withColumnRenamed("vendorid", "vendor_id")


INVALID_TRIP_QUARANTINE_SQL = f"""
SELECT service_type AS taxi_type, row_no,
       concat_ws(',', CASE WHEN pickup_datetime IS NULL THEN 'not_null' END,
                      CASE WHEN payment_type NOT BETWEEN 1 AND 5 THEN 'accepted_values' END,
                      CASE WHEN fare_amount < 0 THEN 'non_negative' END,
                      CASE WHEN trip_distance <= 0 THEN 'positive' END,
                      CASE WHEN dropoff_datetime <= pickup_datetime THEN 'valid_duration' END) AS failed_checks
FROM ({TAXI_TRIPS_SQL}) WHERE failed_checks <> ''
"""

DUPLICATE_TRIP_KEYS_SQL = f"""
SELECT service_type, vendorid AS vendor_id, pickup_datetime, dropoff_datetime,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, count(*) AS copies,
       count(DISTINCT file_month) AS distinct_files, count(DISTINCT fare_amount) AS distinct_fares
FROM ({TAXI_TRIPS_SQL}) WHERE year(pickup_datetime) IN (2019, 2020) GROUP BY ALL HAVING copies > 1
"""

TRIP_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE trips AS (
    SELECT *, struct_pack(service_rank, row_no, service_type) AS id
    FROM ({TAXI_TRIPS_SQL}) WHERE pickup_datetime IS NOT NULL
),
links AS (
    SELECT a.id AS origin, b.id AS other FROM trips AS a JOIN trips AS b
      ON a.pickup_datetime = b.pickup_datetime AND a.dropoff_datetime IS NOT DISTINCT FROM b.dropoff_datetime
     AND a.pulocationid IS NOT DISTINCT FROM b.pulocationid AND a.dolocationid IS NOT DISTINCT FROM b.dolocationid
    WHERE a.fare_amount IS NOT DISTINCT FROM b.fare_amount
       OR (a.service_type = b.service_type AND a.vendorid IS NOT DISTINCT FROM b.vendorid)
),
reach AS (FROM links UNION SELECT reach.origin, links.other FROM reach JOIN links ON reach.other = links.origin)
SELECT origin.service_type AS taxi_type, origin.row_no AS row_no, head.service_type AS lead_taxi_type,
       head.row_no AS lead_row_no, group_size
FROM (SELECT origin, min(other) AS head, count(*) AS group_size FROM reach GROUP BY origin)
WHERE group_size > 1
"""
