"""Publish trips to a topic and reconcile the streaming pipeline's output against the source trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.concurrency import run_concurrently
from farebox.functions.money import exact_sum
from farebox.layouts import to_ddl
from farebox.operators.frames import union_all
from farebox.operators.quality import RowCheck, run_checks
from farebox.sinks.files import write_parquet
from farebox.sources.tables import read_table, table_path
from farebox.streaming.messages import MESSAGE_FIELDS, encode_trips
from farebox.streaming.topics import FolderTopic, Topic
from farebox.streaming.windows import (
    hourly_tips_job,
    pickup_counts_job,
    pickup_counts_table,
)
from farebox.workspace import new_output_path


def _build_equals_source_check(measure: str) -> RowCheck:
    def differs_from_source(streamed_col: Column) -> Column:
        return ~F.round(streamed_col, 2).eqNullSafe(F.round(f"source_{measure}", 2))

    return RowCheck("equals_source", f"streamed_{measure}", differs_from_source)


RECONCILIATION_CHECKS = {
    "reconciliation": [
        _build_equals_source_check("trips"),
        _build_equals_source_check("tips"),
    ]
}


def publish_trips(spark: SparkSession, input_path: str, topic: Topic) -> None:
    """Publish one message per green trip in a Parquet dataset."""
    topic.publish(encode_trips(spark.read.parquet(input_path)))


def compare_by_day(trips: DataFrame, counts: DataFrame, tips: DataFrame) -> DataFrame:
    """Return source and streamed trip counts and tip totals per pickup date. Counts exclude trips with no location."""
    inputs = [
        trips.selectExpr(
            "lpep_pickup_datetime AS moment",
            "int(isnotnull(pulocationid)) AS source_trips",
            "tip_amount AS source_tips",
        ),
        counts.selectExpr("window_start AS moment", "num_trips AS streamed_trips"),
        tips.selectExpr("window_start AS moment", "total_tip_amount AS streamed_tips"),
    ]
    grouped_by_date = (
        union_all(inputs)
        .filter("moment IS NOT NULL")
        .groupBy(F.to_date("moment").alias("pickup_date"))
    )
    return grouped_by_date.agg(
        *[
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("source_trips", "streamed_trips")
        ],
        *[exact_sum(name).alias(name) for name in ("source_tips", "streamed_tips")],
    )


def replay_and_reconcile(
    trips: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Replay trips through a topic and both window jobs in a new directory. Return the comparison and check results."""
    spark = trips.sparkSession
    topic = FolderTopic(f"{output_dir}/topic")
    topic.publish(encode_trips(trips))
    counts_table = pickup_counts_table(spark, f"{output_dir}/counts/table", "month")
    jobs = {
        "counts": pickup_counts_job(
            topic.stream(spark),
            f"{output_dir}/counts",
            lateness=None,
            table=counts_table,
        ),
        "tips": hourly_tips_job(
            topic.stream(spark), f"{output_dir}/tips", lateness=None
        ),
    }
    results = run_concurrently(spark, jobs, lambda name: jobs[name].drain())
    comparison_df = write_parquet(
        compare_by_day(trips, **results), f"{output_dir}/reconciliation"
    )
    return comparison_df, run_checks(
        {"reconciliation": comparison_df}, RECONCILIATION_CHECKS
    )


def stream_publish_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all green trips to a new topic and return the payloads with their parsed fields."""
    topic = FolderTopic(new_output_path(spark, "topic"))
    publish_trips(spark, table_path(data_dir, "green_trips"), topic)
    schema = {
        name: "string" if data_type == "timestamp_ntz" else data_type
        for name, data_type in MESSAGE_FIELDS.values()
    }
    messages = topic.read(spark).select(
        "payload", F.inline(F.array(F.from_json("payload", to_ddl(schema))))
    )
    return messages.toDF(*map(str.lower, messages.columns))


def stream_replay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all green trips through the streaming pipeline and return the daily comparison with the source."""
    comparison_df, _ = replay_and_reconcile(
        read_table(spark, data_dir, "green_trips"), new_output_path(spark, "replay")
    )
    return comparison_df


# Expected fields of the published messages. Excludes ``payload``, whose whitespace and number format are Spark-specific.
PUBLISHED_FIELDS_SQL = """
SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       pulocationid, dolocationid, passenger_count, trip_distance, tip_amount, total_amount
FROM green_trips
"""

STREAM_REPLAY_RECONCILIATION_SQL = """
SELECT lpep_pickup_datetime::DATE AS pickup_date, count(pulocationid) AS source_trips, source_trips AS streamed_trips,
       sum(tip_amount) AS source_tips, source_tips AS streamed_tips
FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1
"""
