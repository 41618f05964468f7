"""Streaming jobs that evaluate each message independently: the typed event table and the long-trip count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.frames import create_local_df
from farebox.streaming.jobs import StreamJob
from farebox.streaming.messages import (
    DECODED_MESSAGES_SQL,
    MESSAGE_FIELDS,
    decode_messages,
)
from farebox.streaming.topics import FolderTopic
from farebox.workspace import new_output_path, scratch


def build_event_table_job(messages: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that appends every message to a typed table, with a ``status`` showing if it is valid for windowing.

    The file sink records each batch in its own commit log, so writes are exactly-once across restarts.
    """
    status_sql = "CASE WHEN NOT is_object THEN 'malformed' WHEN event_time IS NULL THEN 'no_event_time' ELSE 'ok' END"
    events = decode_messages(messages).selectExpr(
        "msg_offset", f"{status_sql} AS status", *MESSAGE_FIELDS
    )
    path = f"{job_dir}/table"
    writer = events.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{job_dir}/checkpoint"
    )
    return StreamJob(
        writer, lambda: messages.sparkSession.read.schema(events.schema).parquet(path)
    )


def count_long_trips(messages: DataFrame, miles: float = 5.0) -> DataFrame:
    """Count all available messages and the trips longer than ``miles``. The checkpoint is discarded afterwards."""
    spark = messages.sparkSession
    totals = decode_messages(messages, ["trip_distance"]).agg(
        F.count("*").alias("messages_read"),
        F.count_if(F.col("trip_distance") > miles).alias("long_trips"),
    )
    running_totals = [(0, 0)]
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: running_totals.extend(df.collect())
    )
    with scratch(spark) as scratch_dir:
        writer = writer.option("checkpointLocation", scratch_dir.folder)
        return StreamJob(
            writer,
            lambda: create_local_df(spark, running_totals[-1:], dict(totals.dtypes)),
        ).drain()


def stream_decode_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured topic into a typed event table and return the table."""
    return build_event_table_job(
        FolderTopic.in_data_folder(data_dir).stream(spark),
        new_output_path(spark, "events"),
    ).drain()


def stream_long_trip_count(
    spark: SparkSession, data_dir: str, miles: float = 5.0
) -> DataFrame:
    """Stream the captured topic and count its messages and the trips longer than ``miles``."""
    return count_long_trips(FolderTopic.in_data_folder(data_dir).stream(spark), miles)


STREAM_DECODE_TRIPS_SQL = f"""
SELECT * EXCLUDE (is_object), if(event_time IS NOT NULL, 'ok', if(is_object, 'no_event_time', 'malformed')) AS status
FROM ({DECODED_MESSAGES_SQL})
"""

STREAM_LONG_TRIP_COUNT_SQL = f"""
SELECT count(*) AS messages_read, count(*) FILTER (trip_distance > 5) AS long_trips FROM ({DECODED_MESSAGES_SQL})
"""
