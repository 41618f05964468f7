"""Deduplicate a topic's trips into a table, however late or often they are redelivered.

Duplicates can arrive at any time, so a watermark could never safely evict streaming state. Batches are deduplicated
against the target table instead. Duplicates share an event time, so each batch scans only its own week partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sinks.tables import AppendOnlyTable
from farebox.streaming.jobs import StreamJob, for_each_batch
from farebox.streaming.messages import MESSAGE_FIELDS, decode_messages


def build_trip_dedup_job(messages: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that appends new trips, deduplicated on all eight decoded fields, each with its earliest offset.

    Messages without a valid event time are skipped. Replays are idempotent because stored trips are not appended again.
    """
    trips = (
        decode_messages(messages)
        .filter("event_time IS NOT NULL")
        .select("msg_offset", *MESSAGE_FIELDS)
    )
    table = AppendOnlyTable(
        messages.sparkSession,
        f"{job_dir}/table",
        dict(trips.dtypes),
        "event_time",
        "week",
    )

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*MESSAGE_FIELDS).agg(
            F.min("msg_offset").alias("msg_offset")
        )

    writer = for_each_batch(
        trips,
        job_dir,
        lambda df, _: table.append_unseen(df, list(MESSAGE_FIELDS)),
        deduplicate_batch,
    )
    return StreamJob(writer, table.read)
