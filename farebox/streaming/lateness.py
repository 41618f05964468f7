"""Late-data handling with per-message watermarks, so that results don't depend on micro-batch boundaries.

Spark only advances its watermark between micro-batches, so the rows it drops depend on processing speed.
Here, a message's watermark is the maximum event time at any earlier offset, minus the allowed lateness.
This requires totally ordered offsets, as in a single-partition topic, but not a single task: the running
maximum within a batch is computed in parallel.

State is passed between batches through two alternating slots. Each batch reads the previous batch's slot
and writes its own, so a batch replayed after a restart starts from the same state.
"""

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farebox import storage
from farebox.functions.times import ntz_to_utc, seconds_between, timestamp_literal
from farebox.layouts import to_ddl
from farebox.operators.frames import create_empty_df, union_with_label
from farebox.operators.ordering import greater, with_preceding_max
from farebox.sinks.files import save
from farebox.sinks.tables import MutableTable
from farebox.streaming.jobs import (
    KeyedTable,
    StreamJob,
    for_each_batch,
    get_state_slot_path,
)
from farebox.streaming.messages import DECODED_MESSAGES_SQL, decode_messages
from farebox.streaming.sessions import (
    SESSION,
    SESSION_KEY,
    merge_sessions,
    session_table,
    sessions_sql,
    stretches,
)
from farebox.streaming.topics import FolderTopic
from farebox.streaming.windows import LATENESS, PICKUP_KEY, PICKUP_WINDOW, tumble
from farebox.workspace import create_persistent_scratch_dir, new_output_path, scratch

# Inclusive upper bounds, in seconds, of the buckets used by ``compute_lateness_profile``.
LATENESS_THRESHOLDS = (0, 5, 60, 300, 3600, 86400)

_COUNTS_SCHEMA = {"num_trips": "bigint", "late_trips": "bigint"}
_STORED_COUNTS_SCHEMA = {**PICKUP_KEY, **_COUNTS_SCHEMA, "last_batch": "bigint"}


class StreamProgress(NamedTuple):
    """The maximum offset and maximum event time seen so far."""

    offset: int | None = None
    newest: datetime | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the progress from a JSON file written by ``save``."""
        offset, max_event_time = json.loads(storage.read_text(spark, path))
        return cls(offset, max_event_time and datetime.fromisoformat(max_event_time))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the progress to a JSON file."""
        storage.write_text(spark, path, json.dumps(self, default=datetime.isoformat))


def _require_single_partition(messages: DataFrame) -> DataFrame:
    """Assert that all messages come from partition 0, since offsets are not ordered across partitions."""
    if "msg_partition" not in messages.columns:
        return messages
    assertion = F.assert_true(
        F.col("msg_partition") == 0,
        "Arrival order needs a topic with a single partition",
    )
    return messages.filter(assertion.isNull())


def _for_each_batch_with_watermark(
    messages: DataFrame,
    folder: str,
    lateness: timedelta,
    handler: Callable[[DataFrame, int, datetime], None],
) -> DataStreamWriter:
    """Call ``handler`` with each batch's events (plus a ``watermark`` column), batch ID and end-of-batch watermark."""
    spark = messages.sparkSession
    decoded = decode_messages(
        _require_single_partition(messages), ["event_time", "pulocationid"]
    ).filter("event_time IS NOT NULL")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        previous = (
            StreamProgress.load(
                spark, get_state_slot_path(folder, "progress", batch_id - 1)
            )
            if batch_id
            else StreamProgress()
        )
        min_offset, max_offset, max_event_time = events.agg(
            F.min("msg_offset"), F.max("msg_offset"), F.max("event_time")
        ).first()
        if None not in (min_offset, previous.offset) and min_offset <= previous.offset:
            raise ValueError(
                f"Offset {min_offset} arrived after offset {previous.offset}"
            )
        current = StreamProgress(
            greater(previous.offset, max_offset),
            greater(previous.newest, max_event_time),
        )
        running_max_df = with_preceding_max(
            events, "newest", "event_time", "msg_offset", previous.newest
        )
        watermark = current.newest - lateness if current.newest else datetime.min
        handler(
            running_max_df.withColumn("watermark", F.col("newest") - lateness),
            batch_id,
            watermark,
        )
        current.save(spark, get_state_slot_path(folder, "progress", batch_id))

    return for_each_batch(
        decoded.select("msg_offset", "event_time", "pulocationid"),
        folder,
        process_batch,
    )


def late_counts_job(
    messages: DataFrame, folder: str, lateness: timedelta = LATENESS
) -> StreamJob:
    """Build a job that counts on-time and late trips per five-minute window and location.

    A trip is late if it arrives after its window has closed. Each row stores the ID of the last batch
    applied to it, so a replayed batch is not double-counted.
    """
    spark = messages.sparkSession
    table = MutableTable(
        spark, f"{folder}/table", _STORED_COUNTS_SCHEMA, "window_start", "week"
    )

    def upsert_counts(events: DataFrame, batch_id: int, _watermark: datetime) -> None:
        table.finish_stopped_change()
        with scratch(spark) as scratch_dir:
            batch_counts = scratch_dir.keep(_count_by_lateness(events))
            stored_counts = table.read_around(batch_counts).alias("stored")
            joined = batch_counts.alias("new").join(
                stored_counts, list(PICKUP_KEY), "left"
            )
            totals = joined.filter(
                f"last_batch IS DISTINCT FROM {batch_id}"
            ).selectExpr(
                *PICKUP_KEY,
                *[
                    f"new.{name} + zeroifnull(stored.{name}) AS {name}"
                    for name in _COUNTS_SCHEMA
                ],
                f"{batch_id} AS last_batch",
            )
            table.upsert(totals, list(PICKUP_KEY), derived=True)

    return StreamJob(
        _for_each_batch_with_watermark(messages, folder, lateness, upsert_counts),
        lambda: table.read().drop("last_batch"),
    )


def _count_by_lateness(events: DataFrame) -> DataFrame:
    """Count on-time and late trips per window and location. A trip is late if its watermark is in a later window."""
    event_window, watermark_window = (
        F.floor(F.unix_seconds(ntz_to_utc(name)) / PICKUP_WINDOW.total_seconds())
        for name in ("event_time", "watermark")
    )
    late_count = F.count_if(event_window < watermark_window)
    aggregations = [
        (F.count("*") - late_count).alias("num_trips"),
        late_count.alias("late_trips"),
    ]
    return tumble(
        events.filter("pulocationid IS NOT NULL"),
        PICKUP_WINDOW,
        ["pulocationid"],
        aggregations,
    )


def closed_sessions_job(
    messages: DataFrame,
    folder: str,
    lateness: timedelta = LATENESS,
    table: KeyedTable | None = None,
) -> StreamJob:
    """Build a job that emits each pickup session once the watermark passes its end, and drops late messages.

    An accepted message can never extend an emitted session, so output rows are final and never overlap. Only open
    sessions are kept as state, about one per location. Dropped messages are recorded for ``reconcile_sessions``.
    """
    spark = messages.sparkSession
    closed_table = table or session_table(spark, f"{folder}/table")

    def emit_closed_sessions(
        events: DataFrame, batch_id: int, watermark: datetime
    ) -> None:
        is_closed = F.col("session_end") < timestamp_literal(watermark)
        with scratch(spark) as scratch_dir:
            valid_events = events.filter("pulocationid IS NOT NULL")
            flagged_events = scratch_dir.keep(
                valid_events.withColumn(
                    "late", F.expr("(event_time < watermark) IS TRUE")
                )
            )
            partial_sessions = stretches(flagged_events.filter("NOT late")).select(
                *SESSION
            )
            if batch_id:
                partial_sessions = partial_sessions.union(
                    _read_sessions(
                        spark, get_state_slot_path(folder, "open", batch_id - 1)
                    )
                )
            sessions = scratch_dir.keep(merge_sessions(partial_sessions))
            closed_table.upsert(sessions.filter(is_closed), list(SESSION_KEY))
            save(
                sessions.filter(~is_closed),
                get_state_slot_path(folder, "open", batch_id),
            )
            save(
                stretches(flagged_events.filter("late")).select(*SESSION),
                f"{folder}/dropped/{batch_id}",
            )
        storage.write_text(spark, f"{folder}/last_batch", str(batch_id))

    return StreamJob(
        _for_each_batch_with_watermark(
            messages, folder, lateness, emit_closed_sessions
        ),
        closed_table.read,
    )


def reconcile_sessions(closed_sessions: DataFrame, folder: str) -> DataFrame:
    """Union the output of ``closed_sessions_job`` with its open sessions and dropped messages.

    Every valid message is counted in exactly one row. ``status`` is ``closed`` for emitted sessions, ``open`` for
    those the watermark has not passed yet, and ``dropped`` for late messages, which are sessionized separately.
    """
    spark = closed_sessions.sparkSession
    last_batch_id = int(storage.read_text(spark, f"{folder}/last_batch") or 0)
    open_sessions = _read_sessions(
        spark, get_state_slot_path(folder, "open", last_batch_id)
    )
    dropped_sessions = merge_sessions(_read_sessions(spark, f"{folder}/dropped"))
    all_sessions = union_with_label(
        "status",
        {"closed": closed_sessions, "open": open_sessions, "dropped": dropped_sessions},
    )
    return all_sessions.select(*SESSION, "status")


def _read_sessions(spark: SparkSession, path: str) -> DataFrame:
    if not storage.exists(spark, path):
        return create_empty_df(spark, SESSION)
    return spark.read.schema(to_ddl(SESSION)).parquet(path, recursiveFileLookup=True)


def compute_lateness_profile(messages: DataFrame) -> DataFrame:
    """Count messages by the smallest ``LATENESS_THRESHOLDS`` value that would accept them, or null if none would."""
    decoded = decode_messages(
        _require_single_partition(messages), ["event_time"]
    ).filter("event_time IS NOT NULL")
    events = create_persistent_scratch_dir(messages.sparkSession).keep(
        decoded.select("msg_offset", "event_time")
    )
    running_max_df = with_preceding_max(events, "newest", "event_time", "msg_offset")
    lag_df = running_max_df.select(
        F.greatest(seconds_between("event_time", "newest"), F.lit(0)).alias("behind")
    )
    bucket = F.coalesce(
        *[
            F.when(F.col("behind") <= threshold, threshold)
            for threshold in LATENESS_THRESHOLDS
        ]
    )
    return lag_df.groupBy(bucket.alias("lateness_seconds")).agg(
        F.count("*").alias("messages"), F.max("behind").alias("max_seconds_behind")
    )


def stream_late_drop_counts(
    spark: SparkSession, data_dir: str, lateness: timedelta = LATENESS
) -> DataFrame:
    """Replay the captured topic in arrival order and return on-time and late trip counts per window and location."""
    messages = FolderTopic.in_data_folder(data_dir).stream(spark)
    return late_counts_job(
        messages, new_output_path(spark, "late-counts"), lateness
    ).drain()


def stream_late_drop_sessions(
    spark: SparkSession, data_dir: str, lateness: timedelta = LATENESS
) -> DataFrame:
    """Replay the captured topic in arrival order and return the closed, open and dropped sessions."""
    messages = FolderTopic.in_data_folder(data_dir).stream(spark)
    folder = new_output_path(spark, "closed-sessions")
    return reconcile_sessions(
        closed_sessions_job(messages, folder, lateness).drain(), folder
    )


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lateness distribution of the captured messages, to help choose an allowed lateness."""
    return compute_lateness_profile(FolderTopic.in_data_folder(data_dir).read(spark))


_WATERMARKED_EVENTS_SQL = f"""
SELECT *, max(event_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
       newest - INTERVAL 5 SECOND AS watermark, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start
FROM ({DECODED_MESSAGES_SQL}) WHERE event_time IS NOT NULL
"""

STREAM_LATE_DROP_COUNTS_SQL = f"""
SELECT window_start, pulocationid, count(*) FILTER (window_start + INTERVAL 5 MINUTE <= watermark) AS late_trips,
       count(*) - late_trips AS num_trips
FROM ({_WATERMARKED_EVENTS_SQL}) WHERE pulocationid IS NOT NULL GROUP BY window_start, pulocationid
"""

CLOSED_SESSIONS_SQL = f"""
WITH stamped AS ({_WATERMARKED_EVENTS_SQL})
SELECT * FROM ({sessions_sql("FROM stamped WHERE watermark IS NULL OR event_time >= watermark")})
WHERE session_end < (SELECT max(event_time) - INTERVAL 5 SECOND FROM stamped)
"""

STREAM_LATE_DROP_SESSIONS_SQL = f"""
WITH stamped AS ({_WATERMARKED_EVENTS_SQL})
SELECT *, if(session_end < (SELECT max(event_time) - INTERVAL 5 SECOND FROM stamped), 'closed', 'open') AS status
FROM ({sessions_sql("FROM stamped WHERE watermark IS NULL OR event_time >= watermark")})
UNION ALL
SELECT *, 'dropped' FROM ({sessions_sql("FROM stamped WHERE event_time < watermark")})
"""

MESSAGE_LATENESS_PROFILE_SQL = f"""
SELECT list_min([step FOR step IN {list(LATENESS_THRESHOLDS)} IF step >= behind]) AS lateness_seconds,
       count(*) AS messages, max(behind) AS max_seconds_behind
FROM (SELECT greatest(date_diff('second', event_time, newest), 0) AS behind FROM ({_WATERMARKED_EVENTS_SQL})) GROUP BY 1
"""
