"""Helpers for running streaming queries and persisting their results.

Each job has one directory that holds its ``checkpoint`` and, by default, its ``table``. A job restarted
with the same directory resumes from its checkpoint.
"""

import logging
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from farebox.workspace import scratch

log = logging.getLogger(__name__)

_LISTENER_WAIT_SECONDS = 30


class KeyedTable(Protocol):
    """A sink that stores one row per key, such as a ``MutableTable`` or a ``DatabaseTable``."""

    def upsert(
        self, df: DataFrame, keys: Sequence[str], obsolete: DataFrame | None = None
    ) -> None:
        """Update rows with matching keys, insert the rest, and delete the keys in ``obsolete``."""

    def read(self) -> DataFrame:
        """Read all rows."""


class _WatermarkDropListener(StreamingQueryListener):
    """Logs how many rows the watermark drops in each micro-batch of the query ``name``, until it terminates."""

    def __init__(self, spark: SparkSession) -> None:
        self.name = f"farebox_{uuid.uuid4().hex}"
        self.ended = threading.Event()
        self._spark = spark
        self._run_id = None
        self._total = 0

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        num_dropped = sum(
            operator.numRowsDroppedByWatermark
            for operator in event.progress.stateOperators
        )
        if num_dropped and event.progress.name == self.name:
            self._total += num_dropped
            log.warning(
                "Dropped %d updates to windows that the watermark had closed, %d in all",
                num_dropped,
                self._total,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._spark.streams.removeListener(self)
            self.ended.set()


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a callable that reads its result.

    For a watermarked stream, set ``watched_in`` to its Spark session to log the number of dropped late rows.
    """

    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    watched_in: SparkSession | None = None

    def drain(self) -> DataFrame:
        """Process all new input with an ``availableNow`` trigger, then stop and return the result."""
        query, listener = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if listener:
            listener.ended.wait(_LISTENER_WAIT_SECONDS)
        return self.result()

    def follow(self, interval: str = "10 seconds") -> StreamingQuery:
        """Run in the background with a processing-time trigger until the returned query is stopped."""
        return self._start(processingTime=interval)[0]

    def _start(
        self, **trigger_options: object
    ) -> tuple[StreamingQuery, _WatermarkDropListener | None]:
        writer = self.writer.trigger(**trigger_options)
        if not self.watched_in:
            return writer.start(), None
        listener = _WatermarkDropListener(self.watched_in)
        self.watched_in.streams.addListener(listener)
        return writer.queryName(listener.name).start(), listener


def for_each_batch(
    stream_df: DataFrame,
    job_dir: str,
    handler: Callable[[DataFrame, int], None],
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch's new or updated rows and its batch ID.

    Each batch is materialized first, after the optional ``transform``. It is therefore computed only once,
    however often ``handler`` reads it, and ``handler`` runs in the caller's session, where adaptive query
    execution is enabled. The last batch can be replayed after a restart, so ``handler`` must be idempotent.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(spark) as scratch_dir:
            handler(
                scratch_dir.keep(transform(batch_df) if transform else batch_df),
                batch_id,
            )

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    return writer.foreachBatch(process_batch)


def get_state_slot_path(job_dir: str, state_name: str, batch_id: int) -> str:
    """Return one of two alternating state paths, so that a replayed batch can still read the previous batch's state."""
    return f"{job_dir}/{state_name}/{batch_id % 2}"


def build_upsert_job(
    totals: DataFrame,
    job_dir: str,
    table: KeyedTable,
    keys: Sequence[str],
    watermarked: bool,
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into a table. Updates are full totals, so replays are idempotent."""
    writer = for_each_batch(
        totals, job_dir, lambda batch_df, _: table.upsert(batch_df, keys)
    )
    return StreamJob(writer, table.read, totals.sparkSession if watermarked else None)
