"""File-backed and Kafka topics of unkeyed text messages, read as ``msg_offset`` and ``payload`` columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.layouts import MESSAGE_SCHEMA, to_ddl
from farebox.sources.tables import table_path

# By default the file source ignores files over a week older than the newest one, which can skip copied files.
UNLIMITED_FILE_AGE = "36500d"


class Topic(Protocol):
    """A message log whose offsets increase in arrival order."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current contents as a batch."""

    def publish(self, payloads: DataFrame) -> None:
        """Append the ``payload`` column to the topic, blocking until all messages are written."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each micro-batch reads up to ``files_per_batch`` (default: all), oldest first."""

    path: str
    files_per_batch: int | None = None

    @classmethod
    def in_data_folder(cls, data_dir: str) -> Self:
        """Open the captured ``trip_messages`` topic in a data directory."""
        return cls(table_path(data_dir, "trip_messages"))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the files as a stream."""
        reader = spark.readStream.schema(to_ddl(MESSAGE_SCHEMA)).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all files as a batch."""
        return spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self.path)

    def publish(self, payloads: DataFrame) -> None:
        """Append files in parallel. Offsets continue from the current maximum, with gaps between Spark partitions."""
        spark = payloads.sparkSession
        max_offset = (
            self.read(spark).agg(F.max("msg_offset")).first()[0]
            if storage.exists(spark, self.path)
            else None
        )
        offset = F.monotonically_increasing_id() + (
            0 if max_offset is None else max_offset + 1
        )
        payloads.select(offset.alias("msg_offset"), "payload").write.parquet(
            self.path, mode="append"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package in the Spark session."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe from the earliest offset. Offsets are tracked in the job's checkpoint, not committed to Kafka."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self._subscription()).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read from the earliest to the latest offset as a batch."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self._subscription()).load()
        )

    def publish(self, payloads: DataFrame) -> None:
        """Publish from all tasks in parallel. Delivery is at-least-once: a retried task resends its messages."""
        records = payloads.select(F.encode("payload", "UTF-8").alias("value"))
        records.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Project Kafka source records to the message schema. Offsets are only ordered within each ``msg_partition``."""
    return records.selectExpr(
        "offset AS msg_offset",
        "CAST(value AS string) AS payload",
        "partition AS msg_partition",
    )


def open_topic(uri: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port/name``, or a ``FolderTopic`` for any other URI."""
    if not uri.startswith("kafka://"):
        return FolderTopic(uri)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name)
