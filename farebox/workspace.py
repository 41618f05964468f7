"""Working directories on shared storage.

Intermediate results are materialized as Parquet under the directory configured in
``spark.checkpoint.dir``. This truncates lineage in a way that survives executor loss. It also gives the
planner accurate size statistics, so Spark uses a broadcast join only when a result really is small, and
a shuffle join otherwise.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from farebox import storage


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared working directory, defaulting to one under the warehouse if all executors can access it."""
    context = spark.sparkContext
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return root.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not re.fullmatch(
        r"local(\[.*\])?", context.master
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{warehouse_dir.rstrip('/')}/farebox-work"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, for use when the caller specifies no output location."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class ScratchDir:
    """A private directory for the intermediate results of one step."""

    spark: SparkSession
    folder: str
    held: list[DataFrame] = field(default_factory=list, repr=False, compare=False)

    def new_path(self) -> str:
        """Return a unique path inside the directory."""
        return f"{self.folder}/{uuid.uuid4().hex}"

    def keep(self, df: DataFrame, max_file_rows: int = 0) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, optionally limiting the number of rows per file."""
        path = self.new_path()
        df.write.option("maxRecordsPerFile", max_file_rows).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def hold(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the ``scratch`` block exits.

        This writes no files and preserves lineage, so Spark can recompute partitions after executor loss. Use it for
        narrow results that are only a few transformations away from a materialized one.
        """
        self.held.append(df)
        return df.persist()


def create_persistent_scratch_dir(spark: SparkSession) -> ScratchDir:
    """Return a scratch directory that is not cleaned up, for intermediate results that a returned lazy query reads."""
    return ScratchDir(spark, new_output_path(spark, "scratch"))


@contextmanager
def scratch(spark: SparkSession, parent: str | None = None) -> Iterator[ScratchDir]:
    """Create a scratch directory that is deleted when the block succeeds and retained if it fails."""
    directory = f"{parent or get_shared_root(spark)}/scratch-{uuid.uuid4().hex}"
    file_system, path = storage.resolve_hadoop_path(spark, directory)
    file_system.mkdirs(path)
    scratch_dir = ScratchDir(spark, directory)
    try:
        yield scratch_dir
    finally:
        for df in reversed(scratch_dir.held):
            df.unpersist()
    file_system.delete(path, True)
