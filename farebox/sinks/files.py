"""Write Parquet tables with full or per-partition overwrites."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.functions.names import quoted
from farebox.layouts import Schema, to_ddl
from farebox.operators.frames import create_local_df
from farebox.session import get_shuffle_partitions

# Spark's placeholder for null values in partition directory names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Maximum rows per write task, minimum rows to justify a task, and per-file overhead measured in rows.
_MAX_TASK_ROWS = 4_000_000
_MIN_TASK_ROWS = 20_000
_FILE_COST_ROWS = 4_000

# Entries that a completed or interrupted Spark write leaves in its output directory.
_TABLE_MARKER_PATTERNS = ("_SUCCESS", "part-*", "_temporary", ".spark-staging-*")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    *,
    overwrite: bool = True,
    compression: str | None = None,
) -> DataFrame:
    """Create or replace a Parquet table partitioned by ``partition_cols``, then read it back.

    Without ``overwrite``, an existing path raises an error. With it, only an existing table is replaced,
    so a mistyped path can't delete unrelated files or the job's input.
    """
    save(df, path, partition_cols, overwrite=overwrite, compression=compression)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def save(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    *,
    overwrite: bool = True,
    compression: str | None = None,
) -> None:
    """Write like ``write_parquet``, but skip reading the result back to avoid a file listing."""
    if overwrite:
        require_safe_overwrite(df, path, partition_cols)
    writer = df.write.option("partitionOverwriteMode", "static")
    mode = "overwrite" if overwrite else "errorifexists"
    writer.parquet(
        path, mode=mode, partitionBy=list(partition_cols), compression=compression
    )


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    compression: str | None = None,
) -> None:
    """Overwrite only the partitions present in ``df``. Spark stages each one in full, then moves it into place."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_cols),
        compression=compression,
    )


def list_partition_values(df: DataFrame, partition_cols: Sequence[str]) -> list[tuple]:
    """Collect the distinct value combinations of ``partition_cols``, which must have low cardinality."""
    return sorted(map(tuple, df.select(*partition_cols).distinct().collect()), key=str)


def build_partition_path(
    path: str, partition_cols: Sequence[str], partition_values: Sequence
) -> str:
    """Build the Hive-style partition path for values that need no escaping, such as words, numbers and dates."""
    segments = (
        f"{name}={NULL_PARTITION_VALUE if value is None else value}"
        for name, value in zip(partition_cols, partition_values)
    )
    return "/".join([path, *segments])


def read_partitions(
    spark: SparkSession, path: str, partition_paths: Sequence[str], schema: Schema
) -> DataFrame:
    """Read the given partitions of the table at ``path`` without listing the others."""
    reader = spark.read.schema(to_ddl(schema))
    return (
        (reader.option("basePath", path) if partition_paths else reader)
        .parquet(*partition_paths)
        .select(*schema)
    )


def require_safe_overwrite(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Raise ``FileExistsError`` if ``path`` contains something other than a table, or contains the input of ``df``.

    Spark clears the output path before it evaluates ``df``.
    """
    spark = df.sparkSession
    if not storage.exists(spark, path) or not (
        entry := storage.find_any_entry(spark, path)
    ):
        return
    marker_patterns = [
        *_TABLE_MARKER_PATTERNS,
        *[f"{column}=*" for column in partition_cols],
    ]
    if not storage.glob(spark, f"{path}/{{{','.join(marker_patterns)}}}"):
        raise FileExistsError(
            f"{path} holds something other than a table, and is left as it is"
        )
    table_dir = PurePosixPath(entry).parent
    if any(
        PurePosixPath(unquote(uri)).is_relative_to(table_dir) for uri in df.inputFiles()
    ):
        raise FileExistsError(
            f"{path} holds this job's own input, and is left as it is"
        )


def write_single_file(report_df: DataFrame, path: str) -> DataFrame:
    """Write an aggregated report as one file. Unlike ``coalesce``, repartitioning keeps the aggregation parallel."""
    return write_parquet(report_df.repartition(1), path)


def repartition_evenly(
    df: DataFrame,
    partition_cols: Sequence[str],
    partition_values: Sequence[tuple],
    files_per_partition: int | None,
    identity: Sequence[str],
) -> DataFrame:
    """Repartition so each output partition gets ``files_per_partition`` evenly sized files, with one task per file.

    ``partition_values`` lists the distinct combinations of ``partition_cols`` and is used to index the output
    partitions. They share tasks only if they outnumber the session's shuffle partitions.

    ``identity`` names the columns that distinguish rows. Their hash selects the file, so the assignment is
    deterministic across task retries. With ``files_per_partition=None``, Spark instead splits each partition
    into files of its advisory partition size, which suits skewed partitions or those of unknown size.
    """
    if files_per_partition is None:
        return df.hint("rebalance", *partition_cols)
    if files_per_partition < 1:
        raise ValueError(f"A folder needs at least one file, not {files_per_partition}")
    index_schema = {
        "_number": "int",
        **{f"_{name}": dict(df.dtypes)[name] for name in partition_cols},
    }
    partition_index_df = create_local_df(
        df.sparkSession,
        [(index, *values) for index, values in enumerate(partition_values)],
        index_schema,
    )
    indexed_df = df.join(
        F.broadcast(partition_index_df),
        [F.expr(f"{name} <=> _{name}") for name in partition_cols],
        "left",
    )
    task_id = F.col("_number") * files_per_partition + F.pmod(
        F.xxhash64(*identity), files_per_partition
    )
    num_task_groups = min(
        len(partition_values), get_shuffle_partitions(df.sparkSession)
    )
    assigned_df = indexed_df.select(*df.columns, task_id.cast("int").alias("_task"))
    return assigned_df.repartitionById(
        max(1, num_task_groups) * files_per_partition, "_task"
    ).drop("_task")


def count_rows_per_partition(df: DataFrame, partition_col: str) -> dict:
    """Collect the row count for each value of ``partition_col``, which must have low cardinality."""
    return dict(df.groupBy(partition_col).count().collect())


def bin_pack_partitions(
    df: DataFrame, partition_col: str, estimated_counts: Mapping | None = None
) -> DataFrame:
    """Balance rows across write tasks while minimizing the number of output files.

    Each value of ``partition_col`` gets an offset range based on its row count, and the total range is split
    evenly across tasks: a small partition goes to one task, while a skewed one spans many. ``estimated_counts``
    may be approximate. Without it, counting requires an extra scan of ``df``, though only of that column.
    """
    spark = df.sparkSession
    partition_counts = list(
        (
            count_rows_per_partition(df, partition_col)
            if estimated_counts is None
            else estimated_counts
        ).items()
    )
    *start_offsets, total_cost = accumulate(
        (count + _FILE_COST_ROWS for _, count in partition_counts), initial=0
    )
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, total_cost // _MIN_TASK_ROWS
    )
    num_tasks = max(1, target_parallelism, math.ceil(total_cost / _MAX_TASK_ROWS))
    partition_ranges = [
        (*entry, start) for entry, start in zip(partition_counts, start_offsets)
    ]
    ranges_df = create_local_df(
        spark,
        partition_ranges,
        {
            "_folder": dict(df.dtypes)[partition_col],
            "_rows": "bigint",
            "_start": "bigint",
        },
    )
    # Salt the hash with the input partition ID to spread exact duplicates. The ID is stable across task retries.
    row_offset = F.col("_start") + F.pmod(
        F.xxhash64(*df.columns, F.spark_partition_id()), "_rows"
    )
    joined_df = df.join(
        F.broadcast(ranges_df),
        F.col(partition_col).eqNullSafe(F.col("_folder")),
        "left",
    )
    assigned_df = joined_df.select(
        *df.columns,
        (row_offset * num_tasks / max(1, total_cost)).cast("int").alias("_task"),
    )
    return assigned_df.repartitionById(num_tasks, "_task").drop("_task")


def compute_file_stats(table_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``file_count`` and mean file size ``avg_mb`` for each partition of a stored table."""
    files_df = table_df.groupBy(
        *partition_cols, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return files_df.groupBy(*partition_cols).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        (F.avg("file_size") / 1_000_000).alias("avg_mb"),
    )
