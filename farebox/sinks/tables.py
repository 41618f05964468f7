"""Incrementally maintained Parquet tables.

A table is a plain directory, partitioned by the day, week, month or year of a time column, or by a hash of its key.
An update reads and writes only the affected partitions. Concurrent writers are not supported. A multi-partition
update is not atomic for readers, but an interruption never loses retained rows, and rerunning the update completes it.
"""

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.functions.names import quoted
from farebox.layouts import Schema, to_ddl
from farebox.operators.frames import conform_to_schema, create_empty_df
from farebox.operators.salting import KEY_ROWS, is_potential_hot_key, salted_join
from farebox.periods import Grain, Period, period_start
from farebox.sinks.files import (
    NULL_PARTITION_VALUE,
    count_rows_per_partition,
    bin_pack_partitions,
    overwrite_partitions,
    save,
)
from farebox.workspace import scratch

PARTITION_COLUMN = "partition_start"
LOAD_ID_COLUMN = "load_id"

# A partition's start date or a bucket number. Rows with a null time go to the None partition.
PartitionValue = date | int | None


@dataclass(frozen=True)
class PartitionedTable:
    """A fixed-schema table at ``path`` with one directory per partition. Subclasses define the partitioning."""

    spark: SparkSession
    path: str
    layout: Schema

    _column: ClassVar[str]
    _column_type: ClassVar[str]

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self._scan([self.path] if storage.exists(self.spark, self.path) else [])

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the existing partitions that the rows of ``df`` map to."""
        return self._read_partitions(self._partitions_around(df))

    def truncate(self) -> None:
        """Remove all rows."""
        if storage.exists(self.spark, self.path):
            save(
                create_empty_df(self.spark, self._stored_layout()),
                self.path,
                [self._column],
            )

    def partitions(self) -> set[PartitionValue]:
        """List the existing partitions."""
        return set(
            map(
                self._partition_of,
                storage.glob(self.spark, f"{self.path}/{self._column}=*"),
            )
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        raise NotImplementedError

    def _parse(self, value: str) -> PartitionValue:
        """Parse the value part of a partition directory name."""
        raise NotImplementedError

    def _stored_layout(self) -> Schema:
        return {**self.layout, self._column: self._column_type}

    def _folder(self, partition: PartitionValue) -> str:
        return f"{self.path}/{self._column}={NULL_PARTITION_VALUE if partition is None else partition}"

    def _partition_of(self, partition_dir: str) -> PartitionValue:
        value = partition_dir.rpartition("=")[2]
        return None if value == NULL_PARTITION_VALUE else self._parse(value)

    def _partitions_around(self, df: DataFrame) -> set[PartitionValue]:
        """Return the existing partitions that ``df`` maps to. The date range or bucket count bounds the collect."""
        existing = self.partitions()
        return existing and existing & {
            value
            for (value,) in self._placed(df).select(self._column).distinct().collect()
        }

    def _read_partitions(self, partitions: Iterable[PartitionValue]) -> DataFrame:
        return self._scan(map(self._folder, partitions))

    def _scan(
        self, directories: Iterable[str], condition: Column | str = "true"
    ) -> DataFrame:
        if not (paths := sorted(directories)):
            return create_empty_df(self.spark, self.layout)
        reader = self.spark.read.schema(to_ddl(self._stored_layout())).option(
            "basePath", self.path
        )
        return (
            reader.parquet(*paths).filter(condition).select(*map(quoted, self.layout))
        )


@dataclass(frozen=True)
class TimePartitionedTable(PartitionedTable):
    """A table partitioned by ``time``, which is a column name or a SQL expression."""

    time: str
    grain: Grain = "month"

    _column = PARTITION_COLUMN
    _column_type = "date"

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all rows, or those in ``period`` without listing other partitions. A missing table reads as empty."""
        if period is None:
            return super().read()
        partition_range = Period.between(
            period_start(period.start, self.grain), period.end
        )
        in_period = partition_range.holds(PARTITION_COLUMN) & period.holds(
            F.expr(self.time)
        )
        return self._scan(map(self._folder, self._overlapping(period)), in_period)

    def _overlapping(self, period: Period) -> list[date]:
        return [
            day for day in self.partitions() if day and period.touches(day, self.grain)
        ]

    def _placed(self, df: DataFrame) -> DataFrame:
        day = F.to_date(F.expr(self.time))
        return df.withColumn(
            PARTITION_COLUMN, day if self.grain == "day" else F.trunc(day, self.grain)
        )

    def _parse(self, value: str) -> date:
        return date.fromisoformat(value)


class AppendOnlyTable(TimePartitionedTable):
    """An append-only table. Each load adds its own subdirectory to the partitions it writes to."""

    def append(self, df: DataFrame) -> str:
        """Append all rows without deduplicating, and return the load ID."""
        return self._append(df, None)

    def append_unseen(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not in the table yet. Keys must include the time and are compared null-safely."""
        partition_counts = count_rows_per_partition(self._placed(df), PARTITION_COLUMN)
        existing_df = self._read_partitions(self.partitions() & set(partition_counts))
        self._append(
            _join_on_keys(df, existing_df, keys, "left_anti"), partition_counts
        )

    def insert_new(self, df: DataFrame, key: str, delivery: str) -> DataFrame:
        """Insert the rows whose non-null ``key`` is new, and return the updated contents of their partitions.

        ``df`` may contain several batches, applied in ascending order of the ``delivery`` column. For each
        new key, all rows from the earliest batch that contains it are inserted. Rows with the same key must
        map to the same partition, so that only the partitions of ``df`` need to be scanned and an
        interrupted write can't split them. ``df`` is evaluated several times.
        """
        partition_counts = count_rows_per_partition(self._placed(df), PARTITION_COLUMN)
        affected_partitions = self.partitions() & set(partition_counts)
        unaffected_partitions = self.partitions() - affected_partitions
        keys_df = df.selectExpr(key, f"{delivery} AS _delivery", "false AS _stored")
        keys_df = keys_df.union(
            self._read_partitions(affected_partitions).selectExpr(key, "NULL", "true")
        )
        key_stats_df = keys_df.groupBy(key).agg(
            F.min("_delivery").alias("_first"),
            F.max("_delivery").alias("_last"),
            F.max("_stored").alias("_stored"),
            F.count("_delivery").alias(KEY_ROWS),
        )
        has_conflict = F.expr(f"_first < _last OR (_stored AND {KEY_ROWS} > 0)")
        with scratch(self.spark) as work:
            # Few keys conflict, so this join usually avoids shuffling the wide rows.
            conflicts_df = work.keep(
                key_stats_df.filter(has_conflict | is_potential_hot_key())
            )
            joined_df = salted_join(df, conflicts_df, key, df.columns, work, "left")
            self._append(
                joined_df.filter(
                    f"_stored IS NULL OR (NOT _stored AND {delivery} = _first)"
                ),
                partition_counts,
            )
        return self._read_partitions(self.partitions() - unaffected_partitions)

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows appended by the given load."""
        return self._scan(
            storage.glob(
                self.spark,
                f"{self.path}/{PARTITION_COLUMN}=*/{LOAD_ID_COLUMN}={load_id}",
            )
        )

    def _append(
        self, df: DataFrame, partition_counts: Mapping[PartitionValue, int] | None
    ) -> str:
        load_id = uuid.uuid4().hex
        # Columns that won't be written, such as a line number, still help distribute duplicate rows across tasks.
        packed_df = bin_pack_partitions(
            self._placed(conform_to_schema(df, {**dict(df.dtypes), **self.layout})),
            PARTITION_COLUMN,
            partition_counts,
        )
        output_df = packed_df.select(
            *self.layout, PARTITION_COLUMN, F.lit(load_id).alias(LOAD_ID_COLUMN)
        )
        overwrite_partitions(output_df, self.path, [PARTITION_COLUMN, LOAD_ID_COLUMN])
        return load_id

    def _stored_layout(self) -> Schema:
        return {**super()._stored_layout(), LOAD_ID_COLUMN: "string"}


class RewritableTable(PartitionedTable):
    """A copy-on-write table whose partitions are rewritten with their retained rows plus new ones."""

    def finish_stopped_change(self) -> None:
        """Restore the rows staged by an interrupted update. Every update runs this first."""
        for staging_path in storage.glob(self.spark, f"{self.path}/_changes/*"):
            self._publish(staging_path, None)

    def _rewrite(
        self,
        partitions: Collection[PartitionValue],
        retained_df: DataFrame,
        new_df: DataFrame | None,
    ) -> None:
        """Rewrite the existing ``partitions``. New rows are written once and may also create new partitions.

        The retained rows have no other copy, so they are staged first, with a manifest of the pending partitions.
        """
        if not partitions:
            self._write(retained_df if new_df is None else new_df)
            return
        with scratch(self.spark, f"{self.path}/_changes") as staging:
            retained_df.write.parquet(f"{staging.folder}/rows")
            storage.write_text(
                self.spark,
                f"{staging.folder}/pending",
                "\n".join(map(self._folder, partitions)),
            )
            self._publish(staging.folder, new_df)

    def _publish(self, staging_path: str, new_df: DataFrame | None) -> None:
        if pending_dirs := storage.read_text(
            self.spark, f"{staging_path}/pending"
        ).splitlines():
            staged_df = self.spark.read.schema(to_ddl(self.layout)).parquet(
                f"{staging_path}/rows"
            )
            output_df = staged_df if new_df is None else staged_df.union(new_df)
            self._overwrite(
                self.partitions() & set(map(self._partition_of, pending_dirs)),
                output_df,
            )
            storage.write_text(self.spark, f"{staging_path}/pending", "")

    def _overwrite(self, partitions: Iterable[PartitionValue], df: DataFrame) -> None:
        """Write ``df``, then truncate any of ``partitions`` that received no rows and so still has an old file."""
        old_files = {
            partition_dir: storage.find_any_entry(self.spark, partition_dir)
            for partition_dir in map(self._folder, partitions)
        }
        self._write(df)
        for partition_dir, old_file in old_files.items():
            if old_file and storage.exists(self.spark, old_file):
                save(create_empty_df(self.spark, self.layout), partition_dir)

    def _write(self, df: DataFrame) -> None:
        """Overwrite the partitions in ``df``. Rebalancing splits skewed ones without computing ``df`` twice."""
        overwrite_partitions(
            self._placed(df).hint("rebalance", self._column), self.path, [self._column]
        )


class MutableTable(TimePartitionedTable, RewritableTable):
    """A time-partitioned table that supports overwrites by period and upserts by key."""

    def rebuild(self, df: DataFrame, cluster_by: Sequence[str] = ()) -> None:
        """Overwrite the whole table. Sorting each file by ``cluster_by`` enables data skipping on read."""
        packed_df = bin_pack_partitions(
            self._placed(conform_to_schema(df, self.layout)), PARTITION_COLUMN
        )
        save(
            packed_df.sortWithinPartitions(PARTITION_COLUMN, *cluster_by),
            self.path,
            [PARTITION_COLUMN],
        )

    def replace_period(self, df: DataFrame, period: Period) -> None:
        """Replace the table's rows in ``period`` with those of ``df``. Input rows outside the period are ignored."""
        self.finish_stopped_change()
        in_period = period.holds(F.expr(self.time))
        new_df = conform_to_schema(df, self.layout).filter(in_period)
        affected_partitions = self._overlapping(period)
        if partial_partitions := [
            day
            for day in affected_partitions
            if not period.covers(Period.spanning(day, day, self.grain))
        ]:
            self._rewrite(
                affected_partitions,
                self._read_partitions(partial_partitions).filter(~in_period),
                new_df,
            )
        else:
            self._overwrite(affected_partitions, new_df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave the others unchanged."""
        self.finish_stopped_change()
        self._write(conform_to_schema(df, self.layout))

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        deletes_df: DataFrame | None = None,
        *,
        derived: bool = False,
    ) -> None:
        """Delete the existing rows whose key is in ``df`` or ``deletes_df`` (null-safe), then insert ``df``.

        With unique keys this is a merge; with duplicate keys, a delete and insert. Unless the time is part of
        the key, a row may change partition, so the existing keys are scanned to locate it. ``df`` is evaluated
        several times. Set ``derived`` if ``df`` is computed from the rows it replaces: it could not be
        recomputed after an interruption, so it is staged with the retained rows.
        """
        self.finish_stopped_change()
        new_df = conform_to_schema(df, self.layout)
        delete_keys_df = (
            new_df.select(*keys)
            if deletes_df is None
            else new_df.select(*keys).union(deletes_df.select(*keys))
        )
        changed_df = (
            delete_keys_df
            if self.time in keys
            else new_df.union(
                _join_on_keys(self.read(), delete_keys_df, keys, "left_semi")
            )
        )
        affected_partitions = self._partitions_around(changed_df)
        retained_df = _join_on_keys(
            self._read_partitions(affected_partitions),
            delete_keys_df,
            keys,
            "left_anti",
        )
        if derived:
            self._rewrite(affected_partitions, retained_df.union(new_df), None)
        else:
            self._rewrite(affected_partitions, retained_df, new_df)


@dataclass(frozen=True)
class BucketedTable(RewritableTable):
    """A table hash-partitioned on the ``key`` column into a fixed number of ``buckets``."""

    key: str
    buckets: int

    _column = "_bucket"
    _column_type = "int"

    def untouched_by(self, keys: DataFrame) -> set[PartitionValue]:
        """Return the existing buckets that none of the ``keys`` hashes to."""
        return self.partitions() - self._partitions_around(keys)

    def replace_keys(
        self,
        keys: DataFrame,
        df: DataFrame,
        unaffected_buckets: set[PartitionValue] | None = None,
    ) -> None:
        """Replace all rows for the given ``keys`` with ``df``. Every key in ``df`` must be in ``keys``.

        All existing buckets except ``unaffected_buckets`` are rewritten. Tables with the same key and bucket count can
        share one ``untouched_by`` result, which avoids scanning the keys for each table.
        """
        self.finish_stopped_change()
        affected_buckets = self.partitions() - (
            self.untouched_by(keys)
            if unaffected_buckets is None
            else unaffected_buckets
        )
        retained_df = _join_on_keys(
            self._read_partitions(affected_buckets), keys, [self.key], "left_anti"
        )
        self._rewrite(affected_buckets, retained_df, conform_to_schema(df, self.layout))

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self._column, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        )

    def _parse(self, value: str) -> int:
        return int(value)


def _join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi-join or anti-join on ``keys`` using null-safe equality."""
    right_keys_df = right_df.selectExpr(*[f"{key} AS _other_{key}" for key in keys])
    return left_df.join(
        right_keys_df,
        F.expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys)),
        how,
    )
