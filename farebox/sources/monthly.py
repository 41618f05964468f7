"""Read monthly Parquet trip files with schema drift: columns are renamed, retyped, added and dropped over time."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.concurrency import run_concurrently
from farebox.layouts import Schema
from farebox.operators.frames import (
    conform_to_schema,
    create_local_df,
    union_all,
    with_canonical_names,
)
from farebox.operators.quality import require_columns
from farebox.periods import Period
from farebox.sources.tables import table_path

log = logging.getLogger(__name__)

_MAX_PART_ROWS = 2**36


class MissingFilesError(FileNotFoundError):
    """Raised when required monthly files are missing from the source."""


def file_name(service_column: str, month_column: str) -> Column:
    """Build a monthly file name such as ``green_tripdata_2020-04.parquet`` from service and month columns."""
    return F.concat(
        service_column,
        F.lit("_tripdata_"),
        F.substring(month_column, 1, len("yyyy-MM")),
        F.lit(".parquet"),
    )


def read_matching(
    spark: SparkSession, pattern: str, schema: Schema | None = None
) -> DataFrame:
    """Read all Parquet files or directories matching a glob pattern into one DataFrame with canonical column names.

    Spark's built-in schema merging fails when a column changes type. Instead, one footer is read per path, and
    paths with the same schema share a scan. Missing columns are null. Types come from ``schema`` if given, and
    are otherwise widened to a common type.
    """
    dfs = map(with_canonical_names, _build_scans_by_schema(spark, [pattern]))
    return union_all(conform_to_schema(df, schema) if schema else df for df in dfs)


def read_with_source_names(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read like ``read_matching``, but accept several patterns and keep the source column names."""
    return union_all(_build_scans_by_schema(spark, patterns))


def _build_scans_by_schema(
    spark: SparkSession, patterns: Sequence[str]
) -> list[DataFrame]:
    if not (paths := storage.glob_visible_paths(spark, patterns)):
        raise MissingFilesError(f"Nothing matches {', '.join(patterns)}")
    paths_by_schema = defaultdict(list)
    for path, schema in run_concurrently(
        spark, paths, lambda path: spark.read.parquet(path).schema
    ).items():
        paths_by_schema[schema].append(path)
    return [
        spark.read.schema(schema).parquet(*group)
        for schema, group in paths_by_schema.items()
    ]


@dataclass(frozen=True)
class MonthlySource:
    """A source of monthly files, located by a path template.

    ``trips/{service}_tripdata_{year}-{month}.parquet`` and ``trips/{service}/{year}/{month}`` resolve to one
    file or directory per month; ``{month}`` is zero-padded and ``{month_no}`` is not. A template without
    ``{year}`` refers to an archive: a single table for all months, with ``file_month`` and ``row_no`` columns.
    """

    template: str

    @classmethod
    def in_data_folder(cls, data_dir: str) -> Self:
        """Create a source for the archive tables in ``data_dir``."""
        return cls(table_path(data_dir, "{service}_trips"))

    def read(
        self,
        spark: SparkSession,
        services: Sequence[str],
        period: Period,
        *,
        skip_missing: bool,
    ) -> dict[str, DataFrame]:
        """Read in full the monthly files that overlap ``period``, returning a DataFrame per service that has any.

        Columns get canonical names, and ``file_month`` and ``row_no`` record each row's lineage. A missing
        file is logged if ``skip_missing`` is set and raises ``MissingFilesError`` otherwise. A file without
        a pickup time column is always an error.
        """
        months = period.months()
        if not months:
            return {}
        read_service = (
            self._read_files if "{year}" in self.template else self._read_archive
        )
        results_by_service = run_concurrently(
            spark, services, lambda service: read_service(spark, service, months)
        )
        missing_files = [
            f"{service} {month:%Y-%m}"
            for service, (_, available_months) in results_by_service.items()
            for month in months
            if month not in available_months
        ]
        if missing_files and not skip_missing:
            raise MissingFilesError(
                f"Missing monthly files: {', '.join(missing_files)}"
            )
        if missing_files:
            log.warning(
                "Skipping %d missing monthly files: %s",
                len(missing_files),
                ", ".join(missing_files),
            )
        return {
            service: trips_df
            for service, (trips_df, available_months) in results_by_service.items()
            if available_months
        }

    def _path(self, **values: object) -> str:
        path = self.template
        for name, value in values.items():
            path = path.replace(f"{{{name}}}", str(value))
        return path

    def _read_archive(
        self, spark: SparkSession, service: str, months: Sequence[date]
    ) -> tuple[DataFrame, set[date]]:
        archive_df = spark.read.parquet(self._path(service=service))
        trips_df = archive_df.filter(F.col("file_month").between(months[0], months[-1]))
        available_months = {
            row.file_month for row in trips_df.select("file_month").distinct().collect()
        }
        return _normalize_trips(trips_df), available_months

    def _read_files(
        self, spark: SparkSession, service: str, months: Sequence[date]
    ) -> tuple[DataFrame | None, set[date]]:
        def read_month(month: date) -> DataFrame | None:
            path = self._path(
                service=service,
                year=month.year,
                month=f"{month:%m}",
                month_no=month.month,
            )
            if not storage.exists(spark, path):
                return None
            return _normalize_trips(_with_row_no(spark.read.parquet(path))).withColumn(
                "file_month", F.lit(month)
            )

        dfs_by_month = {
            month: df
            for month, df in run_concurrently(spark, months, read_month).items()
            if df is not None
        }
        return union_all(dfs_by_month.values()) if dfs_by_month else None, set(
            dfs_by_month
        )


def _normalize_trips(df: DataFrame) -> DataFrame:
    return require_columns(with_canonical_names(df), "pickup_datetime")


def _with_row_no(df: DataFrame) -> DataFrame:
    """Add ``row_no`` if it is missing, ordering a month's rows by part file and then by row index."""
    if "row_no" in df.columns:
        return df
    numbered_df = df.selectExpr(
        "*", "_metadata.row_index AS row_no", "_metadata.file_name AS _part"
    )
    part_files = sorted(path.rpartition("/")[2] for path in df.inputFiles())
    if len(part_files) > 1:
        part_numbers_df = create_local_df(
            df.sparkSession,
            list(enumerate(part_files)),
            {"_part_no": "bigint", "_part": "string"},
        )
        numbered_df = numbered_df.join(part_numbers_df, "_part").withColumn(
            "row_no", F.expr(f"_part_no * {_MAX_PART_ROWS} + row_no")
        )
    return numbered_df.drop("_part", "_part_no")
