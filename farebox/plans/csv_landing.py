"""Load CSV files of any schema, quoted or not, into a Parquet landing zone with all values kept as strings.

Files with the same header share a table, and each table is written by one Spark job. Quoted fields may contain
line breaks, so files are not splittable: like a gzip file, each is read by a single task.
"""

import csv
import gzip
import hashlib
import io
import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.concurrency import run_concurrently
from farebox.functions.names import quoted, make_unique_name
from farebox.layouts import to_ddl
from farebox.operators.frames import create_empty_df, create_local_df, union_all
from farebox.sinks.files import save, write_parquet

SOURCE_FILE = "_source_file"

_FILES_SCHEMA = {
    "file_path": "string",
    "table_name": "string",
    "header": "array<string>",
}
_COLUMN_STATS_SCHEMA = {
    "file_path": "string",
    "column_index": "int",
    **dict.fromkeys(["row_count", "filled_values", "total_length"], "bigint"),
    **dict.fromkeys(["min_value", "max_value"], "string"),
}
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "maxColumns": 1_000_000,
}


@dataclass(frozen=True)
class CsvLandingZone:
    """A directory with one table per distinct header, plus a ``files`` manifest that maps each file to its table."""

    spark: SparkSession
    folder: str

    def load(self, patterns: Sequence[str]) -> DataFrame:
        """Load the plain or gzip UTF-8 files matching the glob patterns, replacing the last load. Return ``files``.

        Values are not trimmed or cast. Empty and missing fields are null; extra fields and empty lines are ignored.
        Column names come from the header, and empty or duplicate names are numbered to make them unique.
        """
        paths = storage.glob_visible_paths(self.spark, patterns)
        if not paths:
            raise FileNotFoundError(f"Nothing matches {', '.join(patterns)}")
        paths_by_header = defaultdict(list)
        for path, header in run_concurrently(self.spark, paths, self._header).items():
            if header:
                paths_by_header[header].append(path)
        run_concurrently(
            self.spark,
            paths_by_header,
            lambda header: self._land(header, paths_by_header[header]),
        )
        manifest_rows = [
            (path, _table_name_for_header(header), list(header))
            for header, group in paths_by_header.items()
            for path in group
        ]
        return write_parquet(
            create_local_df(self.spark, manifest_rows, _FILES_SCHEMA),
            f"{self.folder}/files",
        )

    def table(self, name: str) -> DataFrame:
        """Read a landing table or the ``files`` manifest."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def profile(self) -> DataFrame:
        """Profile the stored tables per file and column: row count, non-null count, total length, min and max."""
        manifest_df = self.table("files")
        table_names = [
            name for (name,) in manifest_df.select("table_name").distinct().collect()
        ]
        table_stats_dfs = run_concurrently(
            self.spark,
            table_names,
            lambda name: _compute_column_stats(self.table(name)),
        ).values()
        columns_df = manifest_df.select(
            "file_path", F.posexplode("header").alias("column_index", "column_name")
        )
        stats_df = union_all(
            [create_empty_df(self.spark, _COLUMN_STATS_SCHEMA), *table_stats_dfs]
        )
        return columns_df.join(stats_df, ["file_path", "column_index"], "left").fillna(
            0
        )

    def _header(self, path: str) -> tuple[str, ...]:
        with storage.open_binary_stream(self.spark, path) as file:
            text_stream = io.TextIOWrapper(
                gzip.open(file) if path.endswith(".gz") else file,
                "utf-8-sig",
                "replace",
                "",
            )
            return tuple(next(filter(None, csv.reader(text_stream)), ()))

    def _land(self, header: Sequence[str], paths: Sequence[str]) -> None:
        column_names = [SOURCE_FILE]
        for name in header:
            column_names.append(make_unique_name(name, column_names))
        reader = self.spark.read.schema(
            to_ddl({f"field{index}": "string" for index in range(len(header))})
        )
        raw_df = reader.options(**_CSV_OPTIONS).csv(
            list(map(storage.literal_pattern, paths))
        )
        # Spark URI-encodes file paths and may add an empty authority. Undo both to match the paths in file listings.
        decoded_path = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        source_path = F.regexp_replace(decoded_path, "^([^/]*)///", "$1/")
        save(
            raw_df.select(source_path, "*").toDF(*column_names),
            f"{self.folder}/{_table_name_for_header(header)}",
        )


def _table_name_for_header(header: Sequence[str]) -> str:
    return f"layout_{hashlib.sha256(json.dumps(header).encode()).hexdigest()[:16]}"


def _compute_column_stats(df: DataFrame) -> DataFrame:
    """Compute all column statistics in a single aggregation, then unpivot to one row per file and column."""
    stats_structs = [
        F.struct(
            F.lit(index).alias("column_index"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled_values"),
            F.sum(F.length(column)).alias("total_length"),
            F.min(column).alias("min_value"),
            F.max(column).alias("max_value"),
        )
        for index, column in enumerate(map(quoted, df.columns[1:]))
    ]
    file_stats_df = df.groupBy(SOURCE_FILE).agg(
        F.array(*stats_structs).alias("columns")
    )
    return file_stats_df.select(
        F.col(SOURCE_FILE).alias("file_path"), F.inline("columns")
    )
