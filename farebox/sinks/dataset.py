"""Named tables that persist across processes without a metastore server.

A dataset is a directory containing a JSON definition for each table and the data files of its native (managed)
tables. Any process with the directory path can list, query and replace the tables.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.concurrency import run_concurrently
from farebox.functions.names import quoted
from farebox.operators.frames import create_empty_df, union_all
from farebox.sinks.files import save
from farebox.sources.monthly import read_with_source_names

_DESCRIPTION_SCHEMA = {
    **dict.fromkeys(["table_name", "column_name", "table_kind", "data_type"], "string"),
    **dict.fromkeys(["row_count", "filled_values"], "bigint"),
}


@dataclass(frozen=True)
class Dataset:
    """A file-based catalog of tables at ``location``."""

    spark: SparkSession
    location: str

    def replace_external(self, name: str, patterns: Sequence[str]) -> DataFrame:
        """Create or replace an external table over the Parquet files matching the glob patterns, and return it.

        The files are neither copied nor modified, and the schema is inferred from them. At least one file must
        already exist; matching files added later are included in subsequent reads.
        """
        qualified_patterns = [
            storage.qualify_path(self.spark, pattern) for pattern in patterns
        ]
        df = read_with_source_names(self.spark, qualified_patterns)
        storage.write_text(
            self.spark,
            self._definition_path(name),
            json.dumps({"kind": "external", "files": qualified_patterns}),
        )
        return df

    def replace_native(self, name: str, df: DataFrame) -> None:
        """Create or replace a table whose data files are managed by the dataset."""
        definition_path = self._definition_path(name)
        save(df, f"{self.location}/{name}")
        storage.write_text(self.spark, definition_path, json.dumps({"kind": "native"}))

    def kinds(self) -> dict[str, str]:
        """Map each table name to its kind, ``external`` or ``native``."""
        paths = storage.glob(self.spark, f"{self.location}/_tables/*.json")
        names = [path.rpartition("/")[2].removesuffix(".json") for path in paths]
        return {name: self._definition(name)["kind"] for name in names}

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        if patterns := self._definition(name).get("files"):
            return read_with_source_names(self.spark, patterns)
        return self.spark.read.parquet(f"{self.location}/{name}")

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, registering the tables it mentions as temporary views in the session."""
        for name in self.kinds():
            if name.lower() in query.lower():
                self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def describe(self) -> DataFrame:
        """Profile every column of every table: table kind, data type, row count and non-null count."""
        table_kinds = self.kinds()

        def describe_table(name: str) -> DataFrame:
            df = self.table(name)
            column_stats = [
                F.struct(
                    *map(F.lit, (name, column, table_kinds[name], data_type)),
                    F.count("*"),
                    F.count(quoted(column)),
                )
                for column, data_type in df.dtypes
            ]
            return (
                df.agg(F.array(*column_stats).alias("columns"))
                .select(F.inline("columns"))
                .toDF(*_DESCRIPTION_SCHEMA)
            )

        return union_all(
            [
                create_empty_df(self.spark, _DESCRIPTION_SCHEMA),
                *run_concurrently(self.spark, table_kinds, describe_table).values(),
            ]
        )

    def _definition(self, name: str) -> dict:
        if not (
            definition_json := storage.read_text(
                self.spark, self._definition_path(name)
            )
        ):
            raise LookupError(f"{self.location} has no table {name}")
        return json.loads(definition_json)

    def _definition_path(self, name: str) -> str:
        if not (name.isascii() and name.isidentifier()) or name.startswith("_"):
            raise ValueError(
                f"{name!r} is no table name: use a letter and then letters, digits and underscores"
            )
        return f"{self.location}/_tables/{name}.json"
