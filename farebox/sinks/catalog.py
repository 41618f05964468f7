"""Manage tables and views in the session catalog, and tables accessed through Spark connectors."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farebox import storage
from farebox.layouts import Schema, to_ddl
from farebox.operators.frames import conform_to_schema, create_local_df
from farebox.sinks.files import require_safe_overwrite
from farebox.sources.monthly import read_with_source_names
from farebox.workspace import new_output_path

# Formats whose tables are registered in the catalog. Other connectors receive the table name as an option.
_FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro", "delta", "iceberg")
_TABLE_OPTIONS = {"jdbc": "dbtable"}


def create_unique_database(spark: SparkSession, prefix: str) -> str:
    """Create an empty catalog database on shared storage and return its unique name."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{location}}",
        location=new_output_path(spark, prefix),
    )
    return name


def create_external_table(
    spark: SparkSession,
    name: str,
    uri: str,
    patterns: Sequence[str],
    fallback_schema: Schema,
) -> DataFrame:
    """Create or replace an external table over the Parquet files under ``uri`` that match any glob pattern.

    No data is copied, and dropping the table leaves the files in place. The schema is merged from the files, using
    the widest type for each column. If no files match, the table is empty and uses ``fallback_schema``.
    """
    combined_glob = f"{{{','.join(patterns)}}}"
    options = {"path": f"{uri}/{combined_glob}"}
    if storage.glob(spark, options["path"]):
        schema = read_with_source_names(spark, [options["path"]]).schema
    else:
        # Spark rejects a path that matches no files, but accepts a pathGlobFilter that matches none.
        options = {
            "path": uri,
            "pathGlobFilter": combined_glob,
            "recursiveFileLookup": "true",
        }
        schema = StructType.fromDDL(to_ddl(fallback_schema))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, source="parquet", schema=schema, **options)


def replace_table(
    df: DataFrame,
    name: str,
    connector: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create or replace a named table through a Spark data source, then read it back.

    File-based tables get an explicit path, so a process can replace them even if they are not in its catalog.
    """
    spark = df.sparkSession
    options = dict(options or {})
    writer = df.write.format(connector).mode("overwrite")
    if connector in _FILE_FORMATS:
        require_safe_overwrite(
            df, options.setdefault("path", _get_default_location(spark, name))
        )
        writer.options(**options).saveAsTable(name)
        return spark.table(name)
    options[_TABLE_OPTIONS.get(connector, "table")] = name
    writer.options(**options).save()
    return spark.read.format(connector).options(**options).load()


def _get_default_location(spark: SparkSession, name: str) -> str:
    database, _, table = name.lower().rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{table}"


def ensure_table(spark: SparkSession, name: str, schema: Schema) -> None:
    """Create an empty table with the given schema if it does not already exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(schema)}) USING parquet")


def insert_rows(df: DataFrame, name: str, *, truncate: bool = False) -> None:
    """Insert rows into a table by column name, optionally truncating it first. The table definition is preserved."""
    target_schema = dict(df.sparkSession.table(name).dtypes)
    conform_to_schema(df, target_schema).write.insertInto(name, overwrite=truncate)


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view without materializing its query."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def describe_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """List ``table_name``, ``column_name`` and ``data_type`` for every column of the tables."""
    columns = [(name, *column) for name, df in tables.items() for column in df.dtypes]
    return create_local_df(
        spark,
        columns,
        dict.fromkeys(["table_name", "column_name", "data_type"], "string"),
    )
