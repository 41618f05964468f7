"""Read CSV files by header name when their schema is not known in advance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.names import (
    COLUMN_ALIASES,
    parse_header_names,
    find_header_index,
)
from farebox.functions.parsing import matches_type_format, parse_field
from farebox.layouts import Schema
from farebox.operators.salting import count_key_rows, salted_join
from farebox.sinks.files import write_parquet
from farebox.sources.csv_lines import (
    build_field_cast_sql,
    log_rejected_files,
    read_lines,
)
from farebox.sources.tables import table_path
from farebox.workspace import create_persistent_scratch_dir, new_output_path

COMMON_FIELDS = {
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
}
SAMPLE_LINES = 1000


def locate_columns(
    lines_df: DataFrame, schema: Schema, required_column: str
) -> DataFrame:
    """Return each file's header ``positions`` for the schema's columns, rejecting files without ``required_column``."""
    headers_df = lines_df.filter("line_no = 1").select(
        "file_name", parse_header_names(F.col("line_text")).alias("names")
    )
    files_df = (
        lines_df.groupBy("file_name")
        .agg(count_key_rows())
        .join(headers_df, "file_name", "left")
    )
    positions = F.struct(
        *[find_header_index(F.col("names"), name).alias(name) for name in schema]
    )
    status = F.when(F.isnull(f"positions.{required_column}"), "rejected").otherwise(
        "loaded"
    )
    return (
        files_df.withColumn("positions", positions)
        .withColumn("status", status)
        .drop("names")
    )


def union_by_header(
    lines_df: DataFrame,
    status_path: str,
    schema: Schema = COMMON_FIELDS,
    required_column: str = "pickup_datetime",
) -> DataFrame:
    """Read the schema's columns from every accepted file, matching them by header name.

    Each file's status is written to ``status_path`` before any data line is parsed. Missing
    columns and unparsable fields become null.
    """
    file_status_df = write_parquet(
        locate_columns(lines_df, schema, required_column), status_path
    )
    log_rejected_files(file_status_df, status_path)
    joined_df = salted_join(
        lines_df,
        file_status_df,
        "file_name",
        ["line_no"],
        create_persistent_scratch_dir(lines_df.sparkSession),
    )
    accepted_df = joined_df.filter("line_no <> 1 AND status = 'loaded'")
    typed_columns = [
        parse_field(F.get("fields", f"positions.{name}"), schema[name]).alias(name)
        for name in schema
    ]
    return accepted_df.withColumn("fields", F.split("line_text", ",")).select(
        "file_name", "line_no", "service", *typed_columns
    )


def infer_types(
    lines_df: DataFrame, sample_size: int | None = SAMPLE_LINES
) -> DataFrame:
    """Infer each file's column types from its first ``sample_size`` data lines, or from all lines if None.

    Lines are aggregated by field count, and only the group that matches the header's field count is used.
    This avoids joining every line to its header.
    """
    sample_df = (
        lines_df
        if sample_size is None
        else lines_df.filter(F.col("line_no") <= sample_size + 1)
    )
    cells_df = sample_df.withColumn("fields", F.split("line_text", ",")).select(
        "file_name",
        "line_no",
        F.size("fields").alias("width"),
        F.posexplode("fields").alias("column_index", "text"),
    )
    key_columns = ["file_name", "width", "column_index"]
    type_counts_df = (
        cells_df.filter("line_no > 1")
        .groupBy(*key_columns, _infer_narrowest_type(F.col("text")).alias("kind"))
        .count()
    )
    column_stats_df = type_counts_df.groupBy(*key_columns).agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.expr("sum(count) FILTER (WHERE kind IS NULL) AS empty"),
    )
    common_type_sql = """
        CASE WHEN size(kinds) = 1 THEN kinds[0] WHEN kinds = array('bigint', 'double') THEN 'double' ELSE 'string' END
    """
    headers_df = cells_df.filter("line_no = 1").withColumnRenamed("text", "column_name")
    return headers_df.join(column_stats_df, key_columns, "left").selectExpr(
        "file_name",
        "column_index",
        "column_name",
        f"{common_type_sql} AS inferred_type",
        "zeroifnull(empty) AS empty_values",
    )


def _infer_narrowest_type(text: Column) -> Column:
    """Return the name of the narrowest type that matches a field, or null if the field is empty."""
    return (
        F.when(matches_type_format(text, "bigint"), "bigint")
        .when(matches_type_format(text, "double"), "double")
        .when(parse_field(text, "timestamp_ntz").isNotNull(), "timestamp")
        .when(text != "", "string")
    )


def csv_union_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV files of all services by header name, skipping files without a pickup time column."""
    lines_df = read_lines(spark, table_path(data_dir, "trip_csv_lines"))
    return union_by_header(lines_df, new_output_path(spark, "csv-headers"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a schema for each CSV file from its first 1,000 data lines."""
    return infer_types(read_lines(spark, table_path(data_dir, "trip_csv_lines")))


def _named_field_sql(name: str) -> str:
    aliases = (name, *COLUMN_ALIASES.get(name, ()))
    positions_sql = ", ".join(f"list_position(names, '{alias}')" for alias in aliases)
    return f"{build_field_cast_sql(f'fields[coalesce({positions_sql})]', COMMON_FIELDS[name])} AS {name}"


CSV_UNION_BY_HEADER_SQL = f"""
WITH headers AS (
    SELECT file_name,
           [lower(replace(translate(trim(name), ' -', '__'), '__', '_')) FOR name IN string_split(line_text, ',')]
               AS names
    FROM trip_csv_lines WHERE line_no = 1
)
SELECT file_name, line_no, service, {", ".join(map(_named_field_sql, COMMON_FIELDS))}
FROM (SELECT *, string_split(line_text, ',') AS fields FROM trip_csv_lines WHERE line_no > 1)
JOIN headers USING (file_name)
WHERE list_has_any(names, ['pickup_datetime', 'tpep_pickup_datetime', 'lpep_pickup_datetime'])
"""

CSV_SCHEMA_INFERENCE_SQL = f"""
WITH lines AS (SELECT file_name, line_no, string_split(line_text, ',') AS fields FROM trip_csv_lines),
header AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS column_name,
           unnest(range(len(fields)))::INT AS column_index
    FROM lines WHERE line_no = 1
),
cells AS (
    SELECT header.*, fields[column_index + 1] AS cell, nullif(cell, '') AS filled
    FROM header LEFT JOIN (FROM lines WHERE line_no BETWEEN 2 AND 1001) AS sampled
      ON sampled.file_name = header.file_name AND len(fields) = width
)
SELECT file_name, column_index, column_name,
       CASE count(filled)
            WHEN 0 THEN 'string'
            WHEN count(*) FILTER (regexp_full_match(filled, '-?[0-9]+')) THEN 'bigint'
            WHEN count({build_field_cast_sql("filled", "double")}) THEN 'double'
            WHEN count({build_field_cast_sql("filled", "timestamp_ntz")}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (cell = '') AS empty_values
FROM cells GROUP BY file_name, column_index, column_name
"""
