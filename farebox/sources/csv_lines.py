"""Read raw CSV files as a DataFrame of lines, and parse those lines into typed fields.

The trip feeds use no quoting, so every comma is a delimiter. Working on lines lets a job validate each file as a
whole while its lines are distributed across tasks, and distinguishes a malformed line from one with empty fields.

A source is either plain or gzipped CSV files (a single file, a glob pattern or a directory searched recursively), or
a Parquet table that already contains their lines. A file is identified by its name without ``.gz``.
"""

import logging
import re
from collections import Counter
from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox import storage
from farebox.functions.parsing import parse_field
from farebox.layouts import RAW_TABLE_SCHEMAS, Schema, to_ddl
from farebox.operators.frames import (
    create_empty_df,
    create_local_df,
    with_pushdown_barrier,
)
from farebox.periods import Period
from farebox.workspace import ScratchDir, create_persistent_scratch_dir

log = logging.getLogger(__name__)

_LINES_SCHEMA = RAW_TABLE_SCHEMAS["trip_csv_lines"]
_FILES_SCHEMA = {
    "uri": "string",
    "file_name": "string",
    "service": "string",
    "file_month": "date",
}
_MONTHLY_FILE_PATTERN = re.compile(r"([a-z]+)_tripdata_(\d{4})[-_](0[1-9]|1[0-2])")
_MONTHLY_DIR_PATTERN = re.compile(
    r"[/=]([a-z]+)/(?:\w+=)?(\d{4})/(?:\w+=)?(0?[1-9]|1[0-2])$"
)
_PLACEHOLDER_PATTERN = re.compile(r"\{(service|year|month|month_no)\}")
_LINES_PER_CHUNK = 500_000
_MAX_LOGGED_FILE_NAMES = 20


def read_lines(
    spark: SparkSession,
    source: str,
    work: ScratchDir | None = None,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read a source as ``file_name``, ``line_no`` (1-based), ``line_text``, ``service`` and ``file_month``.

    ``file_filter`` is a predicate on name, service or month; other files are not opened. Service and month are
    parsed from a file name like ``green_tripdata_2020-04.csv``, or else from directories like ``green/2020/04``,
    in which case they are prefixed to the name. Otherwise they are null. CSV files are staged in ``work`` or, if
    it is omitted, in a persistent scratch directory.
    """
    file_filter = F.lit(True) if file_filter is None else file_filter
    if source.rstrip("/").endswith(".parquet"):
        return (
            spark.read.schema(to_ddl(_LINES_SCHEMA)).parquet(source).filter(file_filter)
        )
    return _read_files(
        spark, [source], file_filter, work or create_persistent_scratch_dir(spark)
    )


def _read_files(
    spark: SparkSession, patterns: list[str], file_filter: Column, work: ScratchDir
) -> DataFrame:
    uris = spark.read.text(
        patterns, recursiveFileLookup=True, pathGlobFilter="*.{csv,csv.gz}"
    ).inputFiles()
    files_df = create_local_df(
        spark, [_parse_file_metadata(uri) for uri in uris], _FILES_SCHEMA
    ).filter(file_filter)
    files = files_df.collect()
    if not files:
        return create_empty_df(spark, _LINES_SCHEMA)
    if duplicate_names := [
        name
        for name, count in Counter(file.file_name for file in files).items()
        if count > 1
    ]:
        raise ValueError(
            f"Several files below {', '.join(patterns)} go by the name {duplicate_names[0]}"
        )
    paths = [storage.literal_pattern(unquote(file.uri)) for file in files]
    return _assign_line_numbers(spark.read.text(paths), files_df, work)


def _parse_file_metadata(uri: str) -> tuple[str, str, str | None, date | None]:
    directory, _, name = unquote(uri).removesuffix(".gz").rpartition("/")
    name_match = _MONTHLY_FILE_PATTERN.match(name)
    if not (match := name_match or _MONTHLY_DIR_PATTERN.search(directory)):
        return uri, name, None, None
    service = match[1]
    month = date(int(match[2]), int(match[3]), 1)
    return (
        uri,
        name if name_match else f"{service}_tripdata_{month:%Y-%m}_{name}",
        service,
        month,
    )


def _assign_line_numbers(
    text_df: DataFrame, files_df: DataFrame, work: ScratchDir
) -> DataFrame:
    """Assign line numbers within each file, even when a large file is split into many blocks.

    IDs are consecutive within a block, so each block's first ID and row count determine its line numbers. The
    IDs are materialized because Spark splits files differently when executors are added or removed. This also
    decompresses a gzip file only once, into chunks that can be parsed in parallel.
    """
    block_keys = ["file_path", "file_block_start"]
    columns = [
        "value AS line_text",
        "monotonically_increasing_id() AS counter",
        *[f"_metadata.{c}" for c in block_keys],
    ]
    indexed_df = work.keep(text_df.selectExpr(*columns), max_file_rows=_LINES_PER_CHUNK)
    blocks_df = indexed_df.groupBy(*block_keys).agg(
        F.min("counter").alias("first"), F.count("*").alias("length")
    )
    cumulative_lines = F.sum("length").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = blocks_df.select(
        *block_keys,
        (cumulative_lines - F.col("length") - F.col("first") + 1).alias("shift"),
    )
    block_metadata_df = work.keep(
        offsets_df.join(
            files_df, _strip_uri_scheme("file_path") == _strip_uri_scheme("uri")
        )
    )
    return (
        indexed_df.join(block_metadata_df, block_keys)
        .withColumn("line_no", F.expr("counter + shift"))
        .select(*_LINES_SCHEMA)
    )


def _strip_uri_scheme(uri_column: str) -> Column:
    """Strip the URI scheme, because Spark reports the same file as both ``file:/a`` and ``file:///a``."""
    return F.regexp_replace(uri_column, "^[^/]*/+", "")


def read_monthly_lines(
    spark: SparkSession,
    source: str,
    work: ScratchDir,
    services: Sequence[str],
    period: Period | None = None,
) -> DataFrame:
    """Read the lines of the given services' monthly files, optionally limited to the months in ``period``.

    A CSV directory tree is listed in full unless ``source`` is a path template like ``raw/{service}/{year}/{month}``.
    ``{month}`` is zero-padded and ``{month_no}`` is not. A month without files yields no lines.
    """
    service_filter = F.col("service").isin(*services)
    file_filter = (
        service_filter & period.holds("file_month") if period else service_filter
    )
    if not _PLACEHOLDER_PATTERN.search(source):
        return read_lines(spark, source, work, file_filter)
    months = period.months() if period else [None]
    paths = storage.glob_visible_paths(
        spark,
        {_place(source, service, month) for service in services for month in months},
    )
    if not paths:
        log.warning("%s has no files of the chosen services and months", source)
        return create_empty_df(spark, _LINES_SCHEMA)
    return _read_files(
        spark, [storage.literal_pattern(path) for path in paths], file_filter, work
    )


def _place(template: str, service: str, month: date | None) -> str:
    """Render a path template. Without a month, the result is a glob pattern that matches all months."""
    date_parts = (
        {"year": f"{month:%Y}", "month": f"{month:%m}", "month_no": str(month.month)}
        if month
        else {}
    )
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: {"service": service, **date_parts}.get(match[1], "*"), template
    )


def parse_lines(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Drop the header and replace each line's text with typed fields, mapped to ``schema`` by position.

    Empty, missing or unparsable fields become null, and extra fields are ignored.
    """
    passthrough_columns = [name for name in lines_df.columns if name != "line_text"]
    return _with_fields(lines_df, schema).select(*passthrough_columns, *schema)


def validate_lines(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse like ``parse_lines`` and add a ``defect`` column, which is null for valid lines.

    For a malformed line it is ``field_count``, or else the name of the first unparsable field.
    """
    passthrough_columns = [name for name in lines_df.columns if name != "line_text"]
    cases = [f"WHEN size(_fields) <> {len(schema)} THEN 'field_count'"]
    cases += [
        f"WHEN `{name}` IS NULL AND get(_fields, {position}) <> '' THEN '{name}'"
        for position, (name, data_type) in enumerate(schema.items())
        if data_type != "string"
    ]
    validated_df = with_pushdown_barrier(
        _with_fields(lines_df, schema), "defect", F.expr(f"CASE {' '.join(cases)} END")
    )
    return validated_df.select(*passthrough_columns, *schema, "defect")


def _with_fields(lines_df: DataFrame, schema: Schema) -> DataFrame:
    split_df = lines_df.filter("line_no <> 1").withColumn(
        "_fields", F.split("line_text", ",", len(schema) + 1)
    )
    fields = F.col("_fields")
    typed_columns = {
        name: parse_field(F.get(fields, index), schema[name])
        for index, name in enumerate(schema)
    }
    return split_df.withColumns(typed_columns)


def compute_file_statuses(
    lines_df: DataFrame, validated_df: DataFrame, max_bad_lines: int
) -> DataFrame:
    """Return each file's ``data_lines``, ``bad_lines`` and ``status`` (loaded or rejected).

    ``validated_df`` is the output of ``validate_lines``. Header-only files are included.
    """
    file_keys = ["file_name", "service", "file_month"]
    headers_df = lines_df.filter("line_no = 1").selectExpr(
        *file_keys, "false AS is_data", "NULL AS defect"
    )
    all_lines_df = validated_df.selectExpr(
        *file_keys, "true AS is_data", "defect"
    ).unionByName(headers_df)
    counts_df = all_lines_df.groupBy(*file_keys).agg(
        F.count_if("is_data").alias("data_lines"), F.count("defect").alias("bad_lines")
    )
    status = F.when(F.col("bad_lines") <= max_bad_lines, "loaded").otherwise("rejected")
    return counts_df.withColumn("status", status)


def filter_accepted_lines(
    validated_df: DataFrame, file_statuses_df: DataFrame, work: ScratchDir
) -> DataFrame:
    """Keep the valid lines of the files that ``compute_file_statuses`` did not reject.

    The rejected file names are materialized first. There are usually few, so the join can avoid shuffling the lines.
    """
    valid_df = validated_df.filter("defect IS NULL").drop("defect")
    return valid_df.join(
        work.keep(_select_rejected_file_names(file_statuses_df)),
        "file_name",
        "left_anti",
    )


def log_rejected_files(file_statuses_df: DataFrame, path: str) -> None:
    """Log the number of rejected files, the first few names, and the ``path`` of the full status table."""
    rejected_df = _select_rejected_file_names(file_statuses_df)
    if names := [
        row.file_name
        for row in rejected_df.orderBy("file_name").take(_MAX_LOGGED_FILE_NAMES)
    ]:
        total = (
            rejected_df.count() if len(names) == _MAX_LOGGED_FILE_NAMES else len(names)
        )
        log.warning(
            "Rejected %d files, which are all listed in %s: %s",
            total,
            path,
            ", ".join(names),
        )


def _select_rejected_file_names(file_statuses_df: DataFrame) -> DataFrame:
    return file_statuses_df.filter("status = 'rejected'").select("file_name")


def build_field_cast_sql(field_expr: str, data_type: str) -> str:
    """Build the DuckDB SQL expression that casts one CSV field to ``data_type``."""
    if data_type == "string":
        return f"nullif({field_expr}, '')"
    pattern, sql_type = {
        "int": ("-?[0-9]+", "INTEGER"),
        "bigint": ("-?[0-9]+", "BIGINT"),
        "double": ("-?([0-9]+[.]?[0-9]*|[.][0-9]+)", "DOUBLE"),
        "timestamp_ntz": (
            "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}",
            "TIMESTAMP",
        ),
    }[data_type]
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast({field_expr} AS {sql_type}) END"


def build_parsed_lines_sql(table: str, schema: Schema) -> str:
    """Build the DuckDB query that returns a table's data lines with their typed fields and a ``bad`` flag."""
    fields = {
        name: f"fields[{position}]" for position, name in enumerate(schema, start=1)
    }
    casts_sql = ", ".join(
        f"{build_field_cast_sql(expr, schema[name])} AS {name}"
        for name, expr in fields.items()
    )
    unparsable_sql = " OR ".join(
        f"({name} IS NULL AND {expr} <> '')" for name, expr in fields.items()
    )
    return f"""
    SELECT *, len(fields) <> {len(schema)} OR {unparsable_sql} AS bad
    FROM (SELECT *, {casts_sql}
          FROM (SELECT *, string_split(line_text, ',') AS fields FROM {table} WHERE line_no > 1))
    """
