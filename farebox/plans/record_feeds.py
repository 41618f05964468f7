"""Load paginated records from a user-supplied function into a table, inferring the schema from all fields."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farebox.functions.names import quoted, snake_case, make_unique_name
from farebox.operators.frames import union_all
from farebox.sinks.files import write_parquet
from farebox.sources.json_pages import parse_strict_json, log_unparsable_pages
from farebox.sources.tables import read_table
from farebox.workspace import new_output_path, scratch

PAGE_NO = "_page_no"
RECORD_INDEX = "_record_index"

# Bit flags for value kinds. A column's combined bitmask selects its Spark type; unlisted masks fall back to string.
_BOOLEAN, _INTEGER, _NUMBER, _OTHER = 1, 2, 4, 8
_SPARK_TYPE_BY_KIND = {
    _BOOLEAN: "boolean",
    _INTEGER: "bigint",
    _NUMBER: "double",
    _INTEGER | _NUMBER: "double",
}

_PAGE_ARROW_SCHEMA = pa.schema(
    {
        "page_no": pa.int64(),
        "items": pa.int32(),
        "kinds": pa.map_(pa.string(), pa.int32()),
        "records": pa.list_(pa.map_(pa.string(), pa.string())),
    }
)


def load_records(
    spark: SparkSession,
    request_batches: Iterable[DataFrame],
    page: Callable[..., Iterable],
    path: str,
) -> DataFrame:
    """Overwrite the table at ``path`` with the records from all pages before the first empty page.

    ``request_batches`` yields DataFrames with increasing ``page_no`` and may be unbounded, like
    ``generate_page_batches``. Executors call ``page`` with each request's columns as keyword arguments. It yields
    that page's records as mappings; other items are skipped. If it raises ``ValueError``, the page is logged as
    unparsable and loading continues.

    Each field becomes a snake_case column whose type is inferred from all its values: boolean, bigint, double or,
    as a fallback, string. Non-string values in a string column are serialized as compact JSON.
    """
    with scratch(spark) as scratch_dir:
        page_batches = []
        for batch_df in request_batches:
            pages = scratch_dir.keep(
                batch_df.mapInArrow(
                    partial(_read_pages, page), from_arrow_schema(_PAGE_ARROW_SCHEMA)
                )
            )
            (first_empty_page,) = pages.where("items = 0").agg(F.min("page_no")).first()
            page_batches.append(
                pages
                if first_empty_page is None
                else pages.where(F.col("page_no") < first_empty_page)
            )
            if first_empty_page is not None:
                break
        pages = union_all(page_batches)
        log_unparsable_pages(pages.where("items IS NULL").select("page_no"))
        columns = {PAGE_NO: F.col("page_no"), RECORD_INDEX: F.col("index")}
        for name, kind_mask in sorted(
            pages.select(F.explode("kinds"))
            .groupBy("key")
            .agg(F.bit_or("value"))
            .collect()
        ):
            columns[make_unique_name(name, columns)] = F.col("record")[name].cast(
                _SPARK_TYPE_BY_KIND.get(kind_mask, "string")
            )
        records = pages.select(
            "page_no", F.posexplode("records").alias("index", "record")
        ).where("record IS NOT NULL")
        return write_parquet(
            records.select(*[column.alias(name) for name, column in columns.items()]),
            path,
        )


def json_array(response: str, **_request: object) -> list:
    """Parse ``response`` as a JSON array. Use as the ``page`` function when requests already include the response."""
    if not isinstance(items := parse_strict_json(response), list):
        raise ValueError("The page is no JSON array")
    return items


def unpivot_records(records: DataFrame) -> DataFrame:
    """Unpivot the output of ``load_records`` to one row per non-null value, with its column name and data type."""
    cell_structs = [
        F.struct(
            F.lit(name),
            F.lit(data_type),
            (
                F.col(quoted(name))
                if data_type in ("bigint", "double")
                else F.lit(None)
            ).cast("double"),
            (
                F.col(quoted(name))
                if data_type in ("boolean", "string")
                else F.lit(None)
            ).cast("string"),
        )
        for name, data_type in records.drop(PAGE_NO, RECORD_INDEX).dtypes
    ]
    cell_type = "struct<column_name: string, data_type: string, number_value: double, text_value: string>"
    unpivoted_df = records.select(
        PAGE_NO,
        RECORD_INDEX,
        F.inline(F.array(*cell_structs).cast(f"array<{cell_type}>")),
    )
    return unpivoted_df.where("number_value IS NOT NULL OR text_value IS NOT NULL")


def _read_pages(
    page: Callable[..., Iterable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    to_column_name = lru_cache(4096)(snake_case)
    for batch in batches:
        for request in batch.to_pylist():
            try:
                serialized_page = _serialize_page(list(page(**request)), to_column_name)
            except ValueError:
                serialized_page = {}
            yield pa.RecordBatch.from_pylist(
                [{"page_no": request["page_no"], **serialized_page}], _PAGE_ARROW_SCHEMA
            )


def _serialize_page(items: list, to_column_name: Callable[[str], str]) -> dict:
    """Serialize a page's values as strings and collect a bitmask of the value kinds in each column."""
    kind_masks: dict[str, int] = defaultdict(int)

    def serialize_record(record: Mapping) -> Iterator[tuple[str, bytes | None]]:
        for name, value in {
            to_column_name(field): value for field, value in record.items()
        }.items():
            kind_masks[name] |= _infer_kind(value)
            if value is not None:
                text = value if isinstance(value, str) else _to_compact_json(value)
                yield name, text.encode(errors="replace")

    records = [
        list(serialize_record(item)) if isinstance(item, Mapping) else None
        for item in items
    ]
    return {"items": len(items), "kinds": list(kind_masks.items()), "records": records}


def _to_compact_json(value: object) -> str:
    """Serialize a value as compact JSON. Ints and finite floats use ``repr`` to avoid encoder setup overhead."""
    if (type(value) is float and math.isfinite(value)) or type(value) is int:
        return repr(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _infer_kind(value: object) -> int:
    if isinstance(value, str):
        return _OTHER
    if isinstance(value, float):
        return _NUMBER
    if isinstance(value, bool):
        return _BOOLEAN
    if isinstance(value, int):
        return _INTEGER if -(2**63) <= value < 2**63 else _NUMBER
    return 0 if value is None else _OTHER


def rides_all_fields_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all fields of the recorded ride feed through a page function and return one row per non-null value."""
    rides = load_records(
        spark,
        [read_table(spark, data_dir, "ride_pages")],
        json_array,
        new_output_path(spark, "rides"),
    )
    return unpivot_records(rides).withColumnsRenamed(
        {PAGE_NO: "page_no", RECORD_INDEX: "ride_index"}
    )


RIDES_ALL_FIELDS_LOAD_SQL = r"""
WITH pages AS (
    SELECT page_no, try_cast(response AS JSON)->'$[*]' AS rides FROM ride_pages
    WHERE json_type(try_cast(response AS JSON)) = 'ARRAY'
),
rides AS (
    SELECT page_no, unnest(range(len(rides)))::INT AS ride_index, unnest(rides) AS ride FROM pages
    WHERE NOT EXISTS (FROM pages AS earlier WHERE earlier.page_no < pages.page_no AND len(earlier.rides) = 0)
),
cells AS (
    SELECT page_no, ride_index, lower(regexp_replace(field.key, '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS column_name,
           field.type AS kind, field.value->>'$' AS content
    FROM (FROM rides WHERE json_type(ride) = 'OBJECT'), json_each(ride) AS field
    QUALIFY row_number() OVER (PARTITION BY page_no, ride_index, column_name ORDER BY field.id DESC) = 1
),
types AS (
    SELECT column_name,
           CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT') AND try_cast(content AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                ELSE 'string' END AS data_type
    FROM cells WHERE kind <> 'NULL' GROUP BY column_name
)
SELECT page_no, ride_index, column_name, data_type,
       CASE WHEN data_type IN ('bigint', 'double') THEN try_cast(content AS DOUBLE) END AS number_value,
       CASE WHEN data_type IN ('boolean', 'string') THEN content END AS text_value
FROM cells JOIN types USING (column_name) WHERE kind <> 'NULL'
"""
