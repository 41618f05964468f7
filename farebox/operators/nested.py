"""Normalize nested JSON documents into flat parent and child tables without a declared schema.

Objects are flattened into columns named ``parent__field``. Each array is exploded into a child table, named
after its path, with one row per element; scalar elements go into the column ``value``. Each row has a
``_row_id``. A child row also has its parent's id in ``_parent_id``, its own array index in
``_list_index`` and the index of the enclosing array element, if any, in ``_parent_index``. Unless ``value``
is already a string column, ``_value_text`` preserves the text representation of scalar elements.

Field names are only converted from camel case to snake case. A name that collides with an earlier field or a
loader metadata column gets a numeric suffix.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StructType,
    VariantType,
)

from farebox.functions.names import snake_case, make_unique_name

DOCUMENT = "_document"
ROW_ID = "_row_id"
PARENT_ID = "_parent_id"
LIST_INDEX = "_list_index"
PARENT_INDEX = "_parent_index"
VALUE_TEXT = "_value_text"
LOAD_ID = "_load_id"
LOADER_COLUMNS = (ROW_ID, PARENT_ID, LIST_INDEX, PARENT_INDEX, VALUE_TEXT, LOAD_ID)

_COLUMN_TYPES = {
    BooleanType: "boolean",
    LongType: "bigint",
    DecimalType: "double",
    DoubleType: "double",
    NullType: None,
}

# Path from the document root to a value. Each segment is a field name, or None for every element of an array.
Path = tuple[str | None, ...]


@dataclass(frozen=True)
class Shape:
    """The schema at one JSON path: a scalar type, an object, an array, or a mix of these."""

    scalar: str | None = None
    fields: dict[str, "Shape"] = field(default_factory=dict)
    items: "Shape | None" = None
    mixed: bool = False

    def needs_spelling(self, in_list: bool = False) -> bool:
        """Return whether a number such as 1.50 may be stored as a string, so parsing must preserve its raw text."""
        needed_here = (
            self.scalar == "double"
            and in_list
            or self.scalar == "string"
            and self.mixed
        )
        needed_by_items = self.items is not None and self.items.needs_spelling(
            in_list=True
        )
        return (
            needed_here
            or needed_by_items
            or any(field_shape.needs_spelling() for field_shape in self.fields.values())
        )

    def as_text(self) -> "Shape":
        """Return the same structure with every scalar typed as a string."""
        fields = {
            name: field_shape.as_text() for name, field_shape in self.fields.items()
        }
        return Shape(
            self.scalar and "string", fields, self.items and self.items.as_text()
        )


def infer_shape(documents_df: DataFrame) -> Shape:
    """Infer the schema of the variant column ``_document`` from all rows, so that rare fields are included.

    Requires one scan, plus one for each path that mixes different kinds of values.
    """
    case_sensitive_df = _to_case_sensitive_session(documents_df.select(DOCUMENT))
    (merged_schema,) = case_sensitive_df.agg(F.schema_of_variant_agg(DOCUMENT)).first()
    return _shape_from_type(_parse_variant_schema(merged_schema), case_sensitive_df, ())


def _to_case_sensitive_session(df: DataFrame) -> DataFrame:
    """Move a DataFrame to a new case-sensitive session, so Spark doesn't merge the fields ``Key`` and ``key``."""
    session = df.sparkSession.newSession()
    session.conf.set("spark.sql.caseSensitive", True)
    view_name = f"documents_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(f"global_temp.{view_name}")
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _parse_variant_schema(variant_schema: str) -> DataType:
    struct_ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    return DataType.fromDDL(f"root {struct_ddl}")["root"].dataType


def _shape_from_type(data_type: DataType, documents_df: DataFrame, path: Path) -> Shape:
    if isinstance(data_type, StructType):
        return Shape(
            fields={
                f.name: _shape_from_type(f.dataType, documents_df, (*path, f.name))
                for f in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return Shape(
            items=_shape_from_type(data_type.elementType, documents_df, (*path, None))
        )
    if isinstance(data_type, VariantType):
        return _infer_mixed_shape(documents_df, path)
    return Shape(scalar=_column_type(data_type))


def _column_type(data_type: DataType) -> str | None:
    return _COLUMN_TYPES.get(type(data_type), "string")


def _infer_mixed_shape(documents_df: DataFrame, path: Path) -> Shape:
    """Infer separate schemas for the scalars, objects and arrays found at the same path."""
    value = F.col(DOCUMENT)
    values_df = documents_df
    for segment in path:
        nested_value = (
            F.explode(_variant_items(value))
            if segment is None
            else _variant_field(value, segment)
        )
        values_df = values_df.select(nested_value.alias(DOCUMENT))
    schema_aggs = [
        F.schema_of_variant_agg(F.when(_variant_kind(value) == kind, value))
        for kind in ("", "OBJECT", "ARRAY")
    ]
    scalar_type, object_type, array_type = map(
        _parse_variant_schema, values_df.agg(*schema_aggs).first()
    )
    return Shape(
        scalar=_column_type(scalar_type),
        fields=_shape_from_type(object_type, documents_df, path).fields,
        items=_shape_from_type(array_type, documents_df, path).items,
        mixed=True,
    )


def _variant_kind(value: Column) -> Column:
    """Return OBJECT, ARRAY, or an empty string for a scalar."""
    return F.regexp_extract(F.schema_of_variant(value), "^(OBJECT|ARRAY)", 1)


def _variant_items(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _variant_field(value: Column, name: str) -> Column:
    if name.isidentifier():
        return F.try_variant_get(value, f"$.{name}", "variant")
    return F.try_element_at(value.try_cast("map<string, variant>"), F.lit(name))


def normalize_documents(
    documents_df: DataFrame, table_name: str, shape: Shape
) -> dict[str, DataFrame]:
    """Return the root table ``table_name`` and one child table per array in ``shape``.

    The columns other than ``_document`` must uniquely identify a document. They are copied into every table,
    and the row ids are derived from them, so tables computed separately can still be joined.
    """
    keys = [column for column in documents_df.columns if column != DOCUMENT]
    root_df = documents_df.withColumn(ROW_ID, F.md5(F.to_json(F.struct(*keys))))
    tables: dict[str, DataFrame] = {}
    _add_table(tables, table_name, root_df, shape, keys)
    return tables


def _add_table(
    tables: dict[str, DataFrame],
    table_name: str,
    df: DataFrame,
    shape: Shape,
    keys: Sequence[str],
) -> None:
    nodes = list(_walk_fields(F.col(DOCUMENT), shape, ()))
    columns = {column: F.col(column) for column in df.columns if column != DOCUMENT}
    scalars = [
        (path, _extract_scalar(value, node_shape), node_shape.scalar)
        for path, value, node_shape in nodes
        if node_shape.scalar
    ]
    if LIST_INDEX in columns and shape.scalar != "string":
        columns[VALUE_TEXT] = (
            _extract_scalar(F.col(DOCUMENT), shape) if shape.scalar else F.lit(None)
        ).try_cast("string")
    for path, scalar, data_type in scalars:
        columns[make_unique_name(path or "value", [*columns, *LOADER_COLUMNS])] = (
            scalar.try_cast(data_type)
        )
    tables[table_name] = df.select(
        *[value.alias(column) for column, value in columns.items()]
    )
    for path, value, node_shape in nodes:
        if node_shape.items:
            child_name = make_unique_name(f"{table_name}__{path or 'list'}", tables)
            _add_table(
                tables,
                child_name,
                _explode_child_rows(df, child_name, value, keys),
                node_shape.items,
                keys,
            )


def _extract_scalar(value: Column, shape: Shape) -> Column:
    return F.when(_variant_kind(value) == "", value) if shape.mixed else value


def _walk_fields(
    value: Column, shape: Shape, path: tuple[str, ...]
) -> Iterator[tuple[str, Column, Shape]]:
    """Yield the flattened name, column and shape of each node, recursing into objects but not arrays."""
    yield "__".join(path), value, shape
    for name, field_shape in shape.fields.items():
        yield from _walk_fields(
            _variant_field(value, name), field_shape, (*path, snake_case(name) or "_")
        )


def _explode_child_rows(
    parent_df: DataFrame, table_name: str, value: Column, keys: Sequence[str]
) -> DataFrame:
    parent_index = (
        F.col(LIST_INDEX)
        if LIST_INDEX in parent_df.columns
        else F.lit(None).cast("int")
    )
    exploded_df = parent_df.select(
        *keys,
        F.col(ROW_ID).alias(PARENT_ID),
        parent_index.alias(PARENT_INDEX),
        F.posexplode(_variant_items(value)).alias(LIST_INDEX, DOCUMENT),
    )
    return exploded_df.withColumn(
        ROW_ID, F.md5(F.concat_ws("/", PARENT_ID, F.lit(table_name), LIST_INDEX))
    )
