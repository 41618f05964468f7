"""Load nested book documents from an offset-paginated search into a root table and child tables."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.concurrency import run_concurrently
from farebox.layouts import to_ddl
from farebox.operators.frames import (
    conform_to_schema,
    create_empty_df,
    row_counts,
    union_with_label,
)
from farebox.operators.nested import (
    DOCUMENT,
    LIST_INDEX,
    LOAD_ID,
    LOADER_COLUMNS,
    PARENT_INDEX,
    ROW_ID,
    VALUE_TEXT,
    infer_shape,
    normalize_documents,
)
from farebox.sinks.catalog import describe_tables
from farebox.sinks.files import write_parquet
from farebox.sources.json_pages import parsed, quote_json_numbers
from farebox.sources.pages import RecordedPageSource, PageSource
from farebox.sources.tables import read_table
from farebox.workspace import new_output_path, scratch

ROOT_TABLE = "books"
TOTAL_FIELD = "numFound"
POSITION_SCHEMA = {
    "_search_term": "string",
    "_page_offset": "bigint",
    "_doc_index": "int",
}

_HISTORY_SCHEMA = {
    "load_no": "int",
    "table_name": "string",
    "row_count": "bigint",
    "load_id": "string",
}
_BOOK_SCHEMA = {
    **POSITION_SCHEMA,
    "key": "string",
    "title": "string",
    "first_publish_year": "bigint",
    "editions__num_found": "bigint",
    "rating__average": "double",
    "rating__verified": "boolean",
    ROW_ID: "string",
    LOAD_ID: "string",
}
_LIST_ITEM_SCHEMA = {
    **POSITION_SCHEMA,
    PARENT_INDEX: "int",
    LIST_INDEX: "int",
    VALUE_TEXT: "string",
}


def extract_documents(pages: DataFrame) -> DataFrame:
    """Explode each parsed page's ``body`` into variant documents with their search term, page offset and index."""
    documents = F.posexplode(F.try_variant_get("body", "$.docs", "array<variant>"))
    return pages.select("search_term", "page_offset", documents).toDF(
        *POSITION_SCHEMA, DOCUMENT
    )


def rename_position_columns(df: DataFrame) -> DataFrame:
    """Strip the position columns' leading underscore, which prevents name collisions with document fields."""
    return df.withColumnsRenamed({name: name.lstrip("_") for name in POSITION_SCHEMA})


@contextmanager
def _plan_tables(pages: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Normalize pages into tables, reparsing the JSON only if the original text of numbers must be preserved."""
    with parsed(pages) as parsed_pages:
        shape = infer_shape(extract_documents(parsed_pages))
        with (
            parsed(quote_json_numbers(pages))
            if shape.needs_spelling()
            else nullcontext(parsed_pages)
        ) as prepared_pages:
            yield normalize_documents(
                extract_documents(prepared_pages), ROOT_TABLE, shape
            )


@dataclass(frozen=True)
class BookCatalog:
    """The latest load's tables and the full load history, stored under ``folder``."""

    spark: SparkSession
    folder: str

    def load(
        self, source: PageSource, search_terms: Sequence[str] | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite all tables with the current search results and return them by name.

        A load is recorded in the history only after all its tables are written. An interrupted load can be rerun.
        """
        load_id = uuid.uuid4().hex
        with scratch(self.spark) as scratch_space, _plan_tables(
            source.search_pages(search_terms, TOTAL_FIELD, scratch_space)
        ) as new_tables:
            new_tables[ROOT_TABLE] = new_tables[ROOT_TABLE].withColumn(
                LOAD_ID, F.lit(load_id)
            )
            truncated_tables = {
                name: self._emptied(name)
                for name in self.table_names()
                if name not in new_tables
            }
            tables = new_tables | truncated_tables
            written_tables = run_concurrently(
                self.spark,
                tables,
                lambda name: write_parquet(tables[name], self._path(name)),
            )
        self._record(load_id, written_tables)
        return written_tables

    def table_names(self) -> list[str]:
        """List the stored tables."""
        paths = storage.glob(
            self.spark, f"{self.folder}/{{{ROOT_TABLE},{ROOT_TABLE}__*}}"
        )
        return [unquote(path.rpartition("/")[2]) for path in paths]

    def table(self, name: str) -> DataFrame:
        """Read a stored table."""
        return self.spark.read.parquet(self._path(name))

    def history(self) -> DataFrame:
        """Return the row count of each non-empty table for every completed load."""
        if not storage.exists(self.spark, self._path("load_history")):
            return create_empty_df(self.spark, _HISTORY_SCHEMA)
        return self.spark.read.schema(to_ddl(_HISTORY_SCHEMA)).parquet(
            self._path("load_history")
        )

    def _path(self, name: str) -> str:
        """Return a table's path. Names come from the documents, so they are URL-encoded into one safe path segment."""
        return f"{self.folder}/{quote(name, safe='')}"

    def _emptied(self, name: str) -> DataFrame:
        return create_empty_df(self.spark, dict(self.table(name).dtypes))

    def _record(self, load_id: str, tables: dict[str, DataFrame]) -> None:
        (last_load_no,) = self.history().agg(F.max("load_no")).first()
        counts_df = row_counts("table_name", tables).filter("row_count > 0")
        entries_df = counts_df.withColumns(
            {"load_no": F.lit((last_load_no or 0) + 1), "load_id": F.lit(load_id)}
        )
        conform_to_schema(entries_df, _HISTORY_SCHEMA).hint("rebalance").write.parquet(
            self._path("load_history"), mode="append"
        )


def read_captured_pages(spark: SparkSession, data_dir: str) -> RecordedPageSource:
    """Return a source that replays the captured pages in ``data_dir`` instead of calling the search service."""
    return RecordedPageSource(read_table(spark, data_dir, "book_pages"))


def books_api_load(
    spark: SparkSession, data_dir: str, search_terms: Sequence[str] | None = None
) -> DataFrame:
    """Load the captured search results and return the stored root table of books."""
    books_df = BookCatalog(spark, new_output_path(spark, "books")).load(
        read_captured_pages(spark, data_dir), search_terms
    )[ROOT_TABLE]
    column_renames = {"key": "book_key", ROW_ID: "row_id", LOAD_ID: "load_id"}
    return rename_position_columns(
        conform_to_schema(books_df, _BOOK_SCHEMA, lenient=True)
    ).withColumnsRenamed(column_renames)


def books_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captured search results and return the union of the list items in all stored child tables."""
    tables = BookCatalog(spark, new_output_path(spark, "books")).load(
        read_captured_pages(spark, data_dir)
    )
    items_by_table = {
        name: _conform_list_items(df.limit(0) if name == ROOT_TABLE else df)
        for name, df in tables.items()
    }
    column_renames = {
        PARENT_INDEX: "parent_index",
        LIST_INDEX: "list_index",
        VALUE_TEXT: "item_value",
    }
    return rename_position_columns(
        union_with_label("table_name", items_by_table)
    ).withColumnsRenamed(column_renames)


def _conform_list_items(df: DataFrame) -> DataFrame:
    return conform_to_schema(
        df if VALUE_TEXT in df.columns else df.withColumnRenamed("value", VALUE_TEXT),
        _LIST_ITEM_SCHEMA,
    )


def books_load_audit(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Load the captured search results ``num_loads`` times and return the row counts per load and table."""
    catalog = BookCatalog(spark, new_output_path(spark, "books"))
    for _ in range(num_loads):
        catalog.load(read_captured_pages(spark, data_dir))
    return catalog.history()


def books_schema_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables, data columns and types inferred from the captured documents."""
    source = read_captured_pages(spark, data_dir)
    with scratch(spark) as scratch_space, _plan_tables(
        source.search_pages(None, TOTAL_FIELD, scratch_space)
    ) as tables:
        return describe_tables(spark, tables).filter(
            ~F.col("column_name").isin(*POSITION_SCHEMA, *LOADER_COLUMNS)
        )


DOCUMENTS_SQL = """
WITH pages AS (SELECT search_term, page_offset, try_cast(response AS JSON) AS body FROM book_pages)
SELECT search_term, page_offset, unnest(range(len(body->'$.docs[*]')))::INT AS doc_index,
       unnest(body->'$.docs[*]') AS doc
FROM pages JOIN (
    SELECT search_term, try_cast(body->>'numFound' AS BIGINT) AS total FROM pages WHERE page_offset = 0
) USING (search_term)
WHERE page_offset < total
"""

# The root table without its row and load IDs, whose format is specific to the loader.
BOOK_ROWS_SQL = f"""
SELECT search_term, page_offset, doc_index, doc->>'key' AS book_key, doc->>'title' AS title,
       (doc->>'first_publish_year')::BIGINT AS first_publish_year,
       (doc->>'$.editions.numFound')::BIGINT AS editions__num_found,
       (doc->>'$.rating.average')::DOUBLE AS rating__average,
       (doc->>'$.rating.verified')::BOOLEAN AS rating__verified
FROM ({DOCUMENTS_SQL})
"""

# Every document value at any nesting depth, with its target table and its path within that table's row.
_VALUES_SQL = rf"""
SELECT *, 'books' || replace(regexp_replace(regexp_extract(place, '^(.*\])', 1), '\[\d+\]', '', 'g'), '.', '__')
              AS table_name,
       replace(ltrim(regexp_extract(place, '[^\]]*$'), '.'), '.', '__') AS path_in_row
FROM (
    SELECT search_term, page_offset, doc_index, node.type AS kind, node.value->>'$' AS content,
           lower(regexp_replace(node.fullkey[2:], '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS place,
           regexp_extract_all(node.fullkey, '\[(\d+)\]', 1)::INT[] AS positions
    FROM ({DOCUMENTS_SQL}), json_tree(doc) AS node
)
"""

BOOKS_CHILD_TABLES_SQL = f"""
SELECT table_name, search_term, page_offset, doc_index, positions[-2] AS parent_index, positions[-1] AS list_index,
       CASE WHEN kind NOT IN ('OBJECT', 'ARRAY') THEN content END AS item_value
FROM ({_VALUES_SQL}) WHERE place LIKE '%]'
"""

BOOKS_SCHEMA_LISTING_SQL = f"""
SELECT table_name, coalesce(nullif(path_in_row, ''), 'value') AS column_name,
       CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string' END AS data_type
FROM ({_VALUES_SQL}) WHERE kind NOT IN ('OBJECT', 'ARRAY', 'NULL') GROUP BY 1, 2
"""
