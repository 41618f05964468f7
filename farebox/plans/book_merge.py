"""Maintain a catalog of nested book documents by upserting each load on the book key.

Every row, at any nesting depth, includes its book's key and is hash-bucketed by that key. Replacing a book therefore
takes one anti-join per table, limited to the buckets affected by the load, and cannot leave orphaned rows. The schema
evolves as documents introduce new tables and columns.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.concurrency import run_concurrently
from farebox.layouts import Schema
from farebox.operators.frames import cached, conform_to_schema, union_all
from farebox.operators.nested import (
    DOCUMENT,
    LOADER_COLUMNS,
    VALUE_TEXT,
    infer_shape,
    normalize_documents,
)
from farebox.operators.salting import KEY_ROWS, count_key_rows, salted_join
from farebox.plans.books import (
    POSITION_SCHEMA,
    ROOT_TABLE,
    TOTAL_FIELD,
    extract_documents,
    rename_position_columns,
)
from farebox.sinks.files import write_parquet
from farebox.sinks.tables import BucketedTable
from farebox.sources.json_pages import parsed, quote_json_numbers
from farebox.sources.pages import PageSource
from farebox.workspace import ScratchDir, scratch

log = logging.getLogger(__name__)

BOOK_KEY = "_book_key"

_METADATA_COLUMNS = {BOOK_KEY, *POSITION_SCHEMA, *LOADER_COLUMNS}
_BOOK_SCHEMA = {
    BOOK_KEY: "string",
    **POSITION_SCHEMA,
    "title": "string",
    "first_publish_year": "bigint",
}


@dataclass(frozen=True)
class MergedCatalog:
    """The root and child tables stored under ``folder``. The first load fixes their number of ``buckets``.

    Values are stored as raw strings and cast on read, so a load that widens a column's type only updates
    the schema metadata and rewrites no existing data for it.
    """

    spark: SparkSession
    folder: str
    buckets: int = 8

    def merge(
        self, source: PageSource, terms: Sequence[str] | None = None
    ) -> DataFrame:
        """Fetch the current search results and upsert them as one load. See ``merge_pages``."""
        with scratch(self.spark) as work:
            return self.merge_pages(source.search_pages(terms, TOTAL_FIELD, work))

    def merge_pages(self, pages_df: DataFrame) -> DataFrame:
        """Upsert one load and return the positions of the documents rejected for a missing key.

        Documents are deduplicated by key, keeping the last one by search term, page and position. Loads are
        idempotent, including when rerun after an interruption.
        """
        if not storage.read_text(self.spark, f"{self.folder}/_buckets"):
            storage.write_text(self.spark, f"{self.folder}/_buckets", str(self.buckets))
        with scratch(self.spark) as work:
            with parsed(pages_df) as parsed_df:
                shape = infer_shape(
                    _extract_keyed_documents(parsed_df).filter(F.isnotnull(BOOK_KEY))
                )
            with parsed(quote_json_numbers(pages_df)) as parsed_df, cached(
                _get_latest_per_key(_extract_keyed_documents(parsed_df), work)
            ) as books_df:
                typed_tables = normalize_documents(books_df, ROOT_TABLE, shape)
                self._widen(
                    {
                        name: dict(df.drop(VALUE_TEXT).dtypes)
                        for name, df in typed_tables.items()
                    }
                )
                self._replace(
                    work.keep(books_df.select(BOOK_KEY)),
                    normalize_documents(books_df, ROOT_TABLE, shape.as_text()),
                )
                return self._reject(
                    _extract_keyed_documents(parsed_df).filter(F.isnull(BOOK_KEY))
                )

    def layouts(self) -> dict[str, Schema]:
        """Return the current schema of each table, keyed by table name."""
        versions = (
            storage.read_text(self.spark, path)
            for path in reversed(self._layout_files())
        )
        return json.loads(next(filter(None, versions), "null")) or {
            ROOT_TABLE: {BOOK_KEY: "string"}
        }

    def table(self, name: str) -> DataFrame:
        """Read a table and cast its columns to the current schema."""
        schema = self.layouts()[name]
        return conform_to_schema(self._stored(name, schema).read(), schema)

    def books_with_child_counts(self) -> DataFrame:
        """Return each book with ``child_rows``, its total row count across child tables at any depth."""
        schemas = self.layouts()
        books_df = conform_to_schema(
            self._stored(ROOT_TABLE, schemas[ROOT_TABLE]).read(),
            _BOOK_SCHEMA,
            lenient=True,
        )
        child_dfs = [
            self.table(name).select(BOOK_KEY) for name in schemas if name != ROOT_TABLE
        ]
        counts_df = (
            union_all(child_dfs or [books_df.limit(0)])
            .groupBy(BOOK_KEY)
            .agg(F.count("*").alias("child_rows"))
        )
        joined_df = books_df.join(counts_df, BOOK_KEY, "left").fillna({"child_rows": 0})
        return rename_position_columns(joined_df).withColumnRenamed(
            BOOK_KEY, "book_key"
        )

    def _layout_files(self) -> list[str]:
        return storage.glob(self.spark, f"{self.folder}/_layouts/*.json")

    def _widen(self, incoming_schemas: dict[str, Schema]) -> None:
        """Merge new tables, columns and widened types into the stored schemas.

        Each version is a new file, so an interrupted write cannot corrupt an earlier one.
        """
        schemas = self.layouts()
        for name, incoming_schema in incoming_schemas.items():
            current_schema = schemas.setdefault(name, {})
            for column, data_type in incoming_schema.items():
                current_schema[column] = _wider_type(
                    current_schema.get(column, data_type), data_type
                )
        if schemas != self.layouts():
            version_path = (
                f"{self.folder}/_layouts/{len(self._layout_files()):09d}.json"
            )
            storage.write_text(self.spark, version_path, json.dumps(schemas))

    def _stored(self, name: str, layout: Schema) -> BucketedTable:
        storage_schema = {
            column: data_type if column in _METADATA_COLUMNS else "string"
            for column, data_type in layout.items()
        }
        num_buckets = int(
            storage.read_text(self.spark, f"{self.folder}/_buckets") or self.buckets
        )
        return BucketedTable(
            self.spark,
            f"{self.folder}/{quote(name, safe='')}",
            storage_schema,
            BOOK_KEY,
            num_buckets,
        )

    def _replace(self, keys: DataFrame, incoming_tables: dict[str, DataFrame]) -> None:
        """Replace the rows for ``keys`` in every table, deleting them even where this load has no new rows."""
        schemas = self.layouts()
        unaffected_buckets = self._stored(ROOT_TABLE, schemas[ROOT_TABLE]).untouched_by(
            keys
        )

        def upsert_table(name: str) -> None:
            self._stored(name, schemas[name]).replace_keys(
                keys, incoming_tables.get(name, keys.limit(0)), unaffected_buckets
            )

        run_concurrently(self.spark, schemas, upsert_table)

    def _reject(self, missing_key_df: DataFrame) -> DataFrame:
        path = f"{self.folder}/rejected_documents"
        rejected_df = write_parquet(
            rename_position_columns(missing_key_df.select(*POSITION_SCHEMA)), path
        )
        if count := rejected_df.count():
            log.warning("Rejected %d documents without a key; see %s", count, path)
        return rejected_df


def _wider_type(data_type: str, other: str) -> str:
    if data_type == other:
        return data_type
    return "double" if {data_type, other} == {"bigint", "double"} else "string"


def _extract_keyed_documents(parsed_df: DataFrame) -> DataFrame:
    return extract_documents(parsed_df).withColumn(
        BOOK_KEY, F.try_variant_get(DOCUMENT, "$.key", "string")
    )


def _get_latest_per_key(documents_df: DataFrame, work: ScratchDir) -> DataFrame:
    """Deduplicate documents by book key, keeping the one with the latest position.

    Only the positions are aggregated, which stays cheap however many duplicates a book has. Only duplicate keys
    are joined back, so as long as there are few of them the wide document rows are not shuffled.
    """
    position = F.struct(*POSITION_SCHEMA)
    latest_positions_df = documents_df.groupBy(BOOK_KEY).agg(
        F.max(position).alias("_last"), count_key_rows()
    )
    duplicate_keys_df = work.keep(latest_positions_df.filter(F.col(KEY_ROWS) > 1))
    joined_df = salted_join(
        documents_df.filter(F.isnotnull(BOOK_KEY)),
        duplicate_keys_df,
        BOOK_KEY,
        list(POSITION_SCHEMA),
        work,
        "left",
    )
    return joined_df.filter(F.isnull("_last") | (position == F.col("_last"))).drop(
        "_last"
    )
