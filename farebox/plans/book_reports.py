"""Reports over the book tables. Books are not deduplicated, and strings are compared exactly."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.labels import map_code_to_name
from farebox.layouts import to_ddl
from farebox.operators.frames import union_with_label
from farebox.operators.nested import (
    DOCUMENT,
    PARENT_ID,
    ROW_ID,
    Shape,
    normalize_documents,
)
from farebox.plans.books import (
    DOCUMENTS_SQL,
    ROOT_TABLE,
    TOTAL_FIELD,
    read_captured_pages,
    extract_documents,
)
from farebox.sources.json_pages import write_parsed_pages
from farebox.workspace import create_persistent_scratch_dir

# Library language codes and their English names.
LANGUAGE_NAMES = {
    "eng": "English",
    "ger": "German",
    "fre": "French",
    "spa": "Spanish",
    "ita": "Italian",
    "chi": "Chinese",
    "por": "Portuguese",
    "rus": "Russian",
    "kor": "Korean",
    "pol": "Polish",
}

TOP_AUTHORS = 15
TOP_LANGUAGES = 10
FIRST_YEAR = 1997
LAST_YEAR = 2025

_COUNTED_LISTS = {"author_name": "total_authors", "language": "total_languages"}
_STRING_SHAPE = Shape(scalar="string")
_STRING_LIST_SHAPE = Shape(items=_STRING_SHAPE)
_EDITIONS_SHAPE = Shape(
    fields={
        "docs": Shape(
            items=Shape(fields={"key": _STRING_SHAPE, "language": _STRING_LIST_SHAPE})
        )
    }
)


@dataclass(frozen=True)
class BookReports:
    """Reports over any set of book tables. ``table`` reads a table by name, like ``BookCatalog.table``."""

    table: Callable[[str], DataFrame]

    def authors(self, count: int = TOP_AUTHORS) -> DataFrame:
        """Return the top authors by book count."""
        return self._commonest("books__author_name", "author", count)

    def languages(self, count: int = TOP_LANGUAGES) -> DataFrame:
        """Return the top languages by book count, with their names. Edition-level languages are not counted."""
        top_codes_df = self._commonest("books__language", "language_code", count)
        return top_codes_df.withColumn(
            "language_name", map_code_to_name("language_code", LANGUAGE_NAMES)
        )

    def years(self, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
        """Count books per year of first publication, from ``first`` to ``last`` inclusive."""
        year = F.col("first_publish_year")
        grouped_by_year = (
            self.table(ROOT_TABLE)
            .filter(year.between(first, last))
            .groupBy(year.alias("publish_year"))
        )
        return grouped_by_year.agg(F.count("*").alias("books")).orderBy("publish_year")

    def editions(self) -> DataFrame:
        """Count distinct editions per book and language by joining child tables to their parents."""
        books_df = self.table(ROOT_TABLE).selectExpr(
            f"{ROW_ID} AS book_id", "key AS book_key"
        )
        editions_df = self.table("books__editions__docs").selectExpr(
            f"{ROW_ID} AS edition_id", f"{PARENT_ID} AS book_id", "key AS edition_key"
        )
        languages_df = self.table("books__editions__docs__language").selectExpr(
            f"{PARENT_ID} AS edition_id", "value AS language_code"
        )
        joined_df = (
            languages_df.filter("language_code IS NOT NULL")
            .join(editions_df, "edition_id")
            .join(books_df, "book_id")
        )
        return joined_df.groupBy("book_key", "language_code").agg(
            F.count_distinct("edition_key").alias("edition_count")
        )

    def summary(self) -> DataFrame:
        """Count books, distinct authors and distinct languages."""
        child_tables = {
            kind: self.table(f"{ROOT_TABLE}__{kind}").select("value")
            for kind in _COUNTED_LISTS
        }
        return _summarize(
            union_with_label(
                "kind", {ROOT_TABLE: self.table(ROOT_TABLE).select(), **child_tables}
            )
        )

    def _commonest(self, table_name: str, output_col: str, count: int) -> DataFrame:
        grouped_by_value = (
            self.table(table_name)
            .filter("value IS NOT NULL")
            .groupBy(F.col("value").alias(output_col))
        )
        return (
            grouped_by_value.agg(F.count("*").alias("book_count"))
            .orderBy(F.desc("book_count"), output_col)
            .limit(count)
        )


def _summarize(labeled_df: DataFrame) -> DataFrame:
    """Compute totals from a union with one row per book and per ``value`` of the counted lists, labeled by ``kind``."""
    value_counts_df = labeled_df.groupBy("kind", "value").count()
    return value_counts_df.selectExpr(
        f"zeroifnull(sum(count) FILTER (WHERE kind = '{ROOT_TABLE}')) AS total_books",
        *[
            f"count(value) FILTER (WHERE kind = '{kind}') AS {total_col}"
            for kind, total_col in _COUNTED_LISTS.items()
        ],
    )


def top_authors(
    spark: SparkSession, data_dir: str, count: int = TOP_AUTHORS
) -> DataFrame:
    """Return the authors with the most books in the captured search results."""
    return _build_captured_reports(
        spark, data_dir, author_name=_STRING_LIST_SHAPE
    ).authors(count)


def top_languages(
    spark: SparkSession, data_dir: str, count: int = TOP_LANGUAGES
) -> DataFrame:
    """Return the most common book languages in the captured search results."""
    return _build_captured_reports(
        spark, data_dir, language=_STRING_LIST_SHAPE
    ).languages(count)


def books_per_year(
    spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Count books per year of first publication in the captured search results."""
    return _build_captured_reports(
        spark, data_dir, first_publish_year=Shape(scalar="bigint")
    ).years(first, last)


def book_edition_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct editions per book and language in the captured search results."""
    return _build_captured_reports(
        spark, data_dir, key=_STRING_SHAPE, editions=_EDITIONS_SHAPE
    ).editions()


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books, distinct authors and distinct languages in the captured search results."""
    return _build_captured_reports(
        spark, data_dir, **dict.fromkeys(_COUNTED_LISTS, _STRING_LIST_SHAPE)
    ).summary()


def _build_captured_reports(
    spark: SparkSession, data_dir: str, **fields: Shape
) -> BookReports:
    """Build reports over the tables that a load would write, pruned to the fields that one report uses.

    The pages are parsed once, and only those fields are materialized. Declaring them avoids the schema inference
    scan, and creates a child table even for an array that is always empty.
    """
    work = create_persistent_scratch_dir(spark)
    shape = Shape(fields=fields)

    def project_fields(pages_df: DataFrame) -> DataFrame:
        return extract_documents(pages_df).withColumn(
            DOCUMENT, F.col(DOCUMENT).try_cast(_shape_to_ddl(shape))
        )

    pages_df = read_captured_pages(spark, data_dir).search_pages(
        None, TOTAL_FIELD, work
    )
    documents_df = write_parsed_pages(
        pages_df, project_fields, work.new_path()
    ).withColumn(DOCUMENT, F.to_variant_object(DOCUMENT))
    return BookReports(normalize_documents(documents_df, ROOT_TABLE, shape).get)


def _shape_to_ddl(shape: Shape) -> str:
    if shape.items:
        return f"array<{_shape_to_ddl(shape.items)}>"
    return (
        shape.scalar
        or f"struct<{to_ddl({name: _shape_to_ddl(field_shape) for name, field_shape in shape.fields.items()})}>"
    )


def _items_sql(field: str) -> str:
    return f"FROM (SELECT unnest(doc->>'$.{field}[*]') AS item FROM ({DOCUMENTS_SQL})) WHERE item IS NOT NULL"


TOP_AUTHORS_SQL = f"""
SELECT item AS author, count(*) AS book_count FROM ({_items_sql("author_name")})
GROUP BY item ORDER BY book_count DESC, item LIMIT 15
"""

TOP_LANGUAGES_SQL = f"""
SELECT item AS language_code, count(*) AS book_count, coalesce((MAP {LANGUAGE_NAMES})[item], item) AS language_name
FROM ({_items_sql("language")}) GROUP BY item ORDER BY book_count DESC, item LIMIT 10
"""

BOOKS_PER_YEAR_SQL = f"""
SELECT (doc->>'first_publish_year')::BIGINT AS publish_year, count(*) AS books
FROM ({DOCUMENTS_SQL}) WHERE publish_year BETWEEN 1997 AND 2025 GROUP BY ALL
"""

CATALOG_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({DOCUMENTS_SQL})) AS total_books,
       (SELECT count(DISTINCT item) FROM ({_items_sql("author_name")})) AS total_authors,
       (SELECT count(DISTINCT item) FROM ({_items_sql("language")})) AS total_languages
"""

BOOK_EDITION_LANGUAGES_SQL = f"""
SELECT book_key, language_code, count(DISTINCT edition_key) AS edition_count
FROM (SELECT book_key, edition->>'key' AS edition_key, unnest(edition->>'$.language[*]') AS language_code
      FROM (SELECT doc->>'key' AS book_key, unnest(doc->'$.editions.docs[*]') AS edition FROM ({DOCUMENTS_SQL})))
WHERE language_code IS NOT NULL GROUP BY ALL
"""
