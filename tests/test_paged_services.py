"""Tests for the ride and book loaders on live page sources, using synthetic pages."""

import json
import math
from http import HTTPStatus
from urllib.error import HTTPError

import pytest

from farebox.layouts import RAW_TABLE_SCHEMAS
from farebox.operators.frames import create_local_df
from farebox.operators.salting import salted_join
from farebox.plans import book_merge, book_reports, books, record_feeds, rides
from farebox.plans.book_merge import MergedCatalog
from farebox.sinks.tables import BucketedTable
from farebox.sources.pages import (
    RecordedPageSource,
    LivePageSource,
    UrlTemplateFetcher,
    generate_page_batches,
)
from farebox.sources.tables import table_path
from tests.builders import SimulatedCrash
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.odd_tables import write_rows


def create_ride_service(spark, pages_dir, pages):
    for page_no, page in pages.items():
        (pages_dir / f"{page_no}.json").write_text(json.dumps(page))
    return LivePageSource(
        spark,
        UrlTemplateFetcher(
            pages_dir.as_uri() + "/{page_no}.json", retry_after_seconds=()
        ),
        connections=2,
    )


def test_rides_are_fetched_in_batches_until_first_empty_page(spark, tmp_path):
    pages = {page_no: [{"tip_amount": page_no}] for page_no in range(1, 10)} | {8: []}
    rides_df = rides.load_rides(
        spark, create_ride_service(spark, tmp_path, pages), str(tmp_path / "rides")
    )
    assert_rows_equal(
        rides_df.select("page_no", "tip_amount"),
        [(page_no, page_no) for page_no in range(1, 8)],
    )


def test_failed_request_before_last_page_fails_load(spark, tmp_path):
    with pytest.raises(OSError, match="'page_no': 2"):
        rides.load_rides(
            spark,
            create_ride_service(spark, tmp_path, {1: [{}], 3: []}),
            str(tmp_path / "rides"),
        )


@pytest.mark.parametrize(("status", "attempts"), [(503, 3), (429, 3), (404, 1)])
def test_only_transient_http_errors_are_retried(monkeypatch, status, attempts):
    requested_urls = []

    def raise_http_error(_, url):
        requested_urls.append(url)
        raise HTTPError(url, status, "refused", None, None)

    monkeypatch.setattr(UrlTemplateFetcher, "_get", raise_http_error)
    with pytest.raises(HTTPError):
        UrlTemplateFetcher(
            "https://example.org/?q={search_term}", retry_after_seconds=(0, 0)
        )(search_term="a&b c")
    assert requested_urls == ["https://example.org/?q=a%26b%20c"] * attempts


def test_search_requests_each_page_once_up_to_total_count(spark, tmp_path):
    def search(search_term, page_offset, page_size):
        (tmp_path / f"{search_term}-{page_offset}.request").touch(exist_ok=False)
        total = {"none": 0, "exact": 100, "long": 201}[search_term]
        return json.dumps(
            {
                "numFound": total,
                "docs": [{"key": n} for n in range(total)[page_offset:][:page_size]],
            }
        )

    tables = books.BookCatalog(spark, str(tmp_path / "catalog")).load(
        LivePageSource(spark, search), ["none", "exact", "long"]
    )
    assert_rows_equal(
        tables["books"].groupBy("_search_term").count(), [("exact", 100), ("long", 201)]
    )
    assert {path.stem for path in tmp_path.glob("*.request")} == {
        "none-0",
        "exact-0",
        "long-0",
        "long-100",
        "long-200",
    }


def test_new_load_overwrites_all_tables_and_appends_to_history(spark, folder):
    documents = {
        "first": [{"subject": ["a", None]}, {"ia": []}],
        "second": [{"language": ["eng"]}],
    }
    pages = [
        (term, 0, json.dumps({"numFound": 2, "docs": docs}))
        for term, docs in documents.items()
    ]
    source = RecordedPageSource(
        create_local_df(spark, pages, RAW_TABLE_SCHEMAS["book_pages"])
    )
    catalog = books.BookCatalog(spark, folder)
    for term in documents:
        catalog.load(source, [term])
    expected_counts = [
        (1, "books", 2),
        (1, "books__subject", 2),
        (2, "books", 1),
        (2, "books__language", 1),
    ]
    assert_rows_equal(catalog.history().drop("load_id"), expected_counts)
    assert catalog.table("books__subject").isEmpty()
    load_ids = dict(catalog.history().select("load_no", "load_id").collect())
    assert load_ids[1] != load_ids[2]
    assert_rows_equal(catalog.table("books").select(books.LOAD_ID), [(load_ids[2],)])


def test_root_table_has_one_row_per_document_with_unique_row_id(spark, data_dir):
    root_df = books.books_api_load(spark, data_dir)
    assert_matches_sql(root_df.drop("row_id", "load_id"), books.BOOK_ROWS_SQL, data_dir)
    assert root_df.selectExpr(
        "count(DISTINCT row_id) = count(*)", "count(DISTINCT load_id)"
    ).first() == (True, 1)


def test_load_audit_reports_row_counts_for_both_loads(spark, odd_dir):
    table_names_sql = f"""
        SELECT table_name FROM ({books.BOOKS_CHILD_TABLES_SQL}) UNION ALL SELECT 'books' FROM ({books.BOOK_ROWS_SQL})
    """
    counts_sql = f"SELECT unnest([1, 2]) AS load_no, table_name, count(*) AS row_count FROM ({table_names_sql}) GROUP BY table_name"
    assert_matches_sql(
        books.books_load_audit(spark, odd_dir).drop("load_id"), counts_sql, odd_dir
    )


def test_reports_on_stored_tables_match_reference_sql(spark, odd_dir, folder):
    catalog = books.BookCatalog(spark, folder)
    catalog.load(books.read_captured_pages(spark, odd_dir))
    reports = book_reports.BookReports(catalog.table)
    assert_matches_sql(reports.summary(), book_reports.CATALOG_SUMMARY_SQL, odd_dir)
    assert_matches_sql(
        reports.editions(), book_reports.BOOK_EDITION_LANGUAGES_SQL, odd_dir
    )


def write_captured_pages(data_dir, table_name, *pages):
    write_rows(
        table_path(data_dir, table_name), RAW_TABLE_SCHEMAS[table_name], list(pages)
    )
    return data_dir


def test_loads_valid_json_rejected_by_spark_and_counts_malformed_pages(
    spark, folder, caplog
):
    pages = [
        '[{"tip_amount": 1, "x": 1, "x": 1}]',
        json.dumps([{"tip_amount": 2, "note": "n" * 21_000_000}]),
        '[{"tip_amount": 4}',
        '[{"tip_amount": true}, {"tip_amount": "NaN"}, {"tip_amount": 0.5}]',
        '[{"tip_amount": NaN}]',
    ]
    rides_df = rides.rides_api_load(
        spark, write_captured_pages(folder, "ride_pages", *enumerate(pages, 1))
    )
    assert_rows_equal(
        rides_df.select("page_no", "tip_amount"),
        [(1, 1.0), (2, 2.0), (4, None), (4, None), (4, 0.5)],
    )
    assert "Skipped 2 unreadable pages, the first being {'page_no': 3}" in caplog.text


def test_duplicate_json_key_on_first_page_does_not_drop_search_results(spark, folder):
    first_page = (
        '{"numFound": 101, "x": 1, "x": 1, "docs": [{"author_name": ["b", "a", null]}]}'
    )
    write_captured_pages(
        folder,
        "book_pages",
        ("s", 0, first_page),
        ("s", 100, '{"docs": [{"author_name": ["c", "c", "B"]}]}'),
    )
    assert book_reports.top_authors(spark, folder, count=3).collect() == [
        ("c", 2),
        ("B", 1),
        ("a", 1),
    ]


def test_array_items_and_field_names_are_preserved_verbatim(spark, folder):
    items = ["1", "2.5", "12345678.5", "9007199254740993", "1.50", "1e3", "-0.0"]
    fields = '"書名": "x \\"7\\", 8]", "_version_": 1, "doc_index": 2.5, "_version_": 2'
    document = f'{{"año": [{", ".join(items)}], {fields}}}'
    write_captured_pages(
        folder, "book_pages", ("s", 0, f'{{"numFound": 1, "docs": [{document}]}}')
    )
    children_df = books.books_child_tables(spark, folder).select(
        "table_name", "list_index", "item_value"
    )
    assert_rows_equal(children_df, [("books__año", *item) for item in enumerate(items)])
    root_columns = [
        ("books", "書名", "string"),
        ("books", "_version_", "bigint"),
        ("books", "doc_index", "double"),
    ]
    assert_rows_equal(
        books.books_schema_listing(spark, folder),
        [*root_columns, ("books__año", "value", "double")],
    )


def test_load_records_infers_schema_from_all_fields_of_page_function(
    spark, folder, caplog
):
    def fetch_page(page_no):
        if page_no == 1:
            yield {"tipAmount": 1, "tip_amount": 2, "paid": True, "zone": 7}
            yield from ["junk", {"zone": {"b": 1, "a": "é"}}]
        if page_no == 2:
            raise ValueError("cut off")
        if page_no in (3, 5):
            yield {"tip_amount": 0.5, "rare.id": 2**62, "never": None}

    records_df = record_feeds.load_records(
        spark, generate_page_batches(spark, 2), fetch_page, folder
    )
    expected_types = {
        "never": "string",
        "paid": "boolean",
        "rare.id": "bigint",
        "tip_amount": "double",
        "zone": "string",
    }
    assert (
        dict(records_df.dtypes[2:]) == expected_types
        and "Skipped 1 unreadable pages" in caplog.text
    )
    first_page_rows = [
        (1, 0, None, True, None, 2.0, "7"),
        (1, 2, None, None, None, None, '{"b":1,"a":"é"}'),
    ]
    assert_rows_equal(
        records_df, [*first_page_rows, (3, 0, None, None, 2**62, 0.5, None)]
    )


def test_plain_numbers_are_serialized_without_json_encoder(monkeypatch):
    with monkeypatch.context() as patch:
        patch.delattr(json, "JSONEncoder")
        serialized_page = record_feeds._serialize_page([{"fare": 2.5, "zone": 7}], str)
    assert serialized_page["records"] == [[("fare", b"2.5"), ("zone", b"7")]]


def test_edge_case_numbers_keep_json_representation_in_string_column(spark, folder):
    values = [
        0,
        -0.0,
        0.1 + 0.2,
        1e16,
        1e-7,
        2**64,
        math.inf,
        -math.inf,
        math.nan,
        True,
        HTTPStatus.OK,
        [1.0, None],
    ]
    page = [{"note": value} for value in ["", *values]]
    records_df = record_feeds.load_records(
        spark, [spark.range(1).toDF("page_no")], lambda page_no: page, folder
    )
    assert_rows_equal(
        records_df.drop(record_feeds.PAGE_NO),
        enumerate(["", *[json.dumps(v).replace(" ", "") for v in values]]),
    )


def test_load_records_handles_null_pages_duplicate_pages_and_bigint_bounds(
    spark, folder
):
    page = json.dumps(
        [{"fits": -(2**63), "over": 2**63}, None, {}, {"fits": 2**63 - 1, "over": None}]
    )
    pages_df = create_local_df(
        spark,
        [(1, page), (1, page), (2, None), (3, "")],
        RAW_TABLE_SCHEMAS["ride_pages"],
    )
    records_df = record_feeds.load_records(
        spark, [pages_df], record_feeds.json_array, folder
    )
    assert records_df.dtypes[2:] == [("fits", "bigint"), ("over", "double")]
    assert_rows_equal(
        records_df,
        [(1, 0, -(2**63), 2.0**63), (1, 2, None, None), (1, 3, 2**63 - 1, None)] * 2,
    )


def test_merge_replaces_book_and_child_rows_when_retried_after_crash(
    spark, folder, monkeypatch
):
    def merge(*documents):
        page = ("s", 0, json.dumps({"numFound": 9, "docs": documents}))
        return MergedCatalog(spark, folder, buckets=len(documents)).merge(
            RecordedPageSource(
                create_local_df(spark, [page], RAW_TABLE_SCHEMAS["book_pages"])
            )
        )

    def crash_after_write(table, df):
        original_write(table, df)
        raise SimulatedCrash

    unchanged_book = {"key": "A", "size": 2, "parts": [{"tags": ["y"]}]}
    merge({"key": "a", "size": 1, "parts": [{"tags": ["x", None]}]}, unchanged_book)
    updates = [{"key": "a", "size": 9}, {"title": "keyless"}, {"key": "a", "size": 1.5}]
    original_write = BucketedTable._write
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BucketedTable, "_write", crash_after_write)
        merge(*updates)
    assert_rows_equal(merge(*updates), [("s", 0, 1)])
    catalog = MergedCatalog(spark, folder)
    assert_rows_equal(
        catalog.table("books").select("key", "size"), [("a", 1.5), ("A", 2.0)]
    )
    assert_rows_equal(
        catalog.books_with_child_counts().select("book_key", "child_rows"),
        [("a", 0), ("A", 2)],
    )


def book_pages(spark, *documents, copies=1):
    page = ("s", 0, json.dumps({"numFound": 9, "docs": documents}))
    return create_local_df(spark, [page] * copies, RAW_TABLE_SCHEMAS["book_pages"])


def test_merge_looks_up_buckets_once_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    def spy_bucket_lookup(table, keys):
        lookup_results.append(original_lookup(table, keys))
        return lookup_results[-1]

    catalog = MergedCatalog(spark, str(tmp_path), buckets=4)
    lookup_results = []
    original_lookup = BucketedTable._partitions_around
    catalog.merge_pages(
        book_pages(
            spark, *[{"key": key, "tags": [1], "notes": [2]} for key in "abcdefgh"]
        )
    )
    files_before = set(tmp_path.glob("books*/*/*.parquet"))
    monkeypatch.setattr(BucketedTable, "_partitions_around", spy_bucket_lookup)
    catalog.merge_pages(book_pages(spark, {"key": "a", "tags": [3]}))
    ((bucket,),) = lookup_results
    assert {file.parent.name for file in files_before if not file.exists()} == {
        f"_bucket={bucket}"
    }
    counts_df = catalog.books_with_child_counts().select("book_key", "child_rows")
    assert_rows_equal(counts_df, [("a", 1), *[(key, 2) for key in "bcdefgh"]])


def test_retry_after_crash_before_root_write_does_not_duplicate_child_rows(
    spark, folder, monkeypatch
):
    def crash_on_root_write(table, df):
        if table.path.endswith("/books"):
            raise SimulatedCrash
        original_write(table, df)

    catalog = MergedCatalog(spark, folder)
    original_write = BucketedTable._write
    pages_df = book_pages(spark, {"key": "a", "tags": ["x", "y"]})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BucketedTable, "_write", crash_on_root_write)
        catalog.merge_pages(pages_df)
    catalog.merge_pages(pages_df)
    assert_rows_equal(
        catalog.books_with_child_counts().select("book_key", "child_rows"), [("a", 2)]
    )


@pytest.mark.parametrize("repeats", [2, 10_001])
def test_merge_joins_only_duplicate_keys_to_select_latest_document(
    spark, folder, monkeypatch, repeats
):
    def spy_salted_join(df, key_stats_df, key, *args):
        joined_keys.extend(row[key] for row in key_stats_df.collect())
        return salted_join(df, key_stats_df, key, *args)

    catalog = MergedCatalog(spark, folder)
    joined_keys = []
    versions = [{"key": "a", "version": version} for version in range(1, repeats + 1)]
    monkeypatch.setattr(book_merge, "salted_join", spy_salted_join)
    catalog.merge_pages(book_pages(spark, *versions, {"key": "b", "version": 0}))
    assert_rows_equal(
        catalog.table("books").select("key", "version"), [("a", repeats), ("b", 0)]
    )
    assert joined_keys == ["a"]


def test_merge_keeps_both_copies_of_duplicate_page_and_rejects_documents_without_key(
    spark, folder
):
    catalog = MergedCatalog(spark, folder)
    pages_df = book_pages(
        spark,
        {"key": "a"},
        {"key": None},
        {"key": ""},
        None,
        {"key": "a"},
        {},
        copies=2,
    )
    assert_rows_equal(
        catalog.merge_pages(pages_df).select("doc_index"), [(1,), (3,), (5,)] * 2
    )
    counts_df = catalog.books_with_child_counts().select(
        "book_key", "doc_index", "child_rows"
    )
    assert_rows_equal(counts_df, [("", 2, 0), ("a", 4, 0)] * 2)


def test_child_counts_scan_each_table_once_and_include_books_without_children(
    spark, folder, capsys
):
    catalog = MergedCatalog(spark, folder)
    catalog.merge_pages(book_pages(spark))
    assert catalog.books_with_child_counts().isEmpty()
    catalog.merge_pages(book_pages(spark, {"key": "a"}))
    assert_rows_equal(
        catalog.books_with_child_counts().select("book_key", "child_rows"), [("a", 0)]
    )
    catalog.merge_pages(
        book_pages(
            spark, {"key": "b", "tags": [None, "x", "x"]}, {"key": "c", "tags": []}
        )
    )
    counts_df = catalog.books_with_child_counts()
    assert_rows_equal(
        counts_df.select("book_key", "child_rows"), [("a", 0), ("b", 3), ("c", 0)]
    )
    counts_df.explain()
    assert capsys.readouterr().out.count("FileScan") == len(catalog.layouts()) == 2
