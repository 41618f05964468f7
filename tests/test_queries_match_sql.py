"""Check that each built-in query with a SQL equivalent returns the same rows, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farebox.plans import (
    book_reports,
    books,
    csv_conversion,
    csv_headers,
    csv_merge,
    daily_fare,
    daily_volume,
    deliveries,
    durations,
    for_hire,
    high_volume_reports,
    hourly_revenue,
    ingestion,
    record_feeds,
    revenue_report,
    rides,
    table_layouts,
    trip_audits,
    trip_reports,
    warehouse,
    zone_reports,
)
from farebox.streaming import events, lateness, replay
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    book_reports.top_authors: book_reports.TOP_AUTHORS_SQL,
    book_reports.top_languages: book_reports.TOP_LANGUAGES_SQL,
    book_reports.books_per_year: book_reports.BOOKS_PER_YEAR_SQL,
    book_reports.catalog_summary: book_reports.CATALOG_SUMMARY_SQL,
    book_reports.book_edition_languages: book_reports.BOOK_EDITION_LANGUAGES_SQL,
    books.books_child_tables: books.BOOKS_CHILD_TABLES_SQL,
    books.books_schema_listing: books.BOOKS_SCHEMA_LISTING_SQL,
    csv_conversion.taxi_csv_to_parquet: csv_conversion.TAXI_CSV_TO_PARQUET_SQL,
    csv_conversion.fhvhv_csv_to_parquet: csv_conversion.FHVHV_CSV_TO_PARQUET_SQL,
    csv_conversion.csv_conversion_by_month: csv_conversion.CSV_CONVERSION_BY_MONTH_SQL,
    csv_headers.csv_union_by_header: csv_headers.CSV_UNION_BY_HEADER_SQL,
    csv_headers.csv_schema_inference: csv_headers.CSV_SCHEMA_INFERENCE_SQL,
    csv_merge.yellow_csv_merge_load: csv_merge.YELLOW_CSV_MERGE_LOAD_SQL,
    csv_merge.green_csv_merge_load: csv_merge.GREEN_CSV_MERGE_LOAD_SQL,
    csv_merge.csv_backfill_restart: csv_merge.CSV_BACKFILL_RESTART_SQL,
    daily_fare.daily_fare_report: daily_fare.DAILY_FARE_REPORT_SQL,
    daily_fare.stage_trips_dedup: daily_fare.STAGE_TRIPS_DEDUP_SQL,
    daily_fare.fare_report_checks: daily_fare.FARE_REPORT_CHECKS_SQL,
    daily_fare.layer_count_reconciliation: daily_fare.LAYER_COUNT_RECONCILIATION_SQL,
    daily_volume.daily_volume_report: daily_volume.DAILY_VOLUME_REPORT_SQL,
    daily_volume.volume_report_checks: daily_volume.VOLUME_REPORT_CHECKS_SQL,
    daily_volume.stage_trips_latest: daily_volume.STAGE_TRIPS_LATEST_SQL,
    deliveries.trips_merge_upsert: deliveries.TRIPS_MERGE_UPSERT_SQL,
    deliveries.trips_delete_insert: deliveries.TRIPS_DELETE_INSERT_SQL,
    deliveries.trips_replace_interval: deliveries.TRIPS_REPLACE_INTERVAL_SQL,
    deliveries.trips_truncate_reload: deliveries.TRIPS_TRUNCATE_RELOAD_SQL,
    deliveries.live_trip_view: deliveries.LIVE_TRIP_VIEW_SQL,
    deliveries.conflicting_deliveries: deliveries.CONFLICTING_DELIVERIES_SQL,
    durations.batch_duration_scoring: durations.BATCH_DURATION_SCORING_SQL,
    for_hire.fhv_tolerant_load: for_hire.FHV_TOLERANT_LOAD_SQL,
    for_hire.stg_fhv_trips: for_hire.STG_FHV_TRIPS_SQL,
    for_hire.fhv_bad_lines: for_hire.FHV_BAD_LINES_SQL,
    high_volume_reports.longest_duration_days: high_volume_reports.LONGEST_DURATION_DAYS_SQL,
    high_volume_reports.top_dispatch_bases: high_volume_reports.TOP_DISPATCH_BASES_SQL,
    high_volume_reports.trips_for_license: high_volume_reports.TRIPS_FOR_LICENSE_SQL,
    high_volume_reports.base_id_labels: high_volume_reports.BASE_ID_LABELS_SQL,
    hourly_revenue.hourly_zone_revenue: hourly_revenue.HOURLY_ZONE_REVENUE_SQL,
    hourly_revenue.service_revenue_compare: hourly_revenue.SERVICE_REVENUE_COMPARE_SQL,
    hourly_revenue.green_revenue_custom_rules: hourly_revenue.GREEN_REVENUE_CUSTOM_RULES_SQL,
    ingestion.ingest_numbered_trips: ingestion.INGEST_NUMBERED_TRIPS_SQL,
    ingestion.month_file_coverage: ingestion.MONTH_FILE_COVERAGE_SQL,
    record_feeds.rides_all_fields_load: record_feeds.RIDES_ALL_FIELDS_LOAD_SQL,
    revenue_report.monthly_revenue_report: revenue_report.MONTHLY_REVENUE_REPORT_SQL,
    revenue_report.revenue_report_to_warehouse: revenue_report.REVENUE_REPORT_TO_WAREHOUSE_SQL,
    rides.rides_api_load: rides.RIDES_API_LOAD_SQL,
    rides.rides_summary: rides.RIDES_SUMMARY_SQL,
    table_layouts.partitioned_trip_table: table_layouts.PARTITIONED_TRIP_TABLE_SQL,
    table_layouts.vendors_in_range: table_layouts.VENDORS_IN_RANGE_SQL,
    trip_audits.invalid_trip_quarantine: trip_audits.INVALID_TRIP_QUARANTINE_SQL,
    trip_audits.duplicate_trip_keys: trip_audits.DUPLICATE_TRIP_KEYS_SQL,
    trip_audits.trip_identity_groups: trip_audits.TRIP_IDENTITY_GROUPS_SQL,
    trip_reports.trips_per_service: trip_reports.TRIPS_PER_SERVICE_SQL,
    trip_reports.trips_in_period: trip_reports.TRIPS_IN_PERIOD_SQL,
    trip_reports.trips_on_day: trip_reports.TRIPS_ON_DAY_SQL,
    trip_reports.short_trips: trip_reports.SHORT_TRIPS_SQL,
    trip_reports.longest_distance_day: trip_reports.LONGEST_DISTANCE_DAY_SQL,
    trip_reports.longest_trip_hours: trip_reports.LONGEST_TRIP_HOURS_SQL,
    warehouse.monthly_zone_revenue: warehouse.MONTHLY_ZONE_REVENUE_SQL,
    warehouse.stg_yellow_trips: warehouse.STG_YELLOW_TRIPS_SQL,
    warehouse.stg_green_trips: warehouse.STG_GREEN_TRIPS_SQL,
    warehouse.trips_unioned: warehouse.TRIPS_UNIONED_SQL,
    warehouse.fct_trips: warehouse.FCT_TRIPS_SQL,
    warehouse.model_test_suite: warehouse.MODEL_TEST_SUITE_SQL,
    warehouse.model_row_counts: warehouse.MODEL_ROW_COUNTS_SQL,
    zone_reports.top_pickup_zone: zone_reports.TOP_PICKUP_ZONE_SQL,
    zone_reports.largest_tip_dropoff: zone_reports.LARGEST_TIP_DROPOFF_SQL,
    zone_reports.least_frequent_zones: zone_reports.LEAST_FREQUENT_ZONES_SQL,
    zone_reports.top_zone_pairs: zone_reports.TOP_ZONE_PAIRS_SQL,
    events.stream_decode_trips: events.STREAM_DECODE_TRIPS_SQL,
    events.stream_long_trip_count: events.STREAM_LONG_TRIP_COUNT_SQL,
    lateness.stream_late_drop_counts: lateness.STREAM_LATE_DROP_COUNTS_SQL,
    lateness.stream_late_drop_sessions: lateness.STREAM_LATE_DROP_SESSIONS_SQL,
    lateness.message_lateness_profile: lateness.MESSAGE_LATENESS_PROFILE_SQL,
    replay.stream_replay_reconciliation: replay.STREAM_REPLAY_RECONCILIATION_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries in a thread pool, since a single query can't saturate the cores on small tables."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(
                case["query"], spark, request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, results, query, tables):
    assert_matches_sql(
        results[query, tables].result(),
        SQL_BY_QUERY[query],
        request.getfixturevalue(tables),
    )
