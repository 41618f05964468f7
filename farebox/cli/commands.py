"""CLI commands. These are thin wrappers that map options to arguments; the job logic lives in the library."""

import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farebox import questions
from farebox.layouts import (
    PAYMENT_TYPES_SCHEMA,
    RAW_TABLE_SCHEMAS,
    TAXI_SERVICES,
    ZONES_SCHEMA,
)
from farebox.operators.quality import all_passed, run_checks
from farebox.periods import Period, next_period_start
from farebox.plans import (
    book_reports,
    books,
    csv_conversion,
    csv_headers,
    csv_merge,
    database_load,
    deliveries,
    durations,
    for_hire,
    hourly_revenue,
    ingestion,
    record_feeds,
    revenue_report,
    rides,
    table_layouts,
    trip_audits,
    warehouse,
)
from farebox.plans.book_merge import MergedCatalog
from farebox.plans.csv_landing import CsvLandingZone
from farebox.plans.daily_fare import DailyFareJob
from farebox.plans.daily_volume import DailyVolumeJob
from farebox.plans.warehouse_models import MODEL_PERIOD
from farebox.sinks.database import Database, DatabaseTable
from farebox.sinks.dataset import Dataset
from farebox.sinks.files import compute_file_stats, write_parquet
from farebox.sources.csv_lines import read_lines
from farebox.sources.monthly import MissingFilesError, MonthlySource, read_matching
from farebox.sources.pages import (
    RecordedPageSource,
    LivePageSource,
    PageSource,
    UrlTemplateFetcher,
    read_pages_until_empty,
)
from farebox.sources.seeds import read_seed
from farebox.streaming import events, lateness, replay, revenue_mart, sessions, windows
from farebox.streaming.jobs import StreamJob
from farebox.streaming.topics import open_topic
from farebox.workspace import scratch

TaxiService = Literal["yellow", "green"]


class Outcome(NamedTuple):
    """The result of a command: an optional report, a success flag, and the report's location if already written."""

    report: DataFrame | None = None
    succeeded: bool = True
    stored_at: str | None = None


COMMANDS: list[Callable[..., Outcome]] = []


def command(function: Callable[..., Outcome]) -> Callable[..., Outcome]:
    """Register a function as a CLI command."""
    COMMANDS.append(function)
    return function


def _result_from_checks(check_results: DataFrame) -> Outcome:
    return Outcome(check_results, all_passed(check_results))


def _result_from_file_statuses(files: DataFrame) -> Outcome:
    return Outcome(
        files.orderBy("file_name"), files.filter("status = 'rejected'").isEmpty()
    )


def _read_json_config(path: str | None) -> dict[str, str]:
    """Read settings from a JSON file, which keeps passwords off the command line."""
    return json.loads(Path(path).read_text()) if path else {}


def _read_monthly_trips(
    spark: SparkSession, source: str, service: str, period: Period
) -> DataFrame:
    trips_by_service = MonthlySource(source).read(
        spark, [service], period, skip_missing=True
    )
    if not trips_by_service:
        raise MissingFilesError(f"{source} has no {service} file in the period")
    return trips_by_service[service]


def _create_page_source(
    spark: SparkSession, source: str, connections: int
) -> PageSource:
    if "{page_" in source:
        return LivePageSource(spark, UrlTemplateFetcher(source), connections)
    return RecordedPageSource(spark.read.parquet(source))


def _open_database_table(
    spark: SparkSession, url: str | None, properties_file: str | None, name: str
) -> DatabaseTable | None:
    return (
        DatabaseTable(spark, Database(url, _read_json_config(properties_file)), name)
        if url
        else None
    )


def _run_streaming_job(
    job: StreamJob, follow: bool, folder: str, table: DatabaseTable | None = None
) -> Outcome:
    if follow:
        job.follow().awaitTermination()
        return Outcome()
    return Outcome(
        job.drain(),
        stored_at=f"the database table {table.name}" if table else f"{folder}/table",
    )


@command
def build_warehouse(
    spark: SparkSession,
    yellow: str,
    green: str,
    zones: str,
    folder: str,
    start: datetime = MODEL_PERIOD.start,
    end: datetime = MODEL_PERIOD.end,
) -> Outcome:
    """Build and test all warehouse models. The trip inputs may be glob patterns."""
    inputs = (
        read_matching(spark, yellow),
        read_matching(spark, green),
        read_seed(spark, zones, ZONES_SCHEMA),
    )
    return _result_from_checks(
        warehouse.build_warehouse(*inputs, folder, Period(start, end)).verdicts
    )


@command
def test_warehouse(spark: SparkSession, folder: str) -> Outcome:
    """Run the data quality tests against an existing warehouse."""
    return _result_from_checks(warehouse.check_warehouse(spark, folder))


@command
def load_zones(spark: SparkSession, seed: str, folder: str) -> Outcome:
    """Overwrite a warehouse's zone dimension from the zone lookup CSV file."""
    return _result_from_checks(
        run_checks(
            {"dim_zones": warehouse.load_zones(spark, seed, folder)},
            warehouse.MODEL_TESTS,
        )
    )


@command
def load_for_hire(
    spark: SparkSession,
    source: str,
    folder: str,
    max_bad_lines: int = for_hire.MAX_BAD_LINES,
) -> Outcome:
    """Load concatenated for-hire CSV files, tolerating a limited number of malformed lines, and stage the trips."""
    with scratch(spark) as scratch_dir:
        raw_load = for_hire.load_raw(
            read_lines(spark, source, scratch_dir), folder, max_bad_lines
        )
    for_hire.build_staging(raw_load.trips, folder)
    return _result_from_file_statuses(raw_load.report())


@command
def load_month(
    spark: SparkSession,
    source: str,
    folder: str,
    service: TaxiService,
    year: int,
    month: int,
) -> Outcome:
    """Merge one month's CSV files into a service's table. The load is idempotent."""
    return _result_from_file_statuses(
        csv_merge.load_month(spark, source, folder, service, year, month)
    )


@command
def backfill(
    spark: SparkSession,
    source: str,
    folder: str,
    first_month: date,
    last_month: date,
    services: Sequence[TaxiService] = TAXI_SERVICES,
) -> Outcome:
    """Merge the CSV files for a range of months. Safe to rerun after an interruption."""
    return _result_from_file_statuses(
        csv_merge.backfill(spark, source, folder, services, first_month, last_month)
    )


@command
def convert_csv(
    spark: SparkSession,
    source: str,
    output: str,
    services: Sequence[Literal["yellow", "green", "fhvhv"]] = TAXI_SERVICES,
    first_month: date | None = None,
    last_month: date | None = None,
    files: int | None = None,
    size_files: bool = False,
    compression: str | None = None,
    overwrite: bool = False,
) -> Outcome:
    """Convert monthly CSV files, for all or some months, to Parquet partitioned by service, year and month.

    Writing to an existing partition fails unless --overwrite is set. Other partitions are never modified.
    Each partition gets 4 files, or 24 for fhvhv, unless --files is given. With --size-files, the file count
    depends on the data size.
    """
    default_num_files = (
        csv_conversion.HIGH_VOLUME_FILES_PER_MONTH
        if "fhvhv" in services
        else csv_conversion.TAXI_FILES_PER_MONTH
    )
    count = None if size_files else files or default_num_files
    period = Period.between(
        first_month or date.min,
        next_period_start(last_month, "month") if last_month else date.max,
    )
    converted_df = csv_conversion.convert_files(
        spark,
        source,
        output,
        services,
        period,
        files=count,
        compression=compression,
        overwrite=overwrite,
    )
    return Outcome(
        compute_file_stats(converted_df, csv_conversion.PARTITION_COLUMNS).orderBy(
            *csv_conversion.PARTITION_COLUMNS
        )
    )


@command
def unite_csv(spark: SparkSession, source: str, folder: str) -> Outcome:
    """Union CSV files with different schemas by header name."""
    with scratch(spark) as scratch_dir:
        write_parquet(
            csv_headers.union_by_header(
                read_lines(spark, source, scratch_dir), f"{folder}/files"
            ),
            f"{folder}/trips",
        )
    return _result_from_file_statuses(spark.read.parquet(f"{folder}/files"))


@command
def land_csv(spark: SparkSession, patterns: Sequence[str], folder: str) -> Outcome:
    """Load CSV files with any schema, quoted or not, into a Parquet landing zone with all values as strings."""
    return Outcome(
        CsvLandingZone(spark, folder).load(patterns), stored_at=f"{folder}/files"
    )


@command
def infer_schema(
    spark: SparkSession,
    source: str,
    output: str,
    sample_lines: int = csv_headers.SAMPLE_LINES,
) -> Outcome:
    """Infer the column types of CSV files and write them to a table."""
    with scratch(spark) as scratch_dir:
        types_df = write_parquet(
            csv_headers.infer_types(
                read_lines(spark, source, scratch_dir), sample_lines
            ),
            output,
        )
    return Outcome(types_df.orderBy("file_name", "column_index"), stored_at=output)


@command
def load_database(
    spark: SparkSession,
    url: str,
    trips: str,
    table: str = database_load.DEFAULT_TABLE,
    properties_file: str | None = None,
    connections: int = Database.connections,
) -> Outcome:
    """Overwrite a database table with trips from Parquet. Credentials are read from a JSON properties file."""
    database_load.load_trips(
        spark,
        Database(url, _read_json_config(properties_file), connections),
        table,
        trips,
    )
    return Outcome()


@command
def set_up_tables(
    spark: SparkSession,
    name: str,
    uri: str,
    patterns: Sequence[str],
    service: TaxiService = "yellow",
    preview: bool = False,
) -> Outcome:
    """Expose Parquet files as an external table, copy it to a native table, and profile or preview them."""
    tables = table_layouts.set_up_tables(
        spark, name, uri, patterns, RAW_TABLE_SCHEMAS[f"{service}_trips"]
    )
    return Outcome(
        table_layouts.preview(spark, name)
        if preview
        else table_layouts.profile_tables(tables)
    )


@command
def keep_tables(
    spark: SparkSession, dataset: str, name: str, patterns: Sequence[str]
) -> Outcome:
    """Create or replace an external and a native table in a dataset directory, for use by later commands."""
    table_layouts.create_raw_tables(Dataset(spark, dataset), name, patterns)
    return Outcome()


@command
def list_tables(spark: SparkSession, dataset: str) -> Outcome:
    """Describe every table and column in a dataset."""
    return Outcome(Dataset(spark, dataset).describe())


@command
def preview_table(
    spark: SparkSession, dataset: str, name: str, rows: int = 10
) -> Outcome:
    """Show a few arbitrary rows from a table in a dataset."""
    return Outcome(
        table_layouts.preview_with_row_numbers(
            Dataset(spark, dataset).table(name), rows
        )
    )


@command
def query_tables(spark: SparkSession, dataset: str, sql: str) -> Outcome:
    """Run a SQL query against the tables in a dataset."""
    return Outcome(Dataset(spark, dataset).sql(sql))


@command
def ask(
    spark: SparkSession,
    table: str,
    question: questions.Question,
    count: int | None = None,
    service: str | None = None,
    year: int | None = None,
) -> Outcome:
    """Run a ranking or rollup query against a streaming job's output table or a data mart."""
    options = {"count": count, "service": service, "year": year}
    parameters = {name: value for name, value in options.items() if value is not None}
    return Outcome(questions.ask(spark, table, question, **parameters))


@command
def partition_trips(spark: SparkSession, trips: str, output: str) -> Outcome:
    """Copy yellow trips into a table partitioned by dropoff date and clustered by vendor."""
    table_layouts.partition_by_dropoff(spark.read.parquet(trips), output)
    return Outcome()


@command
def rebalance(
    spark: SparkSession,
    source: str,
    output: str,
    start: datetime,
    end: datetime,
    service: TaxiService = "yellow",
    files: int = 4,
    size_files: bool = False,
) -> Outcome:
    """Repartition a period's monthly Parquet files into evenly sized files. See ingest for the source format.

    Other months in the output are preserved. With --size-files, the file count depends on the data size.
    """
    trips = _read_monthly_trips(spark, source, service, Period(start, end))
    return Outcome(
        table_layouts.rebalance_months(trips, output, None if size_files else files)
    )


@command
def ingest(
    spark: SparkSession,
    source: str,
    table: str,
    start: datetime,
    end: datetime,
    services: Sequence[TaxiService] = TAXI_SERVICES,
    numbered: bool = False,
) -> Outcome:
    """Append a period's monthly Parquet files to an ingestion table, as whole files or as trips with generated ids.

    The source is a path template, such as trips/{service}_tripdata_{year}-{month}.parquet.
    """
    files = MonthlySource(source)
    period = Period(start, end)
    if numbered:
        ingestion.ingest_with_trip_ids(
            files, ingestion.open_numbered_table(spark, table), period, services
        )
    else:
        ingestion.ingest_whole_files(
            files, ingestion.open_whole_files_table(spark, table), period, services
        )
    return Outcome()


@command
def daily_fare(
    spark: SparkSession,
    source: str,
    payment_lookup: str,
    folder: str,
    start: datetime,
    end: datetime,
    services: Sequence[TaxiService] = TAXI_SERVICES,
    full_refresh: bool = False,
) -> Outcome:
    """Ingest, stage, report and validate daily fares for a period. See ingest for the source format."""
    job = DailyFareJob(spark, folder)
    lookup_df = read_seed(spark, payment_lookup, PAYMENT_TYPES_SCHEMA)
    return _result_from_checks(
        job.run(
            MonthlySource(source), lookup_df, Period(start, end), services, full_refresh
        )
    )


@command
def daily_volume(
    spark: SparkSession,
    source: str,
    payment_lookup: str,
    folder: str,
    start: datetime,
    end: datetime,
    services: Sequence[TaxiService] = TAXI_SERVICES,
) -> Outcome:
    """Ingest, stage, report and validate daily volumes for a period. See ingest for the source format."""
    job = DailyVolumeJob(spark, folder)
    lookup_df = read_seed(spark, payment_lookup, PAYMENT_TYPES_SCHEMA)
    return _result_from_checks(
        job.run(MonthlySource(source), lookup_df, Period(start, end), services)
    )


@command
def check_daily(
    spark: SparkSession,
    job: Literal["fare", "volume"],
    folder: str,
    start: datetime,
    end: datetime,
) -> Outcome:
    """Run only the data quality checks of a daily job, against its existing tables."""
    return _result_from_checks(
        {"fare": DailyFareJob, "volume": DailyVolumeJob}[job](spark, folder).check(
            Period(start, end)
        )
    )


@command
def apply_deliveries(
    spark: SparkSession,
    strategy: Literal["merge", "replace-dates", "replace-windows"],
    landing: str,
    runs: str,
    folder: str,
    first_run: int = 0,
) -> Outcome:
    """Apply delivered batches to a trip table, starting from the run id given by --first-run."""
    batches_df, runs_df = (
        spark.read.parquet(path).filter(f"run_id >= {first_run}")
        for path in (landing, runs)
    )
    if strategy == "merge":
        table = deliveries.open_merge_table(spark, f"{folder}/merged_trips")
        return Outcome(
            deliveries.merge_deliveries(batches_df, table, f"{folder}/rejected_keys")
        )
    replace_fn = (
        deliveries.replace_delivered_dates
        if strategy == "replace-dates"
        else deliveries.replace_run_windows
    )
    replace_fn(
        batches_df, runs_df, deliveries.open_daily_table(spark, f"{folder}/trips")
    )
    return Outcome()


@command
def quarantine(spark: SparkSession, trips: str, output: str) -> Outcome:
    """Split trips into valid rows and quarantined rows that fail a row-level check."""
    invalid_df = trip_audits.quarantine_invalid(
        read_matching(spark, trips), output
    ).quarantine
    return Outcome(invalid_df.groupBy("failed_checks").count())


@command
def report_revenue(
    spark: SparkSession, green: str, yellow: str, output: str
) -> Outcome:
    """Write the monthly revenue report as a single Parquet file. The inputs may be glob patterns."""
    return Outcome(
        revenue_report.write_report(spark, green, yellow, output), stored_at=output
    )


@command
def export_revenue(
    spark: SparkSession,
    green: str,
    yellow: str,
    year: int,
    table: str,
    connector: str = "parquet",
    options_file: str | None = None,
) -> Outcome:
    """Export one year's revenue report through a connector. The inputs are path templates like green/{year}/{month}."""
    inputs = MonthlySource(green), MonthlySource(yellow)
    report = revenue_report.export_report(
        spark, *inputs, year, table, connector, _read_json_config(options_file)
    )
    return Outcome(report, stored_at=f"the table {table}")


@command
def compare_services(
    spark: SparkSession,
    green: str,
    yellow: str,
    zones: str,
    folder: str,
    since: datetime = hourly_revenue.DEFAULT_START_TIME,
    files: int = hourly_revenue.FILES_PER_SERVICE,
    size_files: bool = False,
) -> Outcome:
    """Write hourly revenue per zone for each service, plus a joined comparison.

    With --size-files, the file count depends on the data size.
    """
    trips = {
        "green": read_matching(spark, green),
        "yellow": read_matching(spark, yellow),
    }
    count = None if size_files else files
    comparison_df = hourly_revenue.compare_services(
        trips, read_seed(spark, zones, ZONES_SCHEMA), folder, since, count
    )
    return Outcome(comparison_df, stored_at=f"{folder}/with_zones")


@command
def train_durations(
    spark: SparkSession,
    source: str,
    model: str,
    start: datetime,
    end: datetime,
    first_scored_month: date,
) -> Outcome:
    """Train a trip duration model on a period's earlier months of green trips and score the later months."""
    trips = _read_monthly_trips(spark, source, "green", Period(start, end))
    predictions_df, _ = durations.train_and_score(trips, model, first_scored_month)
    return Outcome(
        predictions_df.select(
            "file_month", "row_no", "actual_duration", "predicted_duration"
        )
    )


@command
def load_rides(
    spark: SparkSession,
    source: str,
    output: str,
    all_fields: bool = False,
    connections: int = LivePageSource.connections,
) -> Outcome:
    """Load rides from a URL template with a {page_no} placeholder, or from a table of recorded pages.

    With --all-fields, the table has a column for every source field instead of only the six used by the summary.
    """
    page_source = _create_page_source(spark, source, connections)
    if not all_fields:
        return Outcome(
            rides.summarize_rides(rides.load_rides(spark, page_source, output))
        )
    with scratch(spark) as scratch_dir:
        records_df = record_feeds.load_records(
            spark,
            [read_pages_until_empty(page_source, scratch_dir)],
            record_feeds.json_array,
            output,
        )
    return Outcome(records_df, stored_at=output)


@command
def load_books(
    spark: SparkSession,
    source: str,
    folder: str,
    terms: Sequence[str] | None = None,
    connections: int = LivePageSource.connections,
) -> Outcome:
    """Load book search results into normalized tables.

    The source is a URL template with the placeholders {search_term}, {page_offset} and {page_size}, or a table of
    recorded pages.
    """
    catalog = books.BookCatalog(spark, folder)
    catalog.load(_create_page_source(spark, source, connections), terms)
    return Outcome(
        catalog.history().orderBy(["load_no", "table_name"], ascending=[False, True])
    )


@command
def merge_books(
    spark: SparkSession,
    source: str,
    folder: str,
    terms: Sequence[str] | None = None,
    buckets: int = MergedCatalog.buckets,
    connections: int = LivePageSource.connections,
) -> Outcome:
    """Upsert book search results into a catalog by book key, and list documents with no key. See load-books."""
    rejected_df = MergedCatalog(spark, folder, buckets).merge(
        _create_page_source(spark, source, connections), terms
    )
    return Outcome(rejected_df, stored_at=f"{folder}/rejected_documents")


@command
def report_books(
    spark: SparkSession,
    report: Literal["authors", "languages", "years", "editions", "summary"],
    folder: str,
    merged: bool = False,
) -> Outcome:
    """Report on the tables written by load-books or, with --merged, by merge-books."""
    catalog = (
        MergedCatalog(spark, folder) if merged else books.BookCatalog(spark, folder)
    )
    return Outcome(getattr(book_reports.BookReports(catalog.table), report)())


@command
def publish(spark: SparkSession, trips: str, topic: str) -> Outcome:
    """Publish green trips to a topic, given as kafka://host:port/name or a directory."""
    replay.publish_trips(spark, trips, open_topic(topic))
    return Outcome()


@command
def stream_events(
    spark: SparkSession, topic: str, folder: str, follow: bool = False
) -> Outcome:
    """Decode a topic into a typed event table. Without --follow, stop after processing all available messages."""
    return _run_streaming_job(
        events.build_event_table_job(open_topic(topic).stream(spark), folder),
        follow,
        folder,
    )


@command
def stream_windows(
    spark: SparkSession,
    job: Literal["pickup-counts", "hourly-tips"],
    topic: str,
    folder: str,
    allowed_lateness: timedelta = windows.LATENESS,
    backlog: bool = False,
    follow: bool = False,
    database_url: str | None = None,
    properties_file: str | None = None,
) -> Outcome:
    """Upsert tumbling-window aggregates into a table under --folder, or a database table named after the job.

    With --backlog, late messages are never dropped.
    """
    build_job = {
        "pickup-counts": windows.pickup_counts_job,
        "hourly-tips": windows.hourly_tips_job,
    }[job]
    table = _open_database_table(
        spark, database_url, properties_file, job.replace("-", "_")
    )
    watermark_delay = None if backlog else allowed_lateness
    return _run_streaming_job(
        build_job(open_topic(topic).stream(spark), folder, watermark_delay, table),
        follow,
        folder,
        table,
    )


@command
def stream_sessions(
    spark: SparkSession,
    topic: str,
    folder: str,
    allowed_lateness: timedelta = windows.LATENESS,
    backlog: bool = False,
    follow: bool = False,
    database_url: str | None = None,
    database_table: str = "pickup_sessions",
    properties_file: str | None = None,
) -> Outcome:
    """Maintain pickup session windows in a keyed table, and optionally in a database.

    With --backlog, late messages are never dropped.
    """
    table = _open_database_table(spark, database_url, properties_file, database_table)
    watermark_delay = None if backlog else allowed_lateness
    job = sessions.pickup_sessions_job(
        open_topic(topic).stream(spark), folder, watermark_delay, table
    )
    return _run_streaming_job(job, follow, folder, table)


@command
def stream_in_order(
    spark: SparkSession,
    job: Literal["late-counts", "closed-sessions"],
    topic: str,
    folder: str,
    allowed_lateness: timedelta = windows.LATENESS,
    follow: bool = False,
) -> Outcome:
    """Run a streaming job that evaluates lateness per message. The topic's offsets must be totally ordered."""
    build_job = {
        "late-counts": lateness.late_counts_job,
        "closed-sessions": lateness.closed_sessions_job,
    }[job]
    return _run_streaming_job(
        build_job(open_topic(topic).stream(spark), folder, allowed_lateness),
        follow,
        folder,
    )


@command
def count_long_trips(spark: SparkSession, topic: str, miles: float = 5.0) -> Outcome:
    """Consume all available messages in a topic and count the long trips."""
    return Outcome(events.count_long_trips(open_topic(topic).stream(spark), miles))


@command
def update_mart(
    spark: SparkSession,
    yellow: str,
    green: str,
    zones: str,
    folder: str,
    follow: bool = False,
) -> Outcome:
    """Incrementally update the monthly revenue mart from new files in the two landing directories."""
    landing = {"yellow": yellow, "green": green}
    return _run_streaming_job(
        revenue_mart.build_revenue_mart_job(
            landing, read_seed(spark, zones, ZONES_SCHEMA), folder
        ),
        follow,
        folder,
    )


@command
def reconcile_stream(spark: SparkSession, trips: str, folder: str) -> Outcome:
    """Replay green trips through the streaming pipeline in a new directory, and check for data loss."""
    _, check_results = replay.replay_and_reconcile(spark.read.parquet(trips), folder)
    return _result_from_checks(check_results)
