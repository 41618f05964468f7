"""Test ingestion, the daily jobs and the revenue report against monthly Parquet files on disk."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from farebox.layouts import PAYMENT_TYPES_SCHEMA
from farebox.operators.frames import create_local_df
from farebox.operators.quality import all_passed
from farebox.periods import Period
from farebox.plans import ingestion, revenue_report
from farebox.plans.daily_fare import DailyFareJob
from farebox.plans.daily_volume import DailyVolumeJob
from farebox.sources.monthly import MissingFilesError, MonthlySource, read_matching
from tests.builders import write_monthly_file
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.odd_tables import write_rows

JANUARY = Period.between("2022-01-01", "2022-02-01")
FEBRUARY = Period.between("2022-02-01", "2022-03-01")


@pytest.fixture
def source(tmp_path):
    """Write two monthly yellow files. January has a duplicate and a null pickup; February has a late-arriving trip."""
    duplicate_trip = {
        "pickup": "2022-01-05 08:00",
        "fare_amount": 10.0,
        "payment_type": 1,
    }
    evening_trip = {"pickup": "2022-01-05 20:00", "payment_type": 1}
    write_monthly_file(
        tmp_path / "files",
        "yellow",
        "2022-01",
        [duplicate_trip, {"pickup": None}, duplicate_trip, evening_trip],
    )
    write_monthly_file(
        tmp_path / "files",
        "yellow",
        "2022-02",
        [{"pickup": "2022-02-07"}, {"pickup": "2022-01-31"}],
    )
    return MonthlySource(
        str(tmp_path) + "/files/{service}_tripdata_{year}-{month}.parquet"
    )


@pytest.fixture
def lookup(spark):
    return create_local_df(spark, [(1, "Credit")], PAYMENT_TYPES_SCHEMA)


def test_files_with_schema_drift_are_read_as_one_table(spark, folder):
    write_rows(
        f"{folder}/a.parquet",
        {"PULocationID": "int", "passenger_count": "double"},
        [(1, 2.0)],
    )
    write_rows(
        f"{folder}/b.parquet",
        {"pu_location_id": "bigint", "passenger_count": "int", "Fee": "double"},
        [(3, 4, 0.5)],
    )
    schema = {
        "pickup_location_id": "bigint",
        "passenger_count": "bigint",
        "fee": "double",
    }
    assert_rows_equal(
        read_matching(spark, f"file://{folder}/*", schema), [(1, 2, None), (3, 4, 0.5)]
    )
    assert dict(read_matching(spark, f"{folder}/*").dtypes) == schema | {
        "passenger_count": "double"
    }


def test_ingestion_preserves_values_and_sets_one_extraction_timestamp(spark, data_dir):
    ingested_df = ingestion.ingest_monthly_trips(spark, data_dir)
    assert_matches_sql(
        ingested_df.drop("extracted_at"), ingestion.INGESTED_ROWS_SQL, data_dir
    )
    ((extracted_at,),) = ingested_df.select("extracted_at").distinct().collect()
    assert datetime.fromisoformat(extracted_at).tzinfo == UTC


def test_whole_file_ingestion_skips_and_logs_missing_months(
    spark, source, folder, caplog
):
    table = ingestion.open_whole_files_table(spark, f"{folder}/table")
    ingestion.ingest_whole_files(
        source, table, Period.between("2030-01-01", "2030-02-01")
    )
    assert table.read().isEmpty()
    ingestion.ingest_whole_files(
        source, table, Period.between("2022-02-15", "2022-03-02"), ["yellow"]
    )
    assert_rows_equal(
        table.read().select("source_file", "row_no"),
        [("yellow_tripdata_2022-02.parquet", n) for n in (0, 1)],
    )
    assert "yellow 2022-03" in caplog.text


def test_ingestion_fails_on_missing_pickup_column(spark, source, folder):
    write_rows(
        f"{folder}/files/yellow_tripdata_2022-03.parquet",
        {"Meter Start": "timestamp_ntz"},
        [(None,)],
    )
    table = ingestion.open_whole_files_table(spark, f"{folder}/table")
    with pytest.raises(ValueError, match="pickup_datetime"):
        ingestion.ingest_whole_files(source, table, Period.year(2022))
    assert table.read().isEmpty()


def test_trip_ids_are_assigned_before_period_filter(spark, source, folder):
    table = ingestion.open_numbered_table(spark, f"{folder}/table")
    loaded_df = ingestion.ingest_with_trip_ids(
        source, table, ingestion.EARLY_2022, ["yellow"]
    )
    assert_rows_equal(loaded_df.select("trip_id"), [(0,), (2,), (3,), (4,), (5,)])
    assert ingestion.ingest_with_trip_ids(
        source, table, Period.between("2022-01-15", "2022-01-15")
    ).isEmpty()


def test_trip_ids_follow_part_file_order_within_month(spark, tmp_path):
    month_dir = tmp_path / "yellow" / "2022" / "1"
    for part, distances in {"b": [2.0, 3.0], "a": [0.0, 1.0]}.items():
        write_monthly_file(
            month_dir,
            "yellow",
            part,
            [{"pickup": "2022-01-05", "trip_distance": miles} for miles in distances],
        )
    source = MonthlySource(str(tmp_path) + "/{service}/{year}/{month_no}")
    loaded_df = ingestion.ingest_with_trip_ids(
        source,
        ingestion.open_numbered_table(spark, f"{tmp_path}/t"),
        JANUARY,
        ["yellow"],
    )
    assert_rows_equal(
        loaded_df.select("trip_id", "trip_distance"), [(n, n) for n in range(4)]
    )


def test_ingestion_preserves_new_source_columns(spark, source, folder):
    schema = {"tpep_pickup_datetime": "timestamp_ntz", "Tunnel Fee": "double"}
    write_rows(f"{folder}/files/yellow_tripdata_2022-03.parquet", schema, [(None, 1.5)])
    table = ingestion.open_whole_files_table(spark, f"{folder}/table")
    ingestion.ingest_whole_files(source, table, Period.year(2022))
    assert_rows_equal(
        replace(table, layout={"tunnel_fee": "double"}).read().dropna(), [(1.5,)]
    )


def test_volume_job_writes_nothing_if_file_is_missing(spark, source, lookup, tmp_path):
    with pytest.raises(MissingFilesError, match="green 2022-01"):
        DailyVolumeJob(spark, str(tmp_path / "job")).run(source, lookup, JANUARY)
    assert not (tmp_path / "job").exists()


def test_trip_id_collisions_across_runs_do_not_overwrite_rows(
    spark, source, lookup, folder
):
    job = DailyVolumeJob(spark, f"{folder}/job")
    for period in (FEBRUARY, JANUARY, JANUARY):
        job.run(source, lookup, period, ["yellow"])
    report_df = job.layers.report.read().select("report_date", "total_trips")
    assert_rows_equal(report_df, [(date(2022, 1, 5), 3), (date(2022, 2, 7), 1)])


def test_fare_report_is_correct_after_interrupted_run_and_partial_day_rerun(
    spark, source, lookup, folder
):
    job = DailyFareJob(spark, f"{folder}/job")
    job.stage(source, lookup, JANUARY)
    for period in (JANUARY, Period.between("2022-01-05 12:00", "2022-01-06")):
        assert all_passed(job.run(source, lookup, period))
        assert_rows_equal(
            job.layers.report.read(),
            [(date(2022, 1, 5), "yellow", "Credit", 2, 10.0, 5.0)],
        )
    assert job.layers.ingestion.read().count() == 12


def test_full_refresh_drops_earlier_periods_and_fails_their_row_count_check(
    spark, source, lookup, folder
):
    job = DailyFareJob(spark, f"{folder}/job")
    job.run(source, lookup, JANUARY)
    job.run(source, lookup, FEBRUARY, full_refresh=True)
    assert_rows_equal(
        job.layers.row_counts(), [("ingestion", 2), ("staging", 1), ("report", 1)]
    )
    assert_rows_equal(
        job.check(JANUARY).filter("NOT passed").select("check_name"),
        [("row_count_positive",)],
    )


def test_revenue_report_is_single_file_overwritten_on_rerun(spark, source, tmp_path):
    write_monthly_file(
        tmp_path / "files",
        "green",
        "2022-01",
        [{"pickup": "2022-01-09", "fare_amount": 3.0}],
    )
    for _ in range(2):
        report_df = revenue_report.write_report(
            spark, f"{tmp_path}/*/green_*", f"{tmp_path}/*/yellow_*", f"{tmp_path}/out"
        )
    fares_df = report_df.selectExpr(
        "service_type", "month(revenue_month)", "revenue_monthly_fare"
    )
    assert_rows_equal(
        fares_df,
        [
            ("green", 1, 3.0),
            ("yellow", 1, 20.0),
            ("yellow", 2, None),
            ("yellow", None, None),
        ],
    )
    assert len(list(tmp_path.glob("out/*.parquet"))) == 1
