"""Test that each CLI command runs its job and that its exit code reflects whether the data passed validation."""

import re
import shlex
from datetime import date

import pytest

from farebox.cli import main
from farebox.queries import discover_queries
from tests.builders import write_csv

TRIPS_ARGS = "--yellow DATA/yellow_trips.parquet --green DATA/green_trips.parquet"
ZONES_ARGS = "--zones DATA/taxi_zones.parquet"
MONTHLY_SOURCE_ARGS = "--source DATA/{service}_trips.parquet"
PERIOD_ARGS = "--start 2022-01-01 --end 2022-03-01"
CSV_SOURCE_ARGS = "--source DATA/trip_csv_lines.parquet"
TOPIC_ARGS = "--topic DATA/trip_messages.parquet"
LOAD_RUNS_ARGS = "--landing DATA/trip_batches.parquet --runs DATA/load_runs.parquet"


@pytest.fixture
def run(spark, odd_dir, folder):
    def run_command(command: str) -> int:
        return main(
            [
                arg.replace("DATA", odd_dir).replace("OUT", f"{folder}/out")
                for arg in shlex.split(command)
            ],
            spark,
        )

    return run_command


@pytest.mark.parametrize(
    ("line", "status", "shown"),
    [
        ("query trips_per_service --data-dir DATA --output OUT", 0, "600"),
        (
            "load-for-hire --source DATA/fhv_csv_lines.parquet --folder OUT --max-bad-lines 101",
            0,
            "beyond.csv",
        ),
        (
            f"load-month {CSV_SOURCE_ARGS} --folder OUT --service green --year 2021 --month 7",
            0,
            "loaded",
        ),
        (
            f"backfill {CSV_SOURCE_ARGS} --folder OUT --first-month 2021-01 --last-month 2021-07 --services green",
            1,
            "rejected",
        ),
        (
            f"convert-csv {CSV_SOURCE_ARGS} --output OUT --services fhvhv --last-month 2021-01 --size-files",
            0,
            "avg_mb",
        ),
        (f"unite-csv {CSV_SOURCE_ARGS} --folder OUT", 1, "rejected"),
        (f"infer-schema {CSV_SOURCE_ARGS} --output OUT", 0, "timestamp"),
        (
            "load-database --url 'jdbc:derby:memory:commands;create=true' --trips DATA/green_trips.parquet",
            0,
            "",
        ),
        (
            "set-up-tables --name commands_trips --uri DATA --patterns yellow_*",
            0,
            "external",
        ),
        ("partition-trips --trips DATA/yellow_trips.parquet --output OUT", 0, ""),
        (
            f"rebalance {MONTHLY_SOURCE_ARGS} {PERIOD_ARGS} --output OUT",
            0,
            "2022-02-01",
        ),
        (f"ingest {MONTHLY_SOURCE_ARGS} {PERIOD_ARGS} --table OUT --numbered", 0, ""),
        (
            f"apply-deliveries --strategy merge {LOAD_RUNS_ARGS} --folder OUT --first-run 5",
            0,
            "trip_id",
        ),
        (
            "quarantine --trips DATA/green_trips.parquet --output OUT",
            0,
            "valid_duration",
        ),
        (f"report-revenue {TRIPS_ARGS} --output OUT", 0, "revenue_monthly_fare"),
        (
            f"export-revenue {TRIPS_ARGS} --year 2020 --table commands_revenue --connector orc",
            0,
            "revenue_monthly_fare",
        ),
        (
            f"compare-services {TRIPS_ARGS} {ZONES_ARGS} --folder OUT --files 2",
            0,
            "Quay",
        ),
        (
            f"train-durations {MONTHLY_SOURCE_ARGS} {PERIOD_ARGS} --model OUT --first-scored-month 2022-02",
            0,
            "predicted_duration",
        ),
        ("load-rides --source DATA/ride_pages.parquet --output OUT", 0, "65"),
        (
            "load-rides --source DATA/ride_pages.parquet --output OUT --all-fields",
            0,
            "_record_index",
        ),
        (
            "merge-books --source DATA/book_pages.parquet --folder OUT --terms 'rare list'",
            0,
            "rejected_documents",
        ),
        ("publish --trips DATA/green_trips.parquet --topic OUT", 0, ""),
        (f"stream-events {TOPIC_ARGS} --folder OUT", 0, "status"),
        (
            f"stream-windows --job hourly-tips {TOPIC_ARGS} --folder OUT --allowed-lateness 0.5",
            0,
            "total_tip_amount",
        ),
        (f"stream-sessions {TOPIC_ARGS} --folder OUT --backlog", 0, "session_end"),
        (
            f"stream-in-order --job late-counts {TOPIC_ARGS} --folder OUT",
            0,
            "late_trips",
        ),
        (f"count-long-trips {TOPIC_ARGS}", 0, "500"),
        (
            f"update-mart --yellow DATA/yellow_* --green DATA/green_* {ZONES_ARGS} --folder OUT",
            0,
            "last_file_month",
        ),
        (
            "reconcile-stream --trips DATA/green_trips.parquet --folder OUT",
            0,
            "equals_source",
        ),
    ],
    ids=lambda value: str(value).partition(" ")[0],
)
def test_command(run, capsys, line, status, shown):
    assert run(line) == status
    assert shown in capsys.readouterr().out


def test_model_test_failures_fail_warehouse_build_and_test_commands(run):
    assert run(f"build-warehouse {TRIPS_ARGS} {ZONES_ARGS} --folder OUT") == 1
    assert run("test-warehouse --folder OUT") == 1
    assert (
        run(
            f"build-warehouse {TRIPS_ARGS} {ZONES_ARGS} --folder OUT --start 1990-01-01 --end 1991-01-01"
        )
        == 0
    )


def test_report_books_reads_loaded_books(run, capsys):
    assert (
        run(
            "load-books --source DATA/book_pages.parquet --folder OUT --terms whole 'rare list'"
        )
        == 0
    )
    assert "books__awards__short_list__jury" in capsys.readouterr().out
    assert run("report-books --report summary --folder OUT") == 0
    assert "|42 " in capsys.readouterr().out


def test_duplicate_zone_id_fails_seed_load(run, tmp_path):
    write_csv(
        tmp_path / "zones.csv",
        ["LocationID,Borough,Zone,service_zone", "1,a,b,c", "1,d,e,f"],
    )
    assert run(f"load-zones --seed {tmp_path}/zones.csv --folder OUT") == 1


@pytest.mark.parametrize("job", ["fare", "volume"])
def test_null_payment_type_name_fails_daily_job_and_standalone_checks(run, job):
    assert (
        run(
            f"daily-{job} {MONTHLY_SOURCE_ARGS} {PERIOD_ARGS} --payment-lookup DATA/payment_lookup.parquet --folder OUT"
        )
        == 1
    )
    assert run(f"check-daily --job {job} {PERIOD_ARGS} --folder OUT") == 1


def test_query_accepts_parameters_as_cli_options(run, spark, folder):
    assert (
        run(
            "query short_trips --data-dir DATA --period 2020-03-01/2020-04-01 --miles -8 --output OUT"
        )
        == 0
    )
    assert spark.read.parquet(f"{folder}/out").collect() == [(date(2020, 3, 1), 0)]


def test_query_discovery_excludes_helpers():
    names = discover_queries()
    assert "monthly_zone_revenue" in names and not {
        "united",
        "raw_inputs",
        "read_services",
    } & set(names)


def test_result_too_long_to_print_is_saved_in_full(run, spark, capsys):
    assert run("keep-tables --dataset OUT --name trips --patterns DATA/green_*") == 0
    assert run("query-tables --dataset OUT --sql 'SELECT row_no FROM trips'") == 0
    assert (
        spark.read.parquet(
            capsys.readouterr().out.split("The whole result is in ")[1].strip()
        ).count()
        == 600
    )
    assert (
        run("list-tables --dataset OUT")
        == run("preview-table --dataset OUT --name external_trips --rows 2")
        == 0
    )


def test_ask_queries_persisted_mart(run, capsys):
    run(
        f"update-mart --yellow DATA/yellow_* --green DATA/green_* {ZONES_ARGS} --folder OUT"
    )
    assert (
        run(
            "ask --table OUT/table --question top_revenue_zones --service yellow --year 2020 --count 1"
        )
        == 0
    )
    assert run("ask --table OUT/table --question monthly_trip_total") == 0
    assert {"total_revenue", "total_trips"} <= set(
        re.findall(r"\w+", capsys.readouterr().out)
    )
