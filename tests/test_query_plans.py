"""Tests for the physical plan properties that determine whether a query scales."""

import contextlib
import io
import re
import subprocess
import sys

from pyspark import cloudpickle

from farebox.layouts import FOR_HIRE_CSV_SCHEMA
from farebox.operators.ordering import with_global_index
from farebox.operators.quality import evaluate_checks
from farebox.periods import Period
from farebox.plans import durations, high_volume_reports, table_layouts, warehouse
from farebox.plans.daily_volume import stage_latest_trips
from farebox.sources.csv_lines import validate_lines
from farebox.sources.pages import UrlTemplateFetcher
from farebox.sources.tables import read_table


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def extract_plan_field(plan: str, field_name: str) -> str:
    return " ".join(re.findall(rf"^{field_name}: (.*)$", plan, re.MULTILINE))


def test_file_month_filter_is_pushed_down_to_scan(spark, odd_dir):
    trips_df = read_table(spark, odd_dir, "yellow_trips").filter(
        Period.year(2024).holds("file_month")
    )
    assert "LessThan(file_month,2025-01-01)" in extract_plan_field(
        get_query_plan(trips_df), "PushedFilters"
    )


def test_row_and_key_checks_share_one_table_scan(spark, odd_dir):
    results_df = evaluate_checks(
        {"taxi_zones": read_table(spark, odd_dir, "taxi_zones")}, warehouse.MODEL_TESTS
    )
    assert get_query_plan(results_df).count("ReadSchema") == 1


def test_date_range_prunes_partitions(spark, odd_dir, folder):
    table = table_layouts.partition_by_dropoff(
        read_table(spark, odd_dir, "yellow_trips"), folder
    )
    input_files = table.read(
        Period.between("2024-03-01 12:00", "2024-03-15")
    ).inputFiles()
    partition_dates = {re.search(r"=([\d-]+)/", path)[1] for path in input_files}
    assert min(partition_dates) == "2024-03-01" and max(partition_dates) < "2024-03-15"


def test_base_id_labels_uses_no_python_udf_or_shuffle(spark, odd_dir):
    assert not re.search(
        "Python|Exchange",
        get_query_plan(high_volume_reports.base_id_labels(spark, odd_dir)),
    )


def test_stage_latest_trips_uses_partial_aggregation_and_one_shuffle(spark, odd_dir):
    plan = get_query_plan(
        stage_latest_trips(
            *(
                read_table(spark, odd_dir, name)
                for name in ("trip_batches", "payment_lookup")
            )
        )
    )
    assert (
        "partial_max" in plan
        and plan.count("hashpartitioning") == 1
        and "BroadcastHashJoin" in plan
    )


def test_global_index_uses_one_shuffle_and_avoids_single_partition(spark):
    plan = get_query_plan(
        with_global_index(
            spark.range(1000).selectExpr("id", "id % 2 AS file"),
            "position",
            ["file"],
            "id",
        )
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
        and "SinglePartition" not in plan
    )


def test_task_code_unpickles_without_package_installed(tmp_path):
    pickled_code = cloudpickle.dumps(
        [durations.distance_rule, UrlTemplateFetcher("https://example.org/{page_no}")]
    )
    unpickle_script = "import pickle, sys; sys.modules['farebox'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_code,
        cwd=tmp_path,
        check=True,
    )


def test_filtering_validated_lines_evaluates_split_once(spark, odd_dir):
    valid_df = validate_lines(
        read_table(spark, odd_dir, "fhv_csv_lines"), FOR_HIRE_CSV_SCHEMA
    ).filter("defect IS NULL")
    assert get_query_plan(valid_df).count("split(") == 1
