"""Test the CSV jobs against files on disk. The malformed lines are synthetic."""

import re
from datetime import date

import pytest

from farebox.periods import Period
from farebox.plans import csv_conversion, csv_merge, for_hire
from farebox.plans.csv_landing import SOURCE_FILE, CsvLandingZone
from farebox.sinks.files import compute_file_stats
from farebox.sinks.tables import AppendOnlyTable
from farebox.sources.csv_lines import log_rejected_files, read_lines, read_monthly_lines
from farebox.workspace import create_persistent_scratch_dir
from tests.builders import SimulatedCrash, at, build_csv_line, write_csv
from tests.comparison import assert_rows_equal


def yellow(pickup_date: str, fare: object = 7) -> str:
    return build_csv_line(
        "yellow",
        vendorid=1,
        tpep_pickup_datetime=f"{pickup_date} 10:00:00",
        fare_amount=fare,
    )


@pytest.fixture
def tiny_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 200)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def raw(tmp_path):
    """Write three monthly yellow files. February has a reformatted duplicate of a January trip; March is malformed."""
    lines_by_file = {
        "2021-01.csv": [
            yellow("2021-01-05"),
            yellow("2021-01-05"),
            yellow("2020-12-31"),
        ],
        "2021-02.csv.gz": [yellow("2021-01-05", "7.00"), yellow("2021-02-05")],
        "2021-03.csv": [yellow("2021-03-05"), yellow("2021-03-06", "12x")],
    }
    for name, lines in lines_by_file.items():
        write_csv(tmp_path / "raw" / f"yellow_tripdata_{name}", ["header", *lines])
    return str(tmp_path / "raw")


def test_lines_are_numbered_across_file_splits(spark, tmp_path, tiny_blocks):
    lines = [f"line {index}" * (index % 3) for index in range(150)] + [
        "x" * 700,
        "last",
    ]
    write_csv(tmp_path / "plain.csv", lines)
    write_csv(tmp_path / "odd [a+b] 100% ü" / "packed.csv.gz", lines)
    write_csv(tmp_path / "notes.txt", ["not a CSV file"])
    expected = [
        (name, *line, None, None)
        for name in ("plain.csv", "packed.csv")
        for line in enumerate(lines, start=1)
    ]
    assert_rows_equal(read_lines(spark, str(tmp_path)), expected)


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path, tiny_blocks):
    lines = [f"line {index}" for index in range(100)]
    write_csv(tmp_path / "plain.csv", lines)
    lines_df = read_lines(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 300)
    assert_rows_equal(
        lines_df.select("line_no", "line_text"), enumerate(lines, start=1)
    )


def test_files_of_other_services_are_never_opened(spark, tmp_path):
    write_csv(tmp_path / "green" / "2020" / "04" / "part.csv.gz", ["header"])
    (tmp_path / "yellow_tripdata_2020_04.csv.gz").write_bytes(b"not gzip")
    lines_df = read_monthly_lines(
        spark, str(tmp_path), create_persistent_scratch_dir(spark), ["green"]
    )
    assert_rows_equal(
        lines_df,
        [("green_tripdata_2020-04_part.csv", 1, "header", "green", date(2020, 4, 1))],
    )


def test_templated_source_lists_only_requested_months(spark, tmp_path):
    for month in ("04", "05"):
        write_csv(tmp_path / "green" / "2020" / month / "part.csv", [month])
    # Listing the May directory would pick up this file and assign it to April based on its name.
    write_csv(
        tmp_path / "green" / "2020" / "05" / "green_tripdata_2020-04.csv", ["misplaced"]
    )

    def read_line_texts(months):
        source = f"{tmp_path}/{{service}}/{{year}}/{{month}}"
        return read_monthly_lines(
            spark,
            source,
            create_persistent_scratch_dir(spark),
            ["green", "fhv"],
            months,
        ).select("line_text")

    assert_rows_equal(
        read_line_texts(Period.between("2020-03-01", "2020-05-01")), [("04",)]
    )
    assert_rows_equal(read_line_texts(None), [("04",), ("05",), ("misplaced",)])
    assert read_line_texts(Period.year(2021)).isEmpty()


def test_plain_and_gzipped_copies_of_same_file_raise_error(spark, tmp_path):
    for name in ("trips.csv", "trips.csv.gz"):
        write_csv(tmp_path / name, ["header"])
    with pytest.raises(ValueError, match="trips.csv"):
        read_lines(spark, str(tmp_path))


def test_monthly_loads_skip_redelivered_trips_and_reject_malformed_files(
    spark, raw, folder, caplog
):
    def load(month):
        report_df = csv_merge.load_month(spark, raw, folder, "yellow", 2021, month)
        return report_df.select("status", "data_lines", "rows_inserted").first()

    assert [load(month) for month in (1, 2, 3, 1)] == [
        ("loaded", 3, 3),
        ("loaded", 2, 1),
        ("rejected", 2, 0),
        ("loaded", 3, 3),
    ]
    assert csv_merge.open_target_table(spark, folder, "yellow").read().count() == 4
    (status_path,) = re.findall(
        r"Rejected 1 files, .* in (\S+): yellow_tripdata_2021-03\.csv", caplog.text
    )
    status_df = spark.read.parquet(status_path).select("file_name", "status")
    assert_rows_equal(status_df, [("yellow_tripdata_2021-03.csv", "rejected")])


def test_backfill_recovers_from_crash_between_partitions(
    spark, raw, folder, monkeypatch
):
    original_append = AppendOnlyTable._append

    def append_one_partition_then_crash(table, df, expected):
        if "tpep_pickup_datetime" in df.columns:
            original_append(
                table, df.filter("month(tpep_pickup_datetime) = 1"), expected
            )
            raise SimulatedCrash

    def run_backfill():
        return csv_merge.backfill(
            spark, raw, folder, ["yellow", "green"], date(2021, 1, 1), date(2021, 3, 1)
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(AppendOnlyTable, "_append", append_one_partition_then_crash)
        run_backfill()
    assert csv_merge.open_target_table(spark, folder, "yellow").read().count() == 2
    assert_rows_equal(
        run_backfill().selectExpr("month(file_month)", "rows_inserted"),
        [(1, 3), (2, 1), (3, 0)],
    )


def test_conversion_keeps_malformed_lines_and_fails_if_output_exists(
    spark, raw, folder
):
    output_df = csv_conversion.convert_files(spark, raw, f"{folder}/out")
    march_df = output_df.filter("file_month_no = 3").select(
        "service", "file_year", "pickup_datetime", "fare_amount"
    )
    assert_rows_equal(
        march_df,
        [
            ("yellow", 2021, at("2021-03-05 10:00"), 7.0),
            ("yellow", 2021, at("2021-03-06 10:00"), None),
        ],
    )
    with pytest.raises(FileExistsError, match="already exists"):
        csv_conversion.convert_files(spark, raw, f"{folder}/out")
    assert (
        csv_conversion.convert_files(
            spark, raw, f"{folder}/out", overwrite=True
        ).count()
        == 7
    )


def test_conversion_distributes_identical_lines_across_requested_file_count(
    spark, tmp_path
):
    write_csv(
        tmp_path / "raw" / "fhvhv_tripdata_2021-01.csv.gz",
        ["header", *[build_csv_line("fhvhv")] * 300],
    )
    output_dir = tmp_path / "out"
    output_df = csv_conversion.convert_files(
        spark,
        str(tmp_path / "raw"),
        str(output_dir),
        ["fhvhv"],
        files=3,
        compression="gzip",
    )
    assert_rows_equal(
        compute_file_stats(output_df, ["service"]).select("row_count", "file_count"),
        [(300, 3)],
    )
    assert (
        len(
            list(
                output_dir.glob(
                    "service=fhvhv/file_year=2021/file_month_no=1/*.gz.parquet"
                )
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    ("budget", "outcome"), [(2, (3, "loaded")), (1, (0, "rejected"))]
)
def test_repeated_headers_count_toward_bad_line_limit(spark, tmp_path, budget, outcome):
    write_csv(
        tmp_path / "raw" / "all.csv",
        ["base,pickup,dropoff,from,to,shared,affiliate", "B1,,,1,2,,"] * 3,
    )
    load_result = for_hire.load_raw(
        read_lines(spark, str(tmp_path / "raw")), str(tmp_path), budget
    )
    assert_rows_equal(load_result.report(), [("all.csv", 5, 2, *outcome)])


def test_converting_one_service_or_month_preserves_other_partitions(spark, tmp_path):
    for name in (
        "yellow_tripdata_2021-01",
        "yellow_tripdata_2021-02",
        "green_tripdata_2021-01",
    ):
        write_csv(tmp_path / "raw" / f"{name}.csv", ["header", "1"])

    def convert(service, months=None, **options):
        csv_conversion.convert_files(
            spark,
            str(tmp_path / "raw"),
            str(tmp_path / "out"),
            [service],
            months,
            **options,
        )
        return set(tmp_path.rglob("*.parquet"))

    yellow_files = convert("yellow")
    all_files = convert("green")
    files_after_overwrite = convert(
        "yellow", Period.between("2021-02-01", "2021-03-01"), overwrite=True
    )
    assert (
        yellow_files < all_files and len(files_after_overwrite) == len(all_files) == 3
    )
    assert [path.parts[-4:-1] for path in all_files - files_after_overwrite] == [
        ("service=yellow", "file_year=2021", "file_month_no=2")
    ]


def test_rejected_files_log_includes_total_count_and_status_path(spark, caplog):
    log_rejected_files(
        spark.range(25).selectExpr("string(id) AS file_name", "'rejected' AS status"),
        "lake/verdicts",
    )
    assert "Rejected 25 files, which are all listed in lake/verdicts" in caplog.text


def test_landing_zone_loads_any_schema_as_strings_with_per_file_headers(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw files"
    write_csv(
        raw_dir / "a+[1].csv",
        ['id,"No.te",ID,', '07," Ülm, ""Old""\nline ",NA', "", '"",\\, ,7.00,surplus'],
    )
    write_csv(raw_dir / "b.csv.gz", ["\ufeffx,y", "#1,2", "#1,2"])
    write_csv(raw_dir / "c.csv", ["x,y"])
    landing = CsvLandingZone(spark, str(tmp_path / "landed"))
    quoted_df = landing.table(
        landing.load([f"{raw_dir}/*"]).orderBy("file_path").first().table_name
    ).drop(SOURCE_FILE)
    assert quoted_df.columns == ["id", "No.te", "ID_2", "_2"]
    assert_rows_equal(
        quoted_df, [("07", ' Ülm, "Old"\nline ', "NA", None), (None, "\\", " ", "7.00")]
    )
    first_column_stats_df = (
        landing.profile().filter("column_index = 0").drop("file_path", "column_index")
    )
    assert_rows_equal(
        first_column_stats_df,
        [
            ("id", 2, 1, 2, "07", "07"),
            ("x", 2, 2, 4, "#1", "#1"),
            ("x", 0, 0, 0, None, None),
        ],
    )
