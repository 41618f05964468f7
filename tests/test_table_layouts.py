"""Tests for table layouts in file storage, the catalog and a database."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from farebox.layouts import RAW_TABLE_SCHEMAS, ZONES_SCHEMA
from farebox.operators.frames import create_local_df
from farebox.plans import table_layouts, warehouse, zone_reports
from farebox.sinks.catalog import ensure_table, insert_rows, create_unique_database
from farebox.sinks.dataset import Dataset
from farebox.sinks.files import repartition_evenly
from farebox.sources.seeds import read_seed
from farebox.sources.tables import read_table
from tests.builders import write_csv, write_monthly_file
from tests.comparison import assert_rows_equal
from tests.odd_tables import write_rows


def test_external_tables_select_files_by_glob_and_preserve_source_files(
    spark, tmp_path
):
    for month in ("2023-12", "2024-01", "2024-02"):
        write_monthly_file(
            tmp_path,
            "yellow",
            month,
            [
                {"pickup": None, "pulocationid": n % 2, "fare_amount": n}
                for n in range(8)
            ],
        )
    table_name = f"{create_unique_database(spark, 'test')}.yellow"

    def set_up_and_profile(*patterns):
        tables = table_layouts.set_up_tables(
            spark,
            table_name,
            tmp_path.as_uri(),
            patterns,
            RAW_TABLE_SCHEMAS["yellow_trips"],
        )
        return table_layouts.profile_tables(tables)

    assert_rows_equal(
        set_up_and_profile("*_2024-01.parquet", "*_2024-0[2-6].parquet"),
        [("external", 16, 2, 2), ("native", 16, 2, 2)],
    )
    assert table_layouts.preview(spark, table_name).count() == 10
    assert_rows_equal(
        set_up_and_profile("*_2030-*"), [("external", 0, 0, 0), ("native", 0, 0, 0)]
    )
    assert len(list(tmp_path.glob("*.parquet"))) == 3


def test_partition_by_dropoff_sorts_by_vendor_and_preserves_all_rows(
    spark, odd_dir, folder
):
    trips_df = read_table(spark, odd_dir, "yellow_trips")
    table_layouts.partition_by_dropoff(trips_df.limit(5), folder)
    assert_rows_equal(
        table_layouts.partition_by_dropoff(trips_df, folder).read(), trips_df.collect()
    )
    for file in Path(folder).glob("*/*.parquet"):
        vendor_ids = pq.ParquetFile(file).read()["vendorid"].fill_null(-1).to_pylist()
        assert vendor_ids == sorted(vendor_ids)


def test_rebalance_splits_large_month_into_four_evenly_sized_files(spark, tmp_path):
    trips_df = spark.range(1002).selectExpr(
        "id * 4 AS row_no", "make_date(2020, if(id < 1000, 1, 2), 1) AS file_month"
    )
    large_month, small_month = (
        table_layouts.rebalance_months(trips_df, str(tmp_path))
        .orderBy("file_month")
        .collect()
    )
    files = list(tmp_path.glob("file_month=2020-01-01/*.parquet"))
    assert (large_month.row_count, large_month.file_count, small_month.row_count) == (
        1000,
        4,
        2,
    ) and small_month.file_count <= 2
    assert all(150 <= pq.ParquetFile(file).metadata.num_rows <= 350 for file in files)
    assert large_month.avg_mb == pytest.approx(
        sum(file.stat().st_size for file in files) / 4e6
    )


def test_rebalance_preserves_monthly_row_counts(spark, data_dir):
    stats_df = table_layouts.rebalanced_file_stats(spark, data_dir).filter(
        "file_count BETWEEN 1 AND 4 AND avg_mb > 0"
    )
    monthly_counts_df = (
        read_table(spark, data_dir, "yellow_trips").groupBy("file_month").count()
    )
    assert_rows_equal(
        stats_df.select("file_month", "row_count"), monthly_counts_df.collect()
    )


def test_reloading_catalog_table_preserves_schema_and_properties(spark):
    table_name = f"{create_unique_database(spark, 'test')}.staging"
    ensure_table(spark, table_name, {"id": "bigint", "note": "string"})
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES ('team' = 'fares')")
    insert_rows(
        create_local_df(spark, [("first", 1)], {"note": "string", "id": "int"}),
        table_name,
    )
    ensure_table(spark, table_name, {"other": "int"})
    insert_rows(spark.range(5, 6), table_name, truncate=True)
    assert_rows_equal(spark.table(table_name), [(5, None)])
    assert_rows_equal(
        spark.sql(f"SHOW TBLPROPERTIES {table_name}"), [("team", "fares")]
    )


def test_seed_strings_are_loaded_verbatim(spark, tmp_path):
    lines = [
        "LocationID,Borough,Zone,service_zone",
        '1,NA,"N/A",""',
        '2,," Ülm, ""Old"" \\","two\nlines"',
    ]
    write_csv(tmp_path / "zones.csv", lines)
    zones_df = warehouse.load_zones(spark, str(tmp_path / "zones.csv"), str(tmp_path))
    assert_rows_equal(
        zones_df, [(1, "NA", "N/A", ""), (2, None, ' Ülm, "Old" \\', "two\nlines")]
    )


def test_zone_join_accepts_string_ids(spark, tmp_path):
    write_csv(
        tmp_path / "zones.csv",
        ["LocationID,Borough,zone_name,service_zone", "07,Isle,Quay,Core"],
    )
    raw_zones_df = spark.read.csv(str(tmp_path / "zones.csv"), header=True)
    trips_df = spark.range(7, 9).toDF("pickup_location_id")
    assert_rows_equal(
        zone_reports.with_zone(trips_df, raw_zones_df, "pickup", "left"),
        [(7, "Quay"), (8, None)],
    )


def test_read_seed_rejects_malformed_id(spark, tmp_path):
    write_csv(
        tmp_path / "zones.csv", ["LocationID,Borough,Zone,service_zone", "one,a,b,c"]
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_seed(spark, str(tmp_path / "zones.csv"), ZONES_SCHEMA).collect()


def test_repartition_evenly_assigns_one_task_per_output_file(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    repartitioned_df = repartition_evenly(
        session.range(6000).selectExpr("id", "id % 12 AS month"),
        ["month"],
        [*zip(range(12))],
        4,
        ["id"],
    )
    task_assignments = repartitioned_df.selectExpr(
        "spark_partition_id() AS task", "month"
    ).collect()
    assert sorted(partition_id for partition_id, _ in set(task_assignments)) == list(
        range(48)
    )


def test_rebalancing_one_month_preserves_other_partitions(spark, tmp_path):
    def rebalance_and_list_files(month):
        trips_df = spark.range(9).selectExpr(
            "id AS row_no", f"make_date(2020, {month}, 1) AS file_month"
        )
        assert table_layouts.rebalance_months(trips_df, str(tmp_path)).count() == 1
        return set(tmp_path.rglob("*.parquet"))

    assert rebalance_and_list_files(1) < rebalance_and_list_files(2)


def test_set_up_tables_widens_types_and_overwrites_data_from_another_process(
    spark, folder
):
    for file_stem, data_type, passenger_count in [
        ("a", "int", 1),
        ("b", "bigint", 2**40),
    ]:
        write_rows(
            f"{folder}/{file_stem}.parquet",
            {"passenger_count": data_type},
            [(passenger_count,)],
        )
    # Two databases sharing one location simulate two processes with separate catalogs, each unaware of the other's table.
    for database in ("first_process", "second_process"):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}/warehouse'")
        for table_df in table_layouts.set_up_tables(
            spark, f"{database}.trips", folder, ["*.parquet"], {}
        ).values():
            assert_rows_equal(table_df, [(1,), (2**40,)])


def test_dataset_can_be_reopened_by_path_in_new_session(spark, folder):
    write_rows(f"{folder}/a.parquet", {"Fare": "bigint"}, [(1,)])
    table_layouts.create_raw_tables(
        Dataset(spark, f"{folder}/dataset"), "trips", [f"{folder}/*.parquet"]
    )
    table_layouts.create_raw_tables(
        Dataset(spark, f"{folder}/dataset"), "absent", [f"{folder}/*.none"]
    )
    write_rows(f"{folder}/b.parquet", {"Fare": "double"}, [(2.5,), (None,)])
    reopened_dataset = Dataset(spark.newSession(), f"{folder}/dataset")
    expected = [
        ("external_trips", "Fare", "external", "double", 3, 2),
        ("trips", "Fare", "native", "bigint", 1, 1),
    ]
    assert_rows_equal(reopened_dataset.describe(), expected)
    assert_rows_equal(
        reopened_dataset.sql("SELECT sum(fare) FROM external_trips"), [(3.5,)]
    )
    with pytest.raises(ValueError, match="no table name"):
        reopened_dataset.replace_native("../elsewhere", spark.range(1))


def test_table_preview_returns_ten_numbered_source_rows(spark, odd_dir):
    preview_rows = table_layouts.table_preview(spark, odd_dir).collect()
    assert sorted(row.preview_no for row in preview_rows) == list(range(1, 11))
    assert (
        len(
            {row[1:] for row in preview_rows}
            & set(map(tuple, read_table(spark, odd_dir, "yellow_trips").collect()))
        )
        == 10
    )
