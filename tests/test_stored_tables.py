"""Tests for incrementally maintained tables: which partitions a write affects, and crash recovery."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from farebox.operators.frames import create_empty_df, create_local_df
from farebox.periods import Period
from farebox.sinks.files import write_parquet
from farebox.sinks.tables import PARTITION_COLUMN, AppendOnlyTable, MutableTable
from farebox.workspace import scratch, get_shared_root
from tests.builders import SimulatedCrash, at
from tests.comparison import assert_rows_equal

SCHEMA = {"id": "int", "moment": "timestamp_ntz", "note": "string"}
MORNING_ROW = (1, at("2022-01-01 06:00"), "old")
EVENING_ROW = (2, at("2022-01-01 18:00"), "old")
NEXT_DAY_ROW = (3, at("2022-01-02 06:00"), "old")
NULL_TIMESTAMP_ROW = (4, None, "old")


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, folder, rows):
    seeded_table = MutableTable(spark, f"{folder}/table", SCHEMA, "moment", "day")
    seeded_table.rebuild(
        rows(MORNING_ROW, EVENING_ROW, NEXT_DAY_ROW, NULL_TIMESTAMP_ROW)
    )
    return seeded_table


def list_partition_files(table, day):
    return sorted(Path(table.path, f"{PARTITION_COLUMN}={day}").rglob("*.parquet"))


def test_missing_table_reads_as_empty_df_with_schema(spark, folder):
    df = MutableTable(spark, f"{folder}/missing", SCHEMA, "moment").read()
    assert dict(df.dtypes) == SCHEMA and df.isEmpty()


def test_replace_period_preserves_rest_of_partition_and_other_partitions(table, rows):
    files_before = list_partition_files(table, "2022-01-02")
    start_row = (7, at("2022-01-01 12:00"), "new")
    end_row = (8, at("2022-01-02"), "new")
    table.replace_period(
        rows(start_row, start_row, end_row), Period(start_row[1], end_row[1])
    )
    assert_rows_equal(
        table.read(),
        [MORNING_ROW, start_row, start_row, NEXT_DAY_ROW, NULL_TIMESTAMP_ROW],
    )
    assert list_partition_files(table, "2022-01-02") == files_before


def test_replace_period_with_empty_input_deletes_rows_in_period(table, rows):
    table.replace_period(rows(), Period.between("2022-01-01", "2022-01-02"))
    assert_rows_equal(table.read(), [NEXT_DAY_ROW, NULL_TIMESTAMP_ROW])


def test_upsert_moves_rows_between_partitions_and_is_idempotent(table, rows):
    files_before = list_partition_files(table, "2022-01-01")
    changes = [
        (3, None, None),
        (4, at("2022-03-01"), "new"),
        (None, at("2022-03-01"), "new"),
    ]
    for _ in range(2):
        table.upsert(rows(*changes), ["id"])
        assert_rows_equal(table.read(), [MORNING_ROW, EVENING_ROW, *changes])
    assert list_partition_files(table, "2022-01-01") == files_before


def test_upsert_recovers_all_rows_after_crash_wipes_partition(table, rows, monkeypatch):
    def wipe_partition_and_crash(self, *_):
        write_parquet(
            create_empty_df(self.spark, SCHEMA),
            f"{self.path}/{PARTITION_COLUMN}=2022-01-01",
        )
        raise SimulatedCrash

    updated_row = (1, MORNING_ROW[1], "new")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(MutableTable, "_write", wipe_partition_and_crash)
        table.upsert(rows(updated_row), ["id"])
    table.upsert(rows(updated_row), ["id"])
    assert_rows_equal(
        table.read(), [updated_row, EVENING_ROW, NEXT_DAY_ROW, NULL_TIMESTAMP_ROW]
    )

    table.replace_partitions(rows(EVENING_ROW))
    table.finish_stopped_change()
    assert_rows_equal(table.read(), [EVENING_ROW, NEXT_DAY_ROW, NULL_TIMESTAMP_ROW])


def test_truncate_empties_table_and_allows_reload(table, rows):
    table.truncate()
    assert table.read().isEmpty()
    table.replace_partitions(rows(MORNING_ROW))
    assert_rows_equal(table.read(), [MORNING_ROW])
    assert list(table.partitions()) == [date(2022, 1, 1)]


def test_insert_new_keeps_first_delivery_of_each_key_including_duplicates(
    spark, folder, rows
):
    table = AppendOnlyTable(spark, f"{folder}/table", SCHEMA, "moment")
    initial_rows = [(1, None, "b"), (1, None, "b"), (2, at("2022-01-01"), "c")]
    table.insert_new(rows(*initial_rows, (1, None, "c")), key="id", delivery="note")
    affected_partitions_df = table.insert_new(
        rows(*initial_rows[:2], (1, None, "a"), (3, None, "a")),
        key="id",
        delivery="note",
    )
    assert_rows_equal(table.read(), [*initial_rows, (3, None, "a")])
    assert_rows_equal(affected_partitions_df, [*initial_rows[:2], (3, None, "a")])


def test_append_supports_per_load_reads_and_sentinel_dates(spark, folder, rows):
    table = AppendOnlyTable(spark, f"{folder}/table", SCHEMA, "moment")
    sentinel_rows = [(8, datetime.min, None), (9, datetime.max, None)]
    table.append(rows(MORNING_ROW))
    assert_rows_equal(
        table.read_load(table.append(rows(*sentinel_rows, EVENING_ROW))),
        [*sentinel_rows, EVENING_ROW],
    )
    assert_rows_equal(table.read(Period.year(2022)), [MORNING_ROW, EVENING_ROW])


def test_skewed_partition_of_duplicate_rows_is_written_by_multiple_tasks(spark, folder):
    table = AppendOnlyTable(spark, f"{folder}/table", SCHEMA, "moment", "day")
    timestamp_expr = (
        "make_timestamp_ntz(2022, 1, if(id % 1000 = 0, 2, 1), 0, 0, 0) AS moment"
    )
    table.append(spark.range(0, 200_000, 1, 32).selectExpr(timestamp_expr))
    assert (
        len(list_partition_files(table, "2022-01-01")) > 1
        and table.read().count() == 200_000
    )


def test_write_parquet_refuses_to_overwrite_non_table_path(spark, tmp_path):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("kept")
    for path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError):
            write_parquet(spark.range(1), str(path))
    assert notes_file.read_text() == "kept"


def test_write_parquet_refuses_to_overwrite_its_own_input(spark, folder):
    stored_df = write_parquet(spark.range(3), f"{folder}/my trips")
    with pytest.raises(FileExistsError, match="own input"):
        write_parquet(stored_df.filter("id > 0"), f"{folder}/my trips")
    assert stored_df.count() == 3


def test_scratch_cleans_up_only_its_own_directory(spark, tmp_path):
    unrelated_file = tmp_path / "neighbour.txt"
    unrelated_file.write_text("kept")
    with scratch(spark, str(tmp_path)) as scratch_dir:
        assert scratch_dir.keep(spark.range(3)).count() == 3
    assert list(tmp_path.iterdir()) == [unrelated_file]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_storage(master):
    def make_fake_session(**settings):
        conf = {
            f"spark.{name.replace('_', '.')}": value for name, value in settings.items()
        }
        return SimpleNamespace(
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
            conf=conf,
        )

    assert (
        get_shared_root(make_fake_session(checkpoint_dir="hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert (
        get_shared_root(make_fake_session(sql_warehouse_dir="hdfs:///tables"))
        == "hdfs:///tables/farebox-work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session(sql_warehouse_dir="file:/home/tables"))
