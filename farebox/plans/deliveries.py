"""Five load strategies for keeping a trip table up to date as new batches arrive.

``landing`` is an append-only table of delivered trips, each tagged with the ``run_id`` that loaded it. ``runs``
lists the runs and the pickup window each one covers. Reapplying a run is idempotent, except for the
appends to the live view's base table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import exact_sum
from farebox.layouts import DELIVERED_TRIP_SCHEMA
from farebox.operators.dedup import deduplicate_and_flag_conflicts
from farebox.operators.frames import create_empty_df, create_local_df, union_all
from farebox.periods import Period
from farebox.sinks.catalog import (
    ensure_table,
    insert_rows,
    create_unique_database,
    replace_table,
    replace_view,
)
from farebox.sinks.files import write_parquet
from farebox.sinks.tables import MutableTable
from farebox.sources.tables import read_table
from farebox.workspace import new_output_path, scratch

log = logging.getLogger(__name__)

_LOAD_METRICS_SCHEMA = {
    "run_id": "bigint",
    "row_count": "bigint",
    "distinct_trips": "bigint",
    "total_distance": "double",
}
_VIEW_SNAPSHOT_SCHEMA = {
    "after_run": "bigint",
    "taxi_type": "string",
    "payment_type_name": "string",
    "trip_count": "bigint",
}


def get_run_windows(runs: DataFrame) -> dict[int, Period]:
    """Map each run ID to its pickup window, in run order. Safe to collect: ``runs`` has only one row per run."""
    run_rows = runs.select("run_id", "window_start", "window_end").collect()
    return {run_id: Period(start, end) for run_id, start, end in sorted(run_rows)}


def filter_by_run(landing: DataFrame, run_id: int) -> DataFrame:
    """Return the rows delivered by the given run."""
    return landing.filter(F.col("run_id") == run_id)


def open_daily_table(spark: SparkSession, path: str) -> MutableTable:
    """Open a trip table partitioned by pickup date, for overwriting dates or windows."""
    return MutableTable(spark, path, DELIVERED_TRIP_SCHEMA, "pickup_datetime", "day")


def open_merge_table(spark: SparkSession, path: str) -> MutableTable:
    """Open a week-partitioned table for upserts. Updates span many days, so daily partitions would only add files."""
    return MutableTable(spark, path, DELIVERED_TRIP_SCHEMA, "pickup_datetime", "week")


def merge_deliveries(
    landing: DataFrame, table: MutableTable, rejected_path: str
) -> DataFrame:
    """Upsert each run into the table on ``trip_id`` and return the rejected keys from all runs.

    Exact duplicates within a run are dropped. If a run has conflicting rows for a trip, there is no way to
    tell which is correct, so the trip is rejected for that run and any existing row is left unchanged.
    """
    with scratch(table.spark) as scratch_space:
        trips = write_parquet(
            deduplicate_and_flag_conflicts(landing, ["run_id", "trip_id"]),
            f"{scratch_space.folder}/trips",
            ["run_id"],
        )
        conflict_counts = trips.groupBy("run_id").agg(F.count_if("conflicting"))
        for run_id, conflict_count in sorted(conflict_counts.collect()):
            table.upsert(
                filter_by_run(trips, run_id).filter("NOT conflicting"), ["trip_id"]
            )
            if conflict_count:
                log.warning(
                    "Run %d: rejected %d trips with differing rows; see %s",
                    run_id,
                    conflict_count,
                    rejected_path,
                )
        return write_parquet(
            trips.filter("conflicting").select("run_id", "trip_id"), rejected_path
        )


def replace_delivered_dates(
    landing: DataFrame, runs: DataFrame, table: MutableTable
) -> None:
    """For each run, overwrite every pickup date partition for which it has a trip inside its window.

    The table must be partitioned by pickup date, so that no existing rows need to be read.
    """
    if table.grain != "day":
        raise ValueError(
            f"Replacing dates needs a table partitioned by day, not by {table.grain}"
        )
    for run_id, window in get_run_windows(runs).items():
        table.replace_partitions(
            filter_by_run(landing, run_id).filter(window.holds("pickup_datetime"))
        )


def replace_run_windows(
    landing: DataFrame, runs: DataFrame, table: MutableTable
) -> None:
    """For each run, overwrite exactly its pickup window. An empty run deletes all rows in its window."""
    for run_id, window in get_run_windows(runs).items():
        table.replace_period(filter_by_run(landing, run_id), window)


def reload_for_each_run(
    landing: DataFrame, runs: DataFrame, table_name: str
) -> DataFrame:
    """Truncate and reload the catalog table ``table_name`` for each run, and return metrics for every load."""
    spark = landing.sparkSession
    ensure_table(spark, table_name, DELIVERED_TRIP_SCHEMA)
    agg_exprs = [F.count("*"), F.count_distinct("trip_id"), exact_sum("trip_distance")]
    load_metrics = []
    for run_id in get_run_windows(runs):
        insert_rows(filter_by_run(landing, run_id), table_name, truncate=True)
        load_metrics.append((run_id, *spark.table(table_name).agg(*agg_exprs).first()))
    return create_local_df(spark, load_metrics, _LOAD_METRICS_SCHEMA)


def create_payment_view(payment_types: DataFrame, database: str) -> tuple[str, str]:
    """Create a landing table and a view of its trip counts by service and payment type. Return both names."""
    spark = payment_types.sparkSession
    landing_table, lookup_table, view_name = (
        f"{database}.{name}"
        for name in ("landing", "payment_lookup", "trips_by_payment")
    )
    ensure_table(spark, landing_table, DELIVERED_TRIP_SCHEMA)
    replace_table(payment_types, lookup_table)
    query = f"""
        SELECT taxi_type, payment_type_name, count(*) AS trip_count
        FROM {landing_table} LEFT JOIN {lookup_table} USING (payment_type_id)
        GROUP BY taxi_type, payment_type_name
    """
    replace_view(spark, view_name, query)
    return landing_table, view_name


def trips_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches on ``trip_id`` and return the current record for each trip."""
    folder = new_output_path(spark, "deliveries")
    table = open_merge_table(spark, f"{folder}/trips")
    merge_deliveries(
        read_table(spark, data_dir, "trip_batches"), table, f"{folder}/rejected_keys"
    )
    return table.read()


def trips_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each batch's pickup date partitions in run order and return the final table."""
    table = open_daily_table(spark, new_output_path(spark, "deliveries"))
    replace_delivered_dates(*_read_inputs(spark, data_dir), table)
    return table.read().withColumn("trip_date", F.to_date("pickup_datetime"))


def trips_replace_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each run's pickup window in run order and return the final table."""
    table = open_daily_table(spark, new_output_path(spark, "deliveries"))
    replace_run_windows(*_read_inputs(spark, data_dir), table)
    return table.read()


def trips_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload one staging table for each batch, and return row, trip and mile totals per load."""
    return reload_for_each_run(
        *_read_inputs(spark, data_dir),
        f"{create_unique_database(spark, 'deliveries')}.staging",
    )


def live_trip_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view once, append each batch to its base table, and return a snapshot of the view after each."""
    batches, runs = _read_inputs(spark, data_dir)
    payment_types = read_table(spark, data_dir, "payment_lookup")
    landing_table, view_name = create_payment_view(
        payment_types, create_unique_database(spark, "deliveries")
    )
    folder = new_output_path(spark, "view-readings")
    snapshots = [create_empty_df(spark, _VIEW_SNAPSHOT_SCHEMA)]
    for run_id in get_run_windows(runs):
        insert_rows(filter_by_run(batches, run_id), landing_table)
        snapshots.append(
            write_parquet(spark.table(view_name), f"{folder}/{run_id}").withColumn(
                "after_run", F.lit(run_id)
            )
        )
    return union_all(snapshots)


def conflicting_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that a merge would reject because they have conflicting rows within a run."""
    trips = deduplicate_and_flag_conflicts(
        read_table(spark, data_dir, "trip_batches"), ["run_id", "trip_id"]
    )
    return trips.filter("conflicting").select("run_id", "trip_id")


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trip_batches"), read_table(
        spark, data_dir, "load_runs"
    )


_IN_WINDOW_SQL = """
SELECT trip_batches.* FROM trip_batches JOIN load_runs USING (run_id)
WHERE pickup_datetime >= window_start AND pickup_datetime < window_end
"""

CONFLICTING_DELIVERIES_SQL = """
SELECT run_id, trip_id FROM (SELECT DISTINCT * FROM trip_batches) GROUP BY ALL HAVING count(*) > 1
"""

TRIPS_MERGE_UPSERT_SQL = f"""
SELECT * FROM trip_batches ANTI JOIN ({CONFLICTING_DELIVERIES_SQL}) USING (run_id, trip_id)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY run_id DESC) = 1
"""

TRIPS_DELETE_INSERT_SQL = f"""
SELECT *, pickup_datetime::DATE AS trip_date FROM ({_IN_WINDOW_SQL})
QUALIFY run_id = max(run_id) OVER (PARTITION BY trip_date)
"""

TRIPS_REPLACE_INTERVAL_SQL = f"""
SELECT * FROM ({_IN_WINDOW_SQL}) AS trips
WHERE NOT EXISTS (FROM load_runs AS later WHERE later.run_id > trips.run_id
                  AND pickup_datetime >= later.window_start AND pickup_datetime < later.window_end)
"""

TRIPS_TRUNCATE_RELOAD_SQL = """
SELECT run_id, count(trip_id) AS row_count, count(DISTINCT trip_id) AS distinct_trips,
       sum(trip_distance) AS total_distance
FROM load_runs LEFT JOIN trip_batches USING (run_id) GROUP BY run_id
"""

LIVE_TRIP_VIEW_SQL = """
SELECT reading.run_id AS after_run, taxi_type, payment_type_name, count(*) AS trip_count
FROM trip_batches JOIN load_runs USING (run_id)
JOIN load_runs AS reading ON trip_batches.run_id <= reading.run_id
LEFT JOIN payment_lookup USING (payment_type_id)
GROUP BY ALL
"""
