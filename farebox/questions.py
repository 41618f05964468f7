"""Ranking and rollup queries over a single materialized table, with no stream replay or rebuild."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import mart_reports
from farebox.streaming import sessions, windows

Question = Literal[
    "busiest_windows",
    "longest_sessions",
    "top_tip_hours",
    "top_revenue_zones",
    "monthly_trip_total",
]


def ask(
    spark: SparkSession, table: str, question: Question, **query_params: object
) -> DataFrame:
    """Run the read-only query named by ``question`` against the table at the path ``table``.

    ``busiest_windows``, ``longest_sessions`` and ``top_tip_hours`` take a ``count`` and rank the rows in their
    streaming job's ``table`` directory, which is treated as empty until the job has written to it. The other queries
    aggregate a monthly revenue mart; ``top_revenue_zones`` takes ``service``, ``year`` and ``count``.
    """
    match question:
        case "busiest_windows":
            return windows.rank_windows(
                windows.pickup_counts_table(spark, table).read(), **query_params
            )
        case "longest_sessions":
            return sessions.rank_sessions(
                sessions.session_table(spark, table).read(), **query_params
            )
        case "top_tip_hours":
            return windows.rank_tip_hours(
                windows.hourly_tips_table(spark, table).read(), **query_params
            )
        case "top_revenue_zones":
            return mart_reports.richest_zones(spark.read.parquet(table), **query_params)
        case "monthly_trip_total":
            return mart_reports.trips_per_month(
                spark.read.parquet(table), **query_params
            )
    raise ValueError(f"There is no question {question!r}")
