"""Shared storage for the daily jobs: a payment lookup and three table layers, refreshed incrementally by period."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farebox.layouts import PAYMENT_TYPES_SCHEMA, to_ddl
from farebox.operators.frames import conform_to_schema, row_counts
from farebox.operators.quality import Check, not_null, run_checks, unique
from farebox.periods import Period
from farebox.sinks.files import write_parquet
from farebox.sinks.tables import AppendOnlyTable, TimePartitionedTable, MutableTable

LOOKUP_CHECKS = [
    not_null("payment_type_id"),
    unique("payment_type_id"),
    not_null("payment_type_name"),
]


@dataclass(frozen=True)
class PipelineLayers:
    """The persisted tables of one daily job.

    Ingestion is append-only. Staging and report are recomputed from their upstream layer for each run's
    period, so a rerun produces the same report, even if the previous run stopped between two layers.
    """

    lookup_path: str
    ingestion: AppendOnlyTable
    staging: MutableTable
    report: MutableTable

    def tables(self) -> dict[str, TimePartitionedTable]:
        """Return the three tables, keyed by layer name."""
        return {
            "ingestion": self.ingestion,
            "staging": self.staging,
            "report": self.report,
        }

    def truncate(self) -> None:
        """Truncate all layers for a full refresh."""
        for table in self.tables().values():
            table.truncate()

    def load_lookup(self, payment_types: DataFrame) -> DataFrame:
        """Overwrite the payment lookup table and return it."""
        return write_parquet(
            conform_to_schema(payment_types, PAYMENT_TYPES_SCHEMA), self.lookup_path
        )

    def refresh_report(
        self, aggregate_fn: Callable[[DataFrame], DataFrame], period: Period
    ) -> None:
        """Recompute the report rows for every date that fully or partially overlaps the period."""
        full_days = period.widened("day")
        self.report.replace_period(
            aggregate_fn(self.staging.read(full_days)), full_days
        )

    def check(self, checks: Mapping[str, Sequence[Check]], period: Period) -> DataFrame:
        """Run data quality checks on ``payment_lookup``, or on the period's rows in ``staging`` and ``report``."""
        readers = {
            "payment_lookup": lambda: self.report.spark.read.schema(
                to_ddl(PAYMENT_TYPES_SCHEMA)
            ).parquet(self.lookup_path),
            "staging": lambda: self.staging.read(period),
            "report": lambda: self.report.read(period.widened("day")),
        }
        return run_checks({asset: readers[asset]() for asset in checks}, checks)

    def row_counts(self) -> DataFrame:
        """Return the row count of each ``layer``."""
        return row_counts(
            "layer", {name: table.read() for name, table in self.tables().items()}
        )


LOOKUP_CHECKS_SQL = """
SELECT 'payment_lookup' AS asset,
       unnest(['payment_type_id', 'payment_type_id', 'payment_type_name']) AS column_name,
       unnest(['not_null', 'unique', 'not_null']) AS check_name,
       count(*) AS rows_checked,
       unnest([count(*) - count(payment_type_id), count(DISTINCT payment_type_id) FILTER (copies > 1),
               count(*) - count(payment_type_name)]) AS failures
FROM (SELECT *, count(*) OVER (PARTITION BY payment_type_id) AS copies FROM payment_lookup)
"""
