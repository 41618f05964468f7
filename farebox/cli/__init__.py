"""Command-line interface. Each command and predefined query is a function whose parameters become CLI options."""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farebox.cli.commands import COMMANDS, Outcome
from farebox.cli.options import add_subcommand
from farebox.queries import Query, discover_queries
from farebox.session import build_session
from farebox.sinks.files import write_parquet
from farebox.workspace import new_output_path

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and print its report. Return exit code 1 if a check failed or a file was rejected."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("farebox").setLevel(logging.INFO)
    result = options.pop("command")(spark or build_session(), **options)
    if result.report is not None:
        _print_report(result.report, result.stored_at)
    return 0 if result.succeeded else 1


def _print_report(report_df: DataFrame, location: str | None) -> None:
    """Print the first rows of a report and the location of the full result, writing it first if needed."""
    if location is None:
        location = new_output_path(report_df.sparkSession, "report")
        report_df = write_parquet(report_df, location)
    report_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    print(f"The whole result is in {location}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per command and the predefined queries under ``query``."""
    parser = argparse.ArgumentParser(
        prog="farebox", description="Loads, reports and stream jobs for taxi data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        add_subcommand(
            subparsers.add_parser, command.__name__.replace("_", "-"), command
        ).set_defaults(command=command)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in sorted(discover_queries().items()):
        subparser = add_subcommand(query_subparsers.add_parser, name, query)
        subparser.add_argument("--output", help="a new folder to store the result in")
        subparser.set_defaults(command=partial(_run_query, query))
    return parser


def _run_query(
    query: Query, spark: SparkSession, output: str | None, **arguments: object
) -> Outcome:
    result_df = query(spark, **arguments)
    return Outcome(
        write_parquet(result_df, output, overwrite=False) if output else result_df,
        stored_at=output,
    )
