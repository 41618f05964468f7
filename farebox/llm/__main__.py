"""Run a corpus operator on a data directory and write its result. See ``python -m farebox.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farebox.cli.options import add_subcommand
from farebox.llm import queries
from farebox.queries import get_module_queries
from farebox.session import build_session
from farebox.sinks.files import save


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Expose each predefined query in ``farebox.llm.queries`` as a subcommand and run the selected one."""
    parser = argparse.ArgumentParser(
        prog="farebox.llm", description="Training-data operators for a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in get_module_queries(queries).items():
        subparser = add_subcommand(subparsers.add_parser, name, query)
        subparser.add_argument(
            "--output", required=True, help="a new folder to store the result in"
        )
        subparser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    save(query(spark or build_session(), **options), output_path, overwrite=False)


if __name__ == "__main__":
    main()
