"""Command-line entry point: ``python -m outskirts.llm <query> --data <folder> --output <table>``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from outskirts.llm import queries
from outskirts.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        "outskirts.llm", description="Apply a corpus operator to a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("--data", required=True, help="folder of tables")
            subparser.add_argument(
                "--output", required=True, help="new Parquet table for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
