"""Run one corpus operator on a folder of Parquet tables, and store its whole result."""

import argparse
import inspect
from collections.abc import Sequence

from reelstrata.llm import queries
from reelstrata.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, which exposes each function in `queries` as a subcommand."""
    parser = argparse.ArgumentParser(
        prog="python -m reelstrata.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in vars(queries).items():
        if inspect.isfunction(query) and inspect.getmodule(query) is queries:
            command = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument(
                "--tables", required=True, help="folder of <table>.parquet inputs"
            )
            command.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(session_builder().getOrCreate(), args.tables).write.parquet(args.output)
