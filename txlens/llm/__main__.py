"""CLI for the corpus queries: `python -m txlens.llm <query> --data <folder> --save <folder>`."""

import argparse
import inspect
from collections.abc import Sequence

from txlens.cli import add_session_options, session_from_options
from txlens.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query on its full input table and write the result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="txlens.llm", description="Prepare text corpora on Spark."
    )
    add_session_options(parser)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--save", required=True, help="new Parquet folder for the result"
    )
    options = parser.parse_args(argv)
    spark = session_from_options(options, f"txlens {options.query}")
    queries_by_name[options.query](spark, options.data).write.parquet(options.save)


if __name__ == "__main__":
    main()
