"""Run one corpus query and write its result as Parquet: ``python -m tillworks.llm QUERY SOURCE OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from tillworks.llm import queries
from tillworks.scratch import scratch_scope
from tillworks.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    available_queries = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="tillworks.llm", description="Run one corpus query and store its result."
    )
    parser.add_argument("query", choices=list(available_queries))
    parser.add_argument(
        "source", help="the location of the tables documents, pages and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"tillworks {args.query}")
    with scratch_scope(spark):
        available_queries[args.query](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
