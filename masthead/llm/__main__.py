"""``python -m masthead.llm QUERY DATA_DIR OUTPUT`` runs a predefined corpus query."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from masthead.llm import queries
from masthead.runtime import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in ``argv`` and write the result as Parquet."""
    parser = ArgumentParser(
        prog="masthead.llm",
        description="Prepare a text corpus for training language models.",
        epilog="\n".join(
            f"{name:24}{query.__doc__.splitlines()[0]}"
            for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    result = QUERIES[args.query](
        spark or build_session(f"masthead-{args.query}"), args.data_dir
    )
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
