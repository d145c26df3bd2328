"""Command-line interface for the text operators: `python -m flagfall.llm NAME --data FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from flagfall.llm import queries
from flagfall.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="flagfall.llm",
        description="Run one text operator over all documents of a data folder.",
        epilog="\n".join(
            f"{name:25}{inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds the Parquet tables"
    )
    parser.add_argument(
        "--save",
        help="write the rows to this new Parquet folder instead of showing them",
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](
        build_session(f"flagfall {args.name}", args.master), args.data
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
