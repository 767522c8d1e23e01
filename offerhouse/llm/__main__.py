"""Run a named corpus query on a folder of corpus tables, and write its result as Parquet."""

import argparse

from offerhouse.catalog import discover_queries
from offerhouse.llm import queries
from offerhouse.session import create_session


def main() -> None:
    queries_by_name = discover_queries(queries)
    parser = argparse.ArgumentParser(prog="offerhouse.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="the folder of the corpus tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.name](create_session(args.name), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
