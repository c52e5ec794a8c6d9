"""Run one of the corpus queries from the command line."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from studwork.llm import queries
from studwork.queries.index import get_module_queries
from studwork.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the query, optionally save the full result, and print the first rows."""
    parser = ArgumentParser(prog="python -m studwork.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_module_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).partition("\n")[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--input", required=True, help="folder with the corpus tables"
        )
        subparser.add_argument(
            "--save", help="new folder to write the whole result to, as Parquet"
        )
    args = parser.parse_args(arguments)

    spark = build_session()
    result = args.query(spark, args.input)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(truncate=60)


if __name__ == "__main__":
    main()
