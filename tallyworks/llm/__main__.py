"""Run a corpus query on a data folder, and write its whole result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tallyworks.catalog import get_query_summary, discover_queries
from tallyworks.llm import queries
from tallyworks.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tallyworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=get_query_summary(query).replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the documents"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
        if query in (queries.shuffled_shards, queries.token_file_index):
            subparser.add_argument(
                "--files-dir", required=True, help="a new folder for the files"
            )

    options = vars(parser.parse_args(argv))
    query, data_dir, output_dir = (
        options.pop(name) for name in ("query", "data", "output")
    )
    query(build_session(), data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
