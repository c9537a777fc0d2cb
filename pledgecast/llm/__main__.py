"""Run a built-in corpus query and write its result: `python -m pledgecast.llm QUERY DATA_DIR OUTPUT`."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from pledgecast.llm import queries
from pledgecast.session import build_session
from pledgecast.sources.tables import write_parquet

QUERIES = (
    queries.pseudonymised_documents,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.token_files,
    queries.url_verdicts,
    queries.archived_pages,
    queries.chat_texts,
    queries.nearest_neighbours,
)


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per query."""
    parser = ArgumentParser(
        prog="pledgecast.llm", description="Corpus preparation on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="a new Parquet table")
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the selected query, write its result as Parquet and show the first rows."""
    write_parquet(args.query(spark, args.data_dir), args.output).show()


if __name__ == "__main__":
    arguments = build_parser().parse_args()
    with build_session() as session:
        run(session, arguments)
