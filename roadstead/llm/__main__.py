"""Command-line interface for running a corpus query and writing its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadstead.llm import queries
from roadstead.session import build_session

_QUERIES = (
    queries.simhash_groups,
    queries.embedding_groups,
    queries.license_notices,
    queries.formatted_conversations,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.archived_pages,
    queries.packed_sequences,
    queries.token_counts,
    queries.benchmark_overlap,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified in `argv`."""
    parser = argparse.ArgumentParser(
        prog="roadstead.llm", description="Prepare text corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(query.__name__, help=doc, description=doc)
        subparser.add_argument(
            "folder", help="holds the tables, each as <name>.parquet"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(spark or build_session(), options.folder).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
