"""Run one corpus operator over a folder of Parquet tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gridlake.llm import queries
from gridlake.runtime.session import build_session

_QUERIES = (
    queries.page_main_texts,
    queries.language_predictions,
    queries.quality_scores,
    queries.line_deduplication,
    queries.substring_deduplication,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.nearest_embeddings,
    queries.formatted_conversations,
    queries.length_bucket_batches,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="gridlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--out", required=True, help="new folder to write the result to as Parquet"
        )
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.out)
