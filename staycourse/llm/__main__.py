"""Run one corpus query over a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from staycourse.llm import queries
from staycourse.runtime import build_session

QUERIES = (
    queries.hilbert_shards,
    queries.license_scan,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.bpe_round_trip,
    queries.suffix_array_dedup,
    queries.quality_verdicts,
    queries.language_predictions,
    queries.benchmark_contamination,
    queries.substring_dedup,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m staycourse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet and any labels or benchmark",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
