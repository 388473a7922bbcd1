"""Run a report on a corpus folder and write the result to a new Parquet folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gleanery.llm import queries
from gleanery.session import build_session

REPORTS = (
    queries.quality_scores,
    queries.rule_verdicts,
    queries.near_duplicate_groups,
    queries.passage_removal,
    queries.benchmark_contamination,
    queries.personal_data_audit,
    queries.licence_audit,
    queries.token_counts,
    queries.packed_pieces,
    queries.shard_manifest,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the report selected on the command line."""
    parser = argparse.ArgumentParser(prog="python -m gleanery.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__.replace("_", "-"), help=report.__doc__.splitlines()[0]
        )
        subparser.add_argument("corpus_folder")
        subparser.add_argument("output_folder")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(spark or build_session(), args.corpus_folder).write.parquet(
        args.output_folder
    )


if __name__ == "__main__":
    main()
