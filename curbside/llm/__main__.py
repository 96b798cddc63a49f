"""Run a corpus job on a dataset and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from curbside.llm import jobs
from curbside.session import build_session

JOBS = (
    jobs.url_verdicts,
    jobs.quality_verdicts,
    jobs.repeated_passage_removal,
    jobs.near_copy_groups,
    jobs.benchmark_leaks,
    jobs.language_predictions,
    jobs.text_likelihoods,
    jobs.license_findings,
    jobs.archive_round_trip,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m curbside.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.add_argument(
            "data", help="folder that holds each table as <name>.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(args.job.__name__)
    args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
