"""Run a corpus job from the command line: ``python -m stayflow.llm JOB --source DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stayflow.llm.jobs import JOBS
from stayflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stayflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        job_parser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        job_parser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)
    result = args.job(build_session(args.master), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
