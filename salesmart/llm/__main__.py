"""Apply one corpus operator to its table in a data folder, and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from salesmart.llm.jobs import JOBS
from salesmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Spark settings come from ``spark-submit`` or the Spark configuration files."""
    parser = argparse.ArgumentParser(
        prog="python -m salesmart.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds the tables"
        )
        subparser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
