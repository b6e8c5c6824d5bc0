"""CLI for the corpus jobs: ``python -m touchline.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from touchline.cli import jobs
from touchline.session import build_session

JOBS = jobs(["llm"])


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="touchline.llm",
        description="Prepare a text corpus for training language models.",
        epilog="\n".join(
            f"{name:26} {inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the result"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.data).write.parquet(
        args.output, mode="errorifexists"
    )


if __name__ == "__main__":
    main()
