"""Command-line interface: ``python -m tillhouse.llm JOB SOURCE OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillhouse.llm.jobs import JOBS
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm",
        description="\n".join(f"{name:<23}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("source", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    arguments = parser.parse_args(argv)
    result_df = jobs[arguments.job](build_session(arguments.master), arguments.source)
    result_df.write.parquet(arguments.output)


if __name__ == "__main__":
    main()
