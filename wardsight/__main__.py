"""Command line: ``python -m wardsight JOB --input FOLDER [--output FOLDER] [--result FOLDER] [--set NAME=VALUE]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from wardsight.jobs import JOBS
from wardsight.session import build_session


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run the selected job and either write its result as Parquet or print the first rows."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    parameters = dict(args.set) | ({"output_dir": args.output} if args.output else {})
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := [name for name in parameters if name not in accepted]:
        parser.error(
            f"{args.job} takes no {', '.join(unknown)}; it takes {', '.join(accepted) or 'nothing'}"
        )
    result_df = job(build_session(args.master), args.input, **parameters)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="wardsight",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds the <table>.parquet inputs"
    )
    parser.add_argument("--output", help="folder for the files that the job saves")
    parser.add_argument(
        "--result",
        help="save the job's result here as Parquet instead of showing its first rows",
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    return parser


def _parse_parameter(assignment: str) -> tuple[str, object]:
    name, _, value = assignment.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
