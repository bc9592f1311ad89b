"""Command-line interface: ``python -m stayscope JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from typing import Any

from stayscope.errors import ConfigurationError, StayscopeError
from stayscope.jobs import JOBS, Jobs
from stayscope.session import build_session
from stayscope.sources.artifacts import write_table
from stayscope.sources.workspace import resolve_output_dir
from stayscope.streaming.runner import StreamOptions


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_value(value: str) -> Any:
    """Parse an option value as JSON, falling back to the raw string."""
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="stayscope",
        description="Run one workforce attrition job on Spark.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    kv_opts = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", help="where to write; a report goes to a table named after it"
    )
    parser.add_argument(
        "--option", **kv_opts, help="an argument of the job, such as strict=true"
    )
    parser.add_argument("--conf", **kv_opts, help="a Spark setting")
    parser.add_argument(
        "--interval", help="keep a stream running, looking for files this often"
    )
    parser.add_argument(
        "--max-files", type=int, help="the most files in one batch of a stream"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    return parser


def _build_job_arguments(jobs: Jobs, args: argparse.Namespace) -> dict[str, Any]:
    accepted = list(inspect.signature(jobs[args.job]).parameters)[2:]
    job_kwargs = {name: _parse_value(value) for name, value in args.option}
    if args.interval or args.max_files:
        job_kwargs["pace"] = StreamOptions(args.max_files, args.interval)
    if unknown := [name for name in job_kwargs if name not in accepted]:
        raise ConfigurationError(
            f"{args.job} does not take {unknown}; it takes {accepted}"
        )
    if "output_dir" in accepted:
        job_kwargs.setdefault("output_dir", args.output)
    return job_kwargs


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run the job selected on the command line and return the exit code."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stayscope").setLevel(logging.INFO)
    try:
        job_kwargs = _build_job_arguments(jobs, args)
        spark = build_session(f"stayscope {args.job}", dict(args.conf))
        result = jobs[args.job](spark, args.data, **job_kwargs)
        if args.output and "output_dir" not in job_kwargs:
            output_path = resolve_output_dir(spark, args.data, args.output, args.job)
            result = write_table(result, f"{output_path}/{args.job}")
        if args.show:
            result.show(args.show, truncate=40)
    except StayscopeError as error:
        print(f"stayscope: {error}", file=sys.stderr)
        return 1
    return 0
