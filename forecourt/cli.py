"""Command-line interface: ``forecourt JOB SOURCE [options]``. Job parameters become options."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import get_args

from forecourt.jobs import JOBS, Job
from forecourt.plans import quality
from forecourt.session import build_session

# These jobs return violations, so a non-empty result fails the command.
QUALITY_CHECK_JOBS = {
    name for name in quality.__all__ if name.startswith(("audit_", "check_"))
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or save its result, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("save_result")
    num_rows = options.pop("show")
    spark = build_session()
    result_df = JOBS[job_name](spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.schema(result_df.schema).parquet(result_dir)
    if num_rows:
        result_df.show(num_rows, truncate=40)
    return int(job_name in QUALITY_CHECK_JOBS and not result_df.isEmpty())


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Jobs for a car dealer network."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job_name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "source", help="the landing folder, or a store written by another job"
    )
    _spark, _source, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        # Require output_dir: by default a job writes to a new scratch directory that is hard to find.
        required = (
            parameter.default is parameter.empty or parameter.name == "output_dir"
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type={date: date.fromisoformat, datetime: _parse_timestamp}.get(
                value_type, value_type
            ),
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )
    parser.add_argument(
        "--save-result", metavar="DIR", help="a new folder for the result"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
