"""CLI that exposes each job as a subcommand, with its keyword-only parameters as options.

The report date defaults to today.
"""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from weekbeat.jobs import Job, all_jobs
from weekbeat.periods import REPORT_DATE, today
from weekbeat.session import build_session

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[datetime]: {
        "type": datetime.fromisoformat,
        "nargs": "*",
        "metavar": "TIME",
    },
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for the given jobs, defaulting to all reporting jobs."""
    parser = argparse.ArgumentParser(
        prog="weekbeat", description="Weekly productivity reporting."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="folder of tables, catalog:DATABASE or table:FACTS"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="new Parquet folder for the result"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=(
                        today()
                        if parameter.default is REPORT_DATE
                        else parameter.default
                    ),
                    help="default: %(default)s",
                    **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, then save its result or print its first rows."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    data_dir = options.pop("data_dir")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = jobs[name](build_session(f"weekbeat {name}"), data_dir, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
