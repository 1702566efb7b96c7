"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from tastekin.jobs import FILE_JOBS, TABLE_JOBS
from tastekin.session import start_session


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = FILE_JOBS | TABLE_JOBS,
    about: str = "Predict ratings, recommend movies.",
) -> None:
    """Run the selected job, then save its result or show the first rows."""
    options = vars(build_parser(jobs, about).parse_args(argv))
    job, master, output_path = (options.pop(name) for name in ("job", "master", "save"))
    result_df = job(start_session(f"tastekin {job.__name__}", master), **options)
    if result_df is None:
        return
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def build_parser(jobs: Mapping[str, Callable], about: str) -> argparse.ArgumentParser:
    """Build an argument parser that stores the selected job function in ``job``."""
    parser = argparse.ArgumentParser("tastekin", description=about)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--save", help="new folder to write the result to, as Parquet"
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            subparser.add_argument(flag, type=arg_type, required=True)
        elif parameter.default is False:
            subparser.add_argument(flag, action="store_true")
        else:
            subparser.add_argument(
                flag, type=arg_type, default=parameter.default, help="%(default)r"
            )
