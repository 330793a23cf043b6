"""Command-line interface: ``tallyhouse JOB SOURCE [--warehouse FOLDER] [job options]``.

A job's keyword-only parameters become its options, and its docstring becomes its help text.
Single-day jobs default to today unless ``--day`` is given.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any

from tallyhouse.errors import WarehouseError
from tallyhouse.jobs import JOBS, Job
from tallyhouse.periods import DateLike, as_day
from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import Database

log = logging.getLogger(__name__)

# Parameter annotation -> keyword arguments for add_argument().
_OPTION_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    str: {},
    str | None: {},
    Database | str: {"metavar": "NAME"},
    Database | str | None: {"metavar": "NAME"},
    DateLike: {"type": as_day, "metavar": "yyyy-MM-dd"},
    DateLike | None: {"type": as_day, "metavar": "yyyy-MM-dd"},
    Sequence[DateLike]: {"type": as_day, "metavar": "yyyy-MM-dd", "nargs": "+"},
}


def _is_single_day(parameter: inspect.Parameter) -> bool:
    return parameter.name == "day" and parameter.default is not None


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    subparser.add_argument(
        "source", help="folder of the source tables, unless described above"
    )
    subparser.add_argument(
        "--warehouse",
        required=parameters["warehouse"].default is inspect.Parameter.empty,
        help="folder to write to; without it the job makes a trial run",
    )
    subparser.add_argument(
        "--output", help="new Parquet folder for the result; else a preview shows"
    )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=(
                    date.today() if _is_single_day(parameter) else parameter.default
                ),
                help=None if required else "default: %(default)s",
                **_OPTION_KWARGS_BY_TYPE[parameter.annotation],
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a warehouse job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on a ``WarehouseError``."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except WarehouseError as error:
        log.error("%s", error)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
    return 0
