"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import datetime
from functools import partial
from pathlib import Path

from lapledger.catalog import JOBS_BY_AREA, Job, get_job_summary
from lapledger.errors import InputError
from lapledger.session import build_session
from lapledger.sources.database import Database

SHOWN_ROWS = 20

JobsByArea = Mapping[str, Mapping[str, Job]]


def database_file(path: str) -> Database:
    """Load ``url`` and other JDBC options from a JSON file, keeping passwords off the command line."""
    try:
        options = json.loads(Path(path).read_text())
        return Database(options.pop("url"), options)
    except (OSError, ValueError, KeyError) as error:
        raise argparse.ArgumentTypeError(
            f"{path} must be a JSON file with at least a url"
        ) from error


def changed_fields(default: object, text: str) -> object:
    """Copy the ``default`` dataclass (forest settings or a model), overriding fields from a JSON object."""
    try:
        return replace(default, **json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"expected a JSON object with some of {', '.join(vars(default))}"
        ) from error


# Option value parsers, keyed by the parameter's type annotation.
_OPTION_READERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    datetime: datetime.fromisoformat,
    Database | None: database_file,
}
_OPTION_HINTS = {
    "out_dir": "where the job stores its tables; default: a new folder inside spark.checkpoint.dir",
    "csv_dir": "the folder of the CSV files",
    "database": "a JSON file with the JDBC url and options to publish to",
}


def build_parser(jobs_by_area: JobsByArea = JOBS_BY_AREA) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job. The help text groups jobs by area."""
    help_sections = (
        "\n".join(
            [
                f"{area}:",
                *(
                    f"  {name}\n      {get_job_summary(job)}"
                    for name, job in jobs.items()
                ),
            ]
        )
        for area, jobs in jobs_by_area.items()
    )
    parser = argparse.ArgumentParser(
        prog="lapledger",
        description="Season analytics for motor racing on Spark.",
        epilog="\n\n".join(help_sections),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of the jobs below"
    )
    for jobs in jobs_by_area.values():
        for name, job in jobs.items():
            _add_job_arguments(
                subparsers.add_parser(name, description=inspect.getdoc(job)), job
            )
    return parser


def main(
    arguments: Sequence[str] | None = None, jobs_by_area: JobsByArea = JOBS_BY_AREA
) -> None:
    """Run the selected job, then write its result to Parquet or display it."""
    parser = build_parser(jobs_by_area)
    options = vars(parser.parse_args(arguments))
    job_name = options.pop("job")
    master = options.pop("master")
    result_dir = options.pop("result_dir")
    job = next(jobs[job_name] for jobs in jobs_by_area.values() if job_name in jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = job(build_session(master), **options)
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(SHOWN_ROWS)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder of the raw tables")
    parser.add_argument(
        "--master", help="where Spark runs; leave it out under spark-submit"
    )
    parser.add_argument(
        "--result-dir",
        help=f"a new folder for the returned rows; without it {SHOWN_ROWS} are shown",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if is_dataclass(default):
            converter, hint = (
                partial(changed_fields, default),
                f"JSON with new values for {', '.join(vars(default))}",
            )
        else:
            converter = _OPTION_READERS[parameter.annotation]
            hint = _OPTION_HINTS.get(parameter.name, f"default: {default}")
        required = default is parameter.empty
        parser.add_argument(
            option,
            type=converter,
            required=required,
            default=argparse.SUPPRESS,
            help=hint,
        )
