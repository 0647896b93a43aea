"""Command-line interface: `python -m careloom JOB SOURCE [options]`. Options map to a job's keyword arguments."""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from careloom.plans import (
    builds,
    defects,
    diffing,
    incremental,
    listings,
    loading,
    profiles,
    staging,
    suites,
    tables,
)
from careloom.plans import vocabulary as vocabulary_jobs
from careloom.session import start_session
from careloom.streaming import model as model_streams
from careloom.streaming import quality as quality_streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    loading,
    staging,
    vocabulary_jobs,
    tables,
    builds,
    incremental,
    diffing,
    suites,
    listings,
    profiles,
    defects,
    model_streams,
    quality_streams,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_DESCRIPTION = "Clinical ETL and data quality on Spark."

# Help text for options shared by many jobs. Other options are documented by their job.
_SHARED_HELP = {
    "vocabulary": "the folder of vocabulary tables, if not the source",
    "rules": "the folder that holds the rule tables, if not the source",
    "target": "the folder to store tables and reports in, if not a new one under spark.checkpoint.dir",
    "overwrite": "replace the tables of an existing target",
    "source_name": "the name of the data in provenance rows and reports",
    "tables": "the model tables to look at; give the option without a name for all that were delivered",
    "dialect": "how text files are written: csv, csv-lines (no line break in a cell) or tsv",
    "files_per_batch": "the most files to take in at a time",
    "interval": "keep running, with a batch every interval such as '10 minutes'",
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = list(inspect.signature(job).parameters.values())
    if parameters[-1].kind is inspect.Parameter.VAR_KEYWORD:
        # Check suite presets forward every option that they don't set themselves.
        return [
            option
            for option in _get_job_options(suites.run_all_checks)
            if option.name not in ("severities", "levels")
        ]
    return [
        parameter
        for parameter in parameters
        if parameter.kind is inspect.Parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    option_type = option.annotation
    if isinstance(option_type, types.UnionType):
        option_type = typing.get_args(option_type)[0]
    if option_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(option_type) is Sequence:
        kwargs = {"nargs": "*"}
    else:
        kwargs = {"type": date.fromisoformat if option_type is date else option_type}
    required = option.default is inspect.Parameter.empty
    default_help = (
        None
        if required or option.default in (None, ())
        else f"default: {option.default}"
    )
    parser.add_argument(
        "--" + option.name.replace("_", "-"),
        required=required,
        default=argparse.SUPPRESS,
        help=_SHARED_HELP.get(option.name, default_help),
        **kwargs,
    )


def build_parser(
    jobs: Mapping[str, Job] = JOBS, about: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="careloom", description=about)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("source", help="the folder of input tables")
        subparser.add_argument(
            "--result", help="write the whole result to this new Parquet folder"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    about: str = _DESCRIPTION,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs, about).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    result = job(start_session(), options.pop("source"), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(40, truncate=60)
