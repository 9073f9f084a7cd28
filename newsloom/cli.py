"""Run a job from the command line: ``python -m newsloom JOB DATA_DIR [options]``."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsloom import plans
from newsloom.operators.filters import Selection
from newsloom.session import build_session
from newsloom.sources.tables import write_table
from newsloom.streaming import jobs as stream_jobs
from newsloom.workspace import temporary_tables

Job = Callable[..., DataFrame]


def find_jobs(*modules: str) -> dict[str, Job]:
    """Discover the jobs in ``modules`` (the news job modules by default), keyed by name.

    A job is a public function that takes ``(spark, data_dir)`` as its first parameters and returns a DataFrame.
    """
    plan_modules = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules or [*plan_modules, stream_jobs.__name__]
        for name, function in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if function.__module__ == module
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    option_type = next(iter(typing.get_args(annotation)), annotation)
    if typing.get_origin(option_type) is Sequence:
        kwargs = {"nargs": "*"}
    elif option_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": date.fromisoformat if option_type is date else option_type}
    required = default is inspect.Parameter.empty
    help_text = None if required or default is None else "default: %(default)s"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        required=required,
        default=default,
        help=help_text,
        **kwargs,
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing job parameters and ``Selection`` fields as options."""
    parser = argparse.ArgumentParser(
        prog="newsloom", description="Run a Spark job on a data folder."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or find_jobs()).items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument(
            "--result",
            help="write the result here as Parquet instead of showing its first rows",
        )
        for option in _get_job_options(job):
            if option.annotation is Selection:
                for field in dataclasses.fields(Selection):
                    _add_option(
                        command,
                        field.name,
                        field.type,
                        getattr(option.default, field.name),
                    )
            else:
                _add_option(command, option.name, option.annotation, option.default)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
):
    """Parse ``argv`` and run the selected job."""
    args = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)

    def get_option_value(option: inspect.Parameter) -> object:
        if option.annotation is Selection:
            return Selection(
                **{
                    field.name: args[field.name]
                    for field in dataclasses.fields(Selection)
                }
            )
        return args[option.name]

    options = {
        option.name: get_option_value(option)
        for option in _get_job_options(args["job"])
    }
    spark = spark or build_session()
    with temporary_tables(spark):
        result = args["job"](spark, args["data_dir"], **options)
        if args["result"]:
            write_table(result, args["result"])
        else:
            result.show(truncate=60)
