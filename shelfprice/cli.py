"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from shelfprice.plans import (
    baselines,
    ensembles,
    evaluation,
    extraction,
    ingestion,
    listings,
    pictures,
    prices,
    regressors,
    scoring,
    text_vectors,
    training,
)
from shelfprice.session import build_session
from shelfprice.streaming import jobs as streams

JOB_MODULES = (
    ingestion,
    extraction,
    text_vectors,
    listings,
    pictures,
    prices,
    evaluation,
    ensembles,
    regressors,
    baselines,
    training,
    scoring,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that return a DataFrame, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(func).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of these Spark jobs."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--save-result", metavar="PATH", help="write the result table as Parquet"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    program: str = "shelfprice",
) -> None:
    """Run a job and show its first rows, or write the result as Parquet if ``--save-result`` is set."""
    options = vars(build_parser(modules, program).parse_args(argv))
    job_name, master, output_path = (
        options.pop(name) for name in ("job", "master", "save_result")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfprice").setLevel(logging.INFO)
    result_df = discover_jobs(modules)[job_name](build_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a str, int, float or bool parameter; other types are Python API only."""
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if param_type not in (str, int, float, bool):
        return
    flag = "--" + parameter.name.replace("_", "-")
    if param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.default is inspect.Parameter.empty:
        parser.add_argument(flag, type=param_type, required=True)
    else:
        help_text = (
            None if parameter.default is None else f"default: {parameter.default}"
        )
        parser.add_argument(
            flag, type=param_type, default=parameter.default, help=help_text
        )
