"""Command-line interface: ``python -m piecework <job> --data-dir <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from piecework.plans import (
    auditing,
    diagnosis,
    estimates,
    fragmenting,
    layouts,
    loading,
    maintenance,
    orders,
    runs,
    streams,
)
from piecework.session import build_session

JOB_MODULES = (
    runs,
    loading,
    fragmenting,
    auditing,
    diagnosis,
    maintenance,
    layouts,
    streams,
    estimates,
    orders,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public plan-module function that takes ``data_dir``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="piecework", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_argparse_type_kwargs(get_type_hints(job)[parameter.name]),
            )
        subparser.add_argument(
            "--result-dir", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
    return parser


def _argparse_type_kwargs(type_hint: Any) -> dict[str, Any]:
    value_type = next(iter(get_args(type_hint)), type_hint)
    kwargs = {"type": datetime.fromisoformat if value_type is datetime else value_type}
    return {**kwargs, "nargs": "*"} if get_origin(type_hint) is Sequence else kwargs


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, result_dir, num_rows = (
        options.pop(name) for name in ("job", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("piecework").setLevel(logging.INFO)
    spark = build_session()
    result_df = jobs()[job_name](spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.schema(result_df.schema).parquet(result_dir)
    result_df.show(num_rows, truncate=False)
