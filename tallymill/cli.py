"""Run any report or job from the command line: ``python -m tallymill <name> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from tallymill.plans import (
    advice,
    audience,
    churn,
    cohorts,
    experiments,
    food_market,
    loyalty,
    marketing,
    sales_reports,
    segments,
    subscribers,
    web_churn,
)
from tallymill.session import build_session
from tallymill.sources.outputs import Outputs
from tallymill.streaming import advice as advice_streams
from tallymill.streaming import experiments as experiment_streams
from tallymill.streaming import orders, receipts, visits

Job = Callable[..., DataFrame | None]

MODULES = (
    audience,
    cohorts,
    marketing,
    experiments,
    loyalty,
    food_market,
    advice,
    subscribers,
    churn,
    web_churn,
    segments,
    sales_reports,
    visits,
    orders,
    receipts,
    experiment_streams,
    advice_streams,
)

# A scheduled run that omits its date should fail rather than use a stale default.
ALWAYS_REQUIRED_PARAMS = ("month", "cutoff")


def discover_jobs(modules: Sequence[ModuleType] = MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` that take ``spark`` first and have no DataFrame parameter."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
        and DataFrame
        not in map(get_type_hints(function).get, inspect.signature(function).parameters)
    }


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a command-line option for each job parameter after the Spark session."""
    hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        hint = hints[parameter.name]
        is_required = (
            parameter.default is parameter.empty
            or parameter.name in ALWAYS_REQUIRED_PARAMS
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=(get_args(hint) or (hint,))[0],
            required=is_required,
            default=None if is_required else parameter.default,
            help=None if is_required else "default: %(default)s",
        )
    if "out_dir" not in hints:
        parser.add_argument(
            "--out-dir",
            dest="save_in",
            metavar="OUT_DIR",
            help="where to save the result",
        )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: %(default)s)"
    )


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    name = options.pop("job")
    rows_to_show = options.pop("show")
    out_dir = options.pop("save_in", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    spark = build_session(f"tallymill {name}")
    result = discover_jobs(modules)[name](spark, **options)
    if out_dir:
        result = Outputs(spark, out_dir).table(name, result)
    if result is not None and rows_to_show:
        result.show(rows_to_show, truncate=40)
