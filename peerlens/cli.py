"""Command-line interface: ``python -m peerlens <job> --data <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame

from peerlens.plans import (
    benchmarks,
    ingest,
    maintenance,
    quality,
    refresh,
    report,
    statistics,
    streams,
    views,
)
from peerlens.session import build_session
from peerlens.study import DEFAULT_STUDY, Study

_MODULES = (
    ingest,
    refresh,
    views,
    report,
    quality,
    maintenance,
    benchmarks,
    statistics,
    streams,
)

# Maps job parameters (other than spark, data_dir and study) to their CLI flag and argparse kwargs.
_OPTIONS = {
    "out_dir": (
        "--out",
        {"help": "warehouse folder for the tables that the job stores"},
    ),
    "indicator": ("--indicator", {"help": "the code of a mapped indicator"}),
    "indicators": (
        "--indicators",
        {"nargs": "+", "help": "codes of mapped indicators"},
    ),
    "moment": (
        "--moment",
        {"type": datetime.fromisoformat, "help": "such as 2026-07-01T00:00Z"},
    ),
    "statement": ("--sql", {"required": True, "help": "a Spark SQL query"}),
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument(
        "--data", required=True, help="a data folder or a warehouse to read"
    )
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show (%(default)s)"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parameters = inspect.signature(job).parameters
    for name, (flag, kwargs) in _OPTIONS.items():
        if name in parameters:
            parser.add_argument(flag, dest=name, default=argparse.SUPPRESS, **kwargs)
    if "study" in parameters:
        for setting, default in asdict(DEFAULT_STUDY).items():
            flag = f"--{setting.replace('_', '-')}"
            parser.add_argument(
                flag, type=type(default), default=default, help="%(default)s"
            )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="peerlens", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the job selected on the command line, then show or save its result."""
    args = vars(_build_parser(modules).parse_args(argv))
    options = {name: args[name] for name in _OPTIONS if name in args}
    if settings := {name: args[name] for name in asdict(DEFAULT_STUDY) if name in args}:
        options["study"] = Study(**settings)
    result = discover_jobs(modules)[args["job"]](
        build_session(args["master"]), args["data"], **options
    )
    if args["save"]:
        result.write.parquet(args["save"])
    else:
        result.show(args["rows"], truncate=False)
