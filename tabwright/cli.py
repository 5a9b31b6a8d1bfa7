"""Command-line interface: ``python -m tabwright JOB SOURCE OUTPUT [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from tabwright import plans
from tabwright.session import build_session
from tabwright.sources.sinks import write_tables


def integers(text: str) -> tuple[int, ...]:
    """Parse a comma-separated list of integers."""
    return tuple(map(int, text.split(",")))


OPTION_TYPES = {
    "int": int,
    "float": float,
    "str": str,
    "str | None": str,
    "Setting": integers,
}


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs in the ``plans`` package, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [importlib.import_module(info.name) for info in module_infos]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def build_parser(jobs: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each parameter of a supported type."""
    parser = argparse.ArgumentParser(
        prog="tabwright", description="Run a job and write its result as Parquet."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs or discover_jobs().values():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="folder of input tables")
        subparser.add_argument(
            "output", help="folder for result.parquet and the job's exports and reports"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "output" and parameter.annotation in OPTION_TYPES:
                flag = f"--{parameter.name.replace('_', '-')}"
                option_type = OPTION_TYPES[parameter.annotation]
                subparser.add_argument(
                    flag,
                    type=option_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = ()) -> None:
    """Run the job named on the command line. ``jobs`` defaults to those in the ``plans`` package."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options["output"]
    if "output" not in inspect.signature(job).parameters:
        del options["output"]
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    write_tables(output, result=job(build_session(), **options))
