"""Run any job or query from the command line. Its parameters become the command's options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from newsgauge import plans, streaming
from newsgauge.models.grids import BoostingGrid, ForestGrid
from newsgauge.session import build_session
from newsgauge.sources.database import Database

Commands = dict[str, Callable[..., DataFrame]]


def _parse_grid_values(text: str) -> dict[str, tuple]:
    return {name: tuple(values) for name, values in json.loads(text).items()}


# Maps each parameter type to its argparse converter and metavar. Database connection settings
# are read from a file to keep passwords off the command line.
_OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "NUMBER"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    ForestGrid: (lambda text: ForestGrid(**_parse_grid_values(text)), "JSON"),
    BoostingGrid: (lambda text: BoostingGrid(**_parse_grid_values(text)), "JSON"),
    Database: (
        lambda path: Database(**json.loads(Path(path).read_text())),
        "JSON_FILE",
    ),
}


def _option_type(parameter: inspect.Parameter) -> tuple | None:
    type_args = get_args(parameter.annotation) if parameter.default is None else ()
    return _OPTION_TYPES.get(type_args[0] if type_args else parameter.annotation)


def _is_command(function: Callable) -> bool:
    signature = inspect.signature(function)
    parameters = list(signature.parameters.values())
    return (
        not function.__name__.startswith("_")
        and signature.return_annotation is DataFrame
        and parameters[0].annotation is SparkSession
        and all(map(_option_type, parameters[1:]))
    )


def get_module_commands(module: ModuleType) -> Commands:
    """Return the public jobs defined in ``module`` that take only a SparkSession and CLI-compatible parameters."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and _is_command(job)
    }


def discover_commands() -> Commands:
    """Discover the commands in the ``plans`` and ``streaming`` packages."""
    commands = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            commands |= get_module_commands(importlib.import_module(module_info.name))
    return commands


def build_parser(jobs: Commands | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to ``discover_commands()``."""
    parser = argparse.ArgumentParser(prog="newsgauge", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--output",
        help="a new folder to write the result to as Parquet, instead of showing it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in sorted((jobs or discover_commands()).items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            converter, metavar = _option_type(parameter)
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=converter,
                metavar=metavar,
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Commands | None = None) -> None:
    """Run a command, then show the first rows of its result or write the full result as Parquet."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    master, output, job = (arguments.pop(name) for name in ("master", "output", "job"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsgauge").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(master), **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show()
