"""Command-line interface that exposes each public function in `sensorlake.queries` as a subcommand."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from sensorlake import queries
from sensorlake.session import start_session

Commands = dict[str, Callable[..., DataFrame]]


def get_module_commands(module: ModuleType) -> Commands:
    """Return the public functions defined in ``module`` that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if "spark" in inspect.signature(function).parameters
    }


def get_commands() -> Commands:
    """Return the built-in queries and jobs, keyed by name."""
    commands = {}
    for module_info in pkgutil.iter_modules(
        queries.__path__, prefix=f"{queries.__name__}."
    ):
        commands |= get_module_commands(importlib.import_module(module_info.name))
    return dict(sorted(commands.items()))


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def _build_parser(offered: Commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sensorlake", description="Run one query or job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in offered.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print unless saving",
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: Commands | None = None) -> None:
    """Run a command from ``offered`` (default: `get_commands`) and save or print its result."""
    arguments = vars(_build_parser(offered or get_commands()).parse_args(argv))
    function, output_path, num_rows = (
        arguments.pop(name) for name in ("function", "save", "show")
    )
    result_df = function(
        SparkSession.getActiveSession() or start_session(), **arguments
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)
