"""Command-line interface for running any job or query against a data directory."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrate import jobs, plans
from roadrate.errors import JobError
from roadrate.session import build_session
from roadrate.settings import overridden
from roadrate.sources.runs import publish


def commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all public jobs and queries, keyed by name."""
    registry = {}
    for package in (jobs, plans):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            registry |= discover_commands(importlib.import_module(module_info.name))
    return registry


def discover_commands(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's public functions with the signature `(spark, data_dir, ...) -> DataFrame`, keyed by name."""
    registry = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_public_member = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        has_command_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
        if (
            is_public_member
            and has_command_params
            and signature.return_annotation is DataFrame
        ):
            registry[name] = function
    return registry


def parse_settings(command: Callable, assignments: Sequence[str]) -> dict:
    """Parse `name=value` strings into kwargs. Dotted names set nested fields; values are JSON or plain strings."""
    parameters = list(inspect.signature(command).parameters.values())[2:]
    defaults = {
        param.name: None if param.default is param.empty else param.default
        for param in parameters
    }
    kwargs = {}
    for assignment in assignments:
        path, _, raw_value = assignment.partition("=")
        name, *fields = path.split(".")
        if name not in defaults:
            raise ValueError(
                f"{command.__name__} has the settings {list(defaults)}, not {name!r}."
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        for field in reversed(fields):
            value = {field: value}
        kwargs[name] = overridden(kwargs.get(name, defaults[name]), value)
    if missing := [
        param.name
        for param in parameters
        if param.default is param.empty and param.name not in kwargs
    ]:
        raise ValueError(f"{command.__name__} needs --set {missing[0]}=...")
    return kwargs


def main(
    argv: Sequence[str] | None = None, known: dict[str, Callable] | None = None
) -> None:
    known = known or commands()
    parser = _build_parser(known)
    args = parser.parse_args(argv)
    command = known[args.command]
    is_job = "output" in inspect.signature(command).parameters
    if is_job and not args.output:
        parser.error(f"{args.command} is a job and needs --output.")
    try:
        settings = parse_settings(command, args.set) | (
            {"output": args.output} if is_job else {}
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("roadrate").setLevel(logging.INFO)
    spark = build_session(options=dict(args.conf))
    try:
        result = command(spark, args.data, **settings)
    except JobError as error:
        parser.exit(1, f"{error}\n")
    if args.output and not is_job:
        with publish(spark, args.output) as run:
            result = run.write(args.command, result)
    if args.csv:
        json_columns = {
            name: F.to_json(name) for name, dtype in result.dtypes if "<" in dtype
        }
        result.withColumns(json_columns).write.csv(args.csv, header=True, escape='"')
    elif not args.output:
        result.show(truncate=False)


def _build_parser(known: dict[str, Callable]) -> argparse.ArgumentParser:
    command_help = "\n".join(
        f"  {name:26} {inspect.getdoc(known[name]).splitlines()[0]}"
        for name in sorted(known)
    )
    parser = argparse.ArgumentParser(
        prog="roadrate",
        epilog=f"commands:\n{command_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "command",
        choices=known,
        metavar="command",
        help="a job or query from the list below",
    )
    parser.add_argument(
        "--data", required=True, help="the folder of input tables, as Parquet or CSV"
    )
    parser.add_argument(
        "--output",
        help="the folder to publish a run in; without it, a query shows its first rows",
    )
    parser.add_argument("--csv", help="a new folder to export the result to, as CSV")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting, such as rates.base_premium=1000",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_spark_option,
        metavar="NAME=VALUE",
        help="a Spark option, such as spark.driver.memory=8g",
    )
    return parser


def _spark_option(assignment: str) -> tuple[str, str]:
    name, value = assignment.split("=", 1)
    return name, value
