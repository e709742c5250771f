"""Run any query or job by name.

    python -m millrace list
    python -m millrace show publish_sessions
    python -m millrace run session_metrics data_dir=/data --output /results
    python -m millrace run publish_claims run_time=2025-07-15T06:00 --config claims.toml

A command takes the same arguments as its Python function. They come from a TOML file and from
``name=value`` pairs, which take precedence. ``${NAME}`` in TOML strings expands to an environment variable.
"""

import argparse
import inspect
import os
import re
import tomllib
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from pkgutil import walk_packages
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from millrace import plans, streaming
from millrace.session import build_session
from millrace.sinks.files import export
from millrace.sources.database import Database, read_table
from millrace.sources.files import read_files, read_payload_files
from millrace.sources.mail import read_mail_folder
from millrace.storage.formats import FORMATS

Command = Callable[..., DataFrame]


def discover_commands() -> dict[str, Command]:
    """Find all queries, batch jobs and streaming jobs: the public functions with a ``spark`` parameter."""
    commands = {}
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if (
                    is_public_definition
                    and "spark" in inspect.signature(function).parameters
                ):
                    commands[name] = function
    return commands


def run(
    spark: SparkSession, command: Command, settings: Mapping[str, object]
) -> DataFrame:
    """Run a command, converting each setting to its parameter's annotated type."""
    parameters = inspect.signature(command).parameters
    return command(
        spark,
        **{
            name: _convert_argument(spark, parameters[name], value)
            for name, value in settings.items()
        },
    )


def read_config(path: str) -> dict[str, object]:
    """Load settings from a TOML file, expanding environment variables so secrets can stay out of the file."""

    def expand_env_vars(value: object) -> object:
        if isinstance(value, dict):
            return {
                key: expand_env_vars(nested_value)
                for key, nested_value in value.items()
            }
        return (
            re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
            if isinstance(value, str)
            else value
        )

    with open(path, "rb") as file:
        return expand_env_vars(tomllib.load(file))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the requested action."""
    commands = discover_commands()
    parser = _build_parser()
    args = parser.parse_intermixed_args(argv)
    if args.action == "list":
        for name, command in commands.items():
            print(f"{name:28} {inspect.getdoc(command).splitlines()[0]}")
        return
    if args.name not in commands:
        parser.error(f"there is no query or job {args.name!r}; see 'list'")
    if not all("=" in pair for pair in args.settings):
        parser.error("settings have the form name=value")
    command = commands[args.name]
    if args.action == "show":
        _, *parameters = inspect.signature(command).parameters.values()
        print(
            inspect.getdoc(command),
            "",
            *(f"  {parameter}" for parameter in parameters),
            sep="\n",
        )
        return
    settings = read_config(args.config) if args.config else {}
    settings.update(pair.split("=", 1) for pair in args.settings)
    try:
        inspect.signature(command).bind("spark", **settings)
    except TypeError as error:
        parser.error(f"{error}; see 'show {args.name}'")
    result = run(
        SparkSession.getActiveSession() or build_session(f"millrace {args.name}"),
        command,
        settings,
    )
    if args.output:
        print(export(result, args.output, args.name, args.format))
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "millrace", description=__doc__, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("action", choices=["list", "show", "run"])
    parser.add_argument("name", nargs="?", help="the query or job")
    parser.add_argument("settings", nargs="*", default=[], metavar="name=value")
    parser.add_argument("--config", help="a TOML file of settings")
    parser.add_argument(
        "--output",
        help="a folder to export the result to, in place of showing its first rows",
    )
    parser.add_argument("--format", choices=list(FORMATS), default="parquet")
    return parser


def _convert_argument(
    spark: SparkSession, parameter: inspect.Parameter, value
) -> object:
    annotation = parameter.annotation
    annotation = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    target_type = get_origin(annotation) or annotation
    if target_type is Database:
        return Database(value) if isinstance(value, str) else Database(**value)
    if target_type is DataFrame and parameter.name.endswith("_stream"):
        return spark.readStream.schema(spark.read.parquet(value).schema).parquet(value)
    if target_type is DataFrame:
        return _read_table(spark, value)
    if target_type is Callable:
        return lambda: _read_table(spark, value)
    if target_type in (date, datetime):
        return target_type.fromisoformat(str(value))
    if target_type is Sequence and isinstance(value, str):
        return [get_args(annotation)[0](item) for item in value.split(",")]
    if target_type is bool and isinstance(value, str):
        return {"true": True, "false": False}[value.lower()]
    return int(value) if target_type is int else value


def _read_table(spark: SparkSession, source: str | Mapping) -> DataFrame:
    """Read a DataFrame from a Parquet path, a ``{format, path}`` mapping or a ``{database, table}`` mapping."""
    if isinstance(source, str):
        return spark.read.parquet(source)
    if "database" in source:
        return read_table(
            spark,
            Database(**source["database"]),
            source["table"],
            source.get("split_by"),
        )
    readers = {"mail": read_mail_folder, "payloads": read_payload_files}
    if source["format"] in readers:
        return readers[source["format"]](spark, source["path"])
    return read_files(spark, source["path"], source["format"], source.get("schema"))
