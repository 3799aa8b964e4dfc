"""CLI that exposes each function in `COMMANDS` as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from types import NoneType
from typing import get_args, get_origin

from tallyhouse.commands import COMMANDS, Context
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import whole_job

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one warehouse job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument("--source", help="folder of the raw tables")
        subparser.add_argument(
            "--warehouse", help="folder of the stored tables and reports"
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with a non-zero status on failure."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(f"tallyhouse {command.__name__}")
    with whole_job(spark):
        command(
            Context(spark, options.pop("source"), options.pop("warehouse")), **options
        )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    (value_type,) = set(get_args(annotation)) - {NoneType} or {annotation}
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=_PARSERS.get(value_type, value_type),
        nargs="+" if get_origin(annotation) is list else None,
        required=required,
        default=None if required else parameter.default,
    )
