"""Derive command-line options from function signatures to keep the two in sync."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def add_command(
    subparsers: argparse._SubParsersAction, name: str, function: Callable
) -> None:
    """Add a subcommand with an option per parameter of a supported type, after the Spark session.

    Two of the function's defaults are overridden for scheduled runs: `run_time` defaults to the
    current time, and `enforce` to True so that a rejected batch fails the command.
    """
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    cli_defaults = {
        "run_time": datetime.now(timezone.utc).replace(microsecond=0),
        "enforce": True,
    }
    hints = typing.get_type_hints(function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        arg_type, *_ = typing.get_args(hints[parameter.name]) or [hints[parameter.name]]
        flag = f"--{parameter.name.replace('_', '-')}"
        default = cli_defaults.get(parameter.name, parameter.default)
        if default is inspect.Parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {"default": default, "help": "default: %(default)s"}
        if typing.get_origin(hints[parameter.name]) is Sequence:
            kwargs["nargs"] = "+"
        if arg_type is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        elif arg_type in _PARSERS:
            parser.add_argument(flag, type=_PARSERS[arg_type], **kwargs)
