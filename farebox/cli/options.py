"""Derive command-line options from function signatures."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import UnionType
from typing import Literal, get_args, get_origin

from farebox.periods import Period


def month(text: str) -> date:
    """Parse ``YYYY-MM`` as the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def period(text: str) -> Period:
    """Parse ``START/END``, where each bound is an ISO date or timestamp."""
    start, end = text.split("/")
    return Period.between(start, end)


def seconds(text: str) -> timedelta:
    """Parse a number of seconds as a duration."""
    return timedelta(seconds=float(text))


# Maps each parameter type to its argparse converter and metavar.
_ARGUMENT_TYPES = {
    str: (str, None),
    int: (int, "N"),
    float: (float, "NUMBER"),
    date: (month, "YYYY-MM"),
    datetime: (datetime.fromisoformat, "TIME"),
    timedelta: (seconds, "SECONDS"),
    Period: (period, "START/END"),
}


def add_subcommand(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, function: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand for a function, with one option for each parameter of a supported type."""
    description = inspect.getdoc(function)
    parser = add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    for parameter in inspect.signature(function).parameters.values():
        if type_kwargs := _type_kwargs(parameter.annotation):
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **type_kwargs,
                **_default_kwargs(parameter),
            )
    return parser


def _type_kwargs(annotation: object) -> dict[str, object]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _type_kwargs(type_args[0])
    if origin is Sequence:
        return {**_type_kwargs(type_args[0]), "nargs": "+"}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": "store_true"}
    return dict(zip(("type", "metavar"), _ARGUMENT_TYPES.get(annotation, ())))


def _default_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    if parameter.default is parameter.empty:
        return {"required": True}
    return {
        "default": parameter.default,
        "help": "default: %(default)s" if parameter.default else None,
    }
