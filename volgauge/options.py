"""Build CLI commands from functions, using parameters as options and docstrings as help text."""

import dataclasses
import inspect
from argparse import ArgumentParser as Parser
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from typing import Any, get_args, get_origin

from volgauge.streaming.runner import Feed


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _is_settings_type(annotation: type) -> bool:
    return dataclasses.is_dataclass(annotation) and annotation is not Feed


def _add_options(parser: Parser, function: Callable) -> None:
    """Add one option per parameter, expanding settings dataclasses into one option per field."""
    for parameter in _get_parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        if _is_settings_type(annotation):
            _add_options(parser, annotation)
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            is_list = get_origin(annotation) in (tuple, Sequence)
            required = parameter.default is parameter.empty
            value_type, *_ = get_args(annotation) or [annotation]
            parser.add_argument(
                flag,
                type=value_type if value_type in (int, float, Feed) else str,
                nargs="+" if is_list else None,
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
            )


def build_command_parser(
    program: str, summary: str, commands: Mapping[str, Callable]
) -> tuple[Parser, dict[str, Parser]]:
    """Return a parser and its subparsers, with one ``command`` per function and its docstring as help text."""
    parser = Parser(program, description=summary)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands.items():
        description = inspect.getdoc(function)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            function,
        )
    return parser, subparsers.choices


def build_kwargs(function: Callable, options: Namespace) -> dict[str, Any]:
    """Convert parsed options to keyword arguments for ``function``."""

    def resolve_value(parameter: inspect.Parameter) -> Any:
        if _is_settings_type(parameter.annotation):
            return parameter.annotation(**build_kwargs(parameter.annotation, options))
        value = getattr(options, parameter.name)
        return tuple(value) if isinstance(value, list) else value

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_parameters(function)
    }
