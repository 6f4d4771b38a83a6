"""Parse command-line ``name=value`` settings into typed function arguments."""

import inspect
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from tallybridge.errors import SettingError

_RESERVED_PARAMETERS = {"spark", "data_dir", "output_dir", "store", "every"}


def parse_settings(function: Callable, settings: Iterable[str]) -> dict[str, Any]:
    """Parse settings into keyword arguments, converted using the function's type hints.

    Values are parsed as JSON, falling back to plain text. A dotted name such as
    ``terms.overhead=200`` sets one field of a dataclass argument; the others keep their defaults.
    """
    raw_args: dict[str, Any] = {}
    for setting in settings:
        key, separator, raw_value = setting.partition("=")
        if not separator:
            raise SettingError(f"expected name=value, not {setting!r}")
        name, _, field = key.partition(".")
        if field:
            raw_args.setdefault(name, {})[field] = _parse_json_or_text(raw_value)
        else:
            raw_args[name] = _parse_json_or_text(raw_value)
    try:
        return _convert_arguments(function, raw_args)
    except (AttributeError, TypeError, ValueError) as error:
        raise SettingError(
            f"a setting of {function.__name__} does not fit: {error}"
        ) from error


def format_default_settings(function: Callable) -> list[str]:
    """Format a function's defaults as ``name=value`` strings accepted by ``parse_settings``."""
    defaults = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if is_dataclass(parameter.default):
            defaults |= {
                f"{name}.{key}": value
                for key, value in asdict(parameter.default).items()
            }
        elif (
            parameter.default is not parameter.empty
            and name not in _RESERVED_PARAMETERS
        ):
            defaults[name] = parameter.default
    return [
        f"{name}={json.dumps(value, default=_plain)}"
        for name, value in defaults.items()
    ]


def _plain(value: Any) -> Any:
    return asdict(value) if is_dataclass(value) else str(value)


def _parse_json_or_text(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _convert_arguments(target: Callable, raw_args: dict[str, Any]) -> dict[str, Any]:
    type_hints = get_type_hints(target)
    if unknown_names := raw_args.keys() - (type_hints.keys() - _RESERVED_PARAMETERS):
        raise SettingError(
            f"{target.__name__} has no setting {', '.join(sorted(unknown_names))}"
        )
    return {
        name: _convert_value(value, type_hints[name])
        for name, value in raw_args.items()
    }


def _convert_value(value: Any, type_hint: Any) -> Any:
    if value is None:
        return None
    if isinstance(type_hint, UnionType):
        return _convert_value(
            value,
            next(
                member_type
                for member_type in get_args(type_hint)
                if member_type is not NoneType
            ),
        )
    if get_origin(type_hint) is Sequence:
        elements = value if isinstance(value, list) else [value]
        return tuple(
            _convert_value(element, get_args(type_hint)[0]) for element in elements
        )
    if is_dataclass(type_hint):
        return type_hint(**_convert_arguments(type_hint, value))
    if type_hint is date:
        return date.fromisoformat(value)
    return str(value) if type_hint is str else value
