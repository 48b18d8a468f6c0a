"""Read an assembly's settings from TOML. ``examples/assembly.toml`` shows every key."""

import tomllib
from collections.abc import Callable, Mapping
from typing import Any, TypeVar

from waveloom.errors import RequestError
from waveloom.plans.assembly import AssemblySpec, WideSource
from waveloom.request import Request
from waveloom.sources.fixed_width import ReadOptions
from waveloom.study import Study

Built = TypeVar("Built")

# Factory for each TOML table. The table's entries are passed as keyword arguments.
_TABLES = {
    "request": Request.of,
    "wide_core": WideSource,
    "wide_mail": WideSource,
    "options": ReadOptions,
    "study": Study.of,
}


def _build(
    factory: Callable[..., Built], values: Mapping[str, Any], section: str
) -> Built:
    try:
        return factory(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in values.items()
            }
        )
    except (TypeError, AttributeError) as error:
        raise RequestError(f"wrong settings in {section}: {error}") from error


def parse_spec(text: str) -> AssemblySpec:
    """Parse TOML text into an assembly spec, rejecting unknown or missing keys."""
    try:
        settings = tomllib.loads(text)
    except tomllib.TOMLDecodeError as error:
        raise RequestError(f"the settings are not valid TOML: {error}") from error
    tables = {
        name: _build(factory, settings[name], f"[{name}]")
        for name, factory in _TABLES.items()
        if name in settings
    }
    return _build(AssemblySpec, settings | tables, "the top level")
