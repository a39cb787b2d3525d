"""Expected schemas and keys for queries and views."""

from __future__ import annotations

import tomllib
from pathlib import Path

_INTERFACES = tomllib.loads(
    Path(__file__).with_suffix(".toml").read_text(encoding="utf-8")
)


def query_columns(name: str) -> list[tuple[str, str]]:
    """Return a query's expected column names and types."""
    return [
        tuple(column.split(":"))
        for column in _INTERFACES["queries"][name]["columns"].split()
    ]


def query_key(name: str) -> list[str]:
    """Return a query's unique key columns, or an empty list if duplicate rows are allowed."""
    return _INTERFACES["queries"][name]["key"].split()


def view_columns() -> dict[str, list[str]]:
    """Return the expected column names for each view."""
    return {name: columns.split() for name, columns in _INTERFACES["views"].items()}
