"""Helpers for converting SQL expressions to columns and Python constants to SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Constant = str | int | Decimal | date | None


def named(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: Constant) -> str:
    """Format a Python constant as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, str):
        # Escape ${name}, which Spark substitutes with a config value or environment variable even inside quotes.
        return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"
    return str(value)


def is_in(expression: str, values: Iterable[Constant]) -> str:
    """Build an ``IN`` predicate from constants, or ``false`` if there are none."""
    literals = ", ".join(literal(value) for value in values)
    return f"({expression} IN ({literals}))" if literals else "false"


def struct_of(**fields: str) -> str:
    """Build a ``named_struct`` expression with one field per keyword argument."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once.

    Spark does not eliminate common subexpressions inside conditional branches or lambdas.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
