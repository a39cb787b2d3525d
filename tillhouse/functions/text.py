"""String cleaning and matching helpers."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column

from tillhouse.functions.sql import literal

UNKNOWN = "unknown"

_WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def null_if_empty(text: str) -> str:
    """Replace an empty string with null."""
    return f"CASE WHEN {text} <> '' THEN {text} END"


def default_if_empty(text: str, default: str) -> str:
    """Replace a null or empty string with the constant ``default``."""
    return f"CASE WHEN {text} <> '' THEN {text} ELSE {literal(default)} END"


def or_empty(text: str) -> str:
    """Replace null with an empty string."""
    return f"coalesce({text}, '')"


def unknown_if_null(text: str) -> str:
    """Replace null with ``unknown``, leaving empty strings unchanged."""
    return f"coalesce({text}, {literal(UNKNOWN)})"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return f"btrim({text}, {literal(_WHITE_SPACE)})"


def normalized_name(text: str) -> str:
    """Trim and lowercase a name, collapsing consecutive whitespace to a single space."""
    return rf"lower(trim(regexp_replace({text}, r'(?U)\s+', ' ')))"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Check whether the lowercased text contains any of the substrings."""
    return f"(lower({text}) RLIKE {literal('|'.join(map(re.escape, substrings)))})"


def leading_number(text: str) -> str:
    """Extract the numeric prefix, skipping leading whitespace and zeros. Return null if there is none."""
    return null_if_empty(rf"regexp_extract({text}, r'(?U)^\s*0*([0-9]+)', 1)")


def matches_search(column: Column, term: str) -> Column:
    """Check whether the column contains a user's search term, ignoring case.

    In the term, ``_`` matches one character, ``%`` matches any sequence, and a backslash escapes
    the next character. The term is passed to Spark as a value, never interpolated into SQL.
    """
    pattern = re.sub(
        r"\\(.)",
        lambda match: match[0] if match[1] in "%_\\" else match[1],
        f"%{term}%",
        flags=re.S,
    )
    return column.cast("string").ilike(pattern)
