"""Exact decimal arithmetic. All decimal casts round half away from zero (HALF_UP)."""

from __future__ import annotations

MONEY_TYPE = "decimal(18,2)"
QUANTITY_TYPE = "decimal(18,3)"
SHARE_TYPE = "decimal(18,6)"

# This operand type gives quotients 19 decimal places, which avoids double-rounding errors in the final cast.
_OPERAND_TYPE = "decimal(19,3)"


def to_money(expression: str) -> str:
    """Cast to a monetary amount with two decimal places."""
    return f"CAST({expression} AS {MONEY_TYPE})"


def quantity(expression: str) -> str:
    """Cast to a quantity with three decimal places."""
    return f"CAST({expression} AS {QUANTITY_TYPE})"


def share(expression: str) -> str:
    """Cast to a ratio with six decimal places."""
    return f"CAST({expression} AS {SHARE_TYPE})"


def zero_if_null(expression: str) -> str:
    """Replace null with zero."""
    return f"coalesce({expression}, 0)"


def money_sum(expression: str) -> str:
    """Sum monetary amounts, which must have at most two decimal places."""
    return to_money(_sum_as_scaled_integers(expression, places=2))


def money_sums(*columns: str) -> dict[str, str]:
    """Map each column name to its ``money_sum`` expression."""
    return {column: money_sum(column) for column in columns}


def quantity_sum(expression: str) -> str:
    """Sum quantities, which must have at most three decimal places."""
    return quantity(_sum_as_scaled_integers(expression, places=3))


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient, or null if the denominator is zero."""
    return f"try_divide(CAST({numerator} AS {_OPERAND_TYPE}), CAST({denominator} AS {_OPERAND_TYPE}))"


def money_per_unit(amount: str, units: str) -> str:
    """Return the amount per unit rounded to two decimal places, or null if ``units`` is zero."""
    return to_money(safe_divide(amount, units))


def share_of(numerator: str, denominator: str) -> str:
    """Return the ratio rounded to six decimal places, or null if the denominator is zero."""
    return share(safe_divide(numerator, denominator))


def mean(expression: str) -> str:
    """Average non-null values to two decimal places. Using ``avg`` would round the result twice."""
    return money_per_unit(money_sum(expression), f"count({expression})")


def share_of_sums(numerator: str, denominator: str) -> str:
    """Return the ratio of two monetary sums, or null if the denominator sums to zero."""
    return share_of(money_sum(numerator), money_sum(denominator))


def _sum_as_scaled_integers(expression: str, places: int) -> str:
    """Sum values as scaled integers. Spark would widen a decimal sum beyond 64 bits, which is far slower."""
    return f"CAST(sum(CAST(({expression}) * {10**places} AS bigint)) AS decimal(18,0)) * {10**-places}"
