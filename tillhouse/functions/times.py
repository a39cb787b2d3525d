"""Date and time expressions. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from tillhouse.functions.sql import literal

# The business uses UTC+03:00 for accounting.
LOCAL_OFFSET_HOURS = 3
LOCAL_OFFSET = f"{LOCAL_OFFSET_HOURS:+03d}:00"

# The timestamp that determines an order's time of day.
ORDER_TIME = "coalesce(closed_at, opened_at, updated_at)"


def _date_at(timestamp: str, offset_hours: int) -> str:
    return f"date_from_unix_date(CAST(floor((unix_seconds({timestamp}) + {offset_hours * 3600}) / 86400) AS int))"


def _hour_at(timestamp: str, offset_hours: int) -> str:
    return f"CAST(pmod(unix_seconds({timestamp}) + {offset_hours * 3600}, 86400) DIV 3600 AS int)"


def utc_date(timestamp: str) -> str:
    """Return the date in UTC."""
    return _date_at(timestamp, 0)


def local_date(timestamp: str) -> str:
    """Return the date in the business time zone."""
    return _date_at(timestamp, LOCAL_OFFSET_HOURS)


def local_midnight(day: date) -> str:
    """Return a timestamp literal for the start of the day in the business time zone."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00{LOCAL_OFFSET}'"


def utc_hour(timestamp: str) -> str:
    """Return the hour of the day in UTC."""
    return _hour_at(timestamp, 0)


def local_hour(timestamp: str) -> str:
    """Return the hour of the day in the business time zone."""
    return _hour_at(timestamp, LOCAL_OFFSET_HOURS)


def month_start(date_expr: str) -> str:
    """Return the first day of the month."""
    return f"trunc({date_expr}, 'month')"


def iso_weekday(date_expr: str) -> str:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return f"(weekday({date_expr}) + 1)"


def calendar_columns(date_expr: str) -> dict[str, str]:
    """Return the week, month and weekday expressions used to group dates in reports."""
    return {
        "week_start": f"trunc({date_expr}, 'week')",
        "month_start": month_start(date_expr),
        "iso_weekday": iso_weekday(date_expr),
    }


def days_until(end_date: date, date_expr: str) -> str:
    """Return the number of days from a date column to a fixed end date."""
    return f"datediff({literal(end_date)}, {date_expr})"


def elapsed_micros(start: str, end: str) -> str:
    """Return the microseconds from start to end, clamped to a minimum of 0, or null if either is null."""
    return f"IF({end} < {start}, 0, unix_micros({end}) - unix_micros({start}))"
