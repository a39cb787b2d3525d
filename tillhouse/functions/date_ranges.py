"""Date ranges and date sets that select which days a job reads or overwrites."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, is_in


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=monthrange(day.year, day.month)[1])


@dataclass(frozen=True)
class DateWindow:
    """A contiguous date range with inclusive bounds. A bound of None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"the window starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def ending(cls, end: date, num_days: int) -> DateWindow:
        """Create a window of ``num_days`` days up to and including ``end``."""
        return cls(end - timedelta(days=num_days - 1), end)

    @classmethod
    def spanning(cls, df: DataFrame, day: str) -> DateWindow | None:
        """Return the window from the earliest to the latest date in ``df``, or None if it has no dates."""
        start, end = df.selectExpr(f"min({day})", f"max({day})").first()
        return cls(start, end) if start else None

    def covers(self, day: str) -> str:
        """Return a SQL predicate that checks whether the date expression ``day`` is within the window."""
        bounds = ((">=", self.start), ("<=", self.end))
        predicates = [
            f"{day} {operator} {literal(bound)}" for operator, bound in bounds if bound
        ]
        return f"({' AND '.join(predicates) or 'true'})"

    def __contains__(self, day: date) -> bool:
        return (self.start or date.min) <= day <= (self.end or date.max)

    def whole_months(self) -> DateWindow:
        """Return the window expanded to calendar month boundaries."""
        return DateWindow(
            self.start and self.start.replace(day=1), self.end and month_end(self.end)
        )

    def chunks(self, chunk_days: int) -> list[DateWindow]:
        """Split a bounded window into chunks of ``chunk_days`` days. The last chunk may be shorter."""
        if chunk_days < 1:
            raise ValueError("a chunk must be at least one day long")
        start_ordinal = self.start.toordinal()
        end_ordinal = self.end.toordinal()
        return [
            DateWindow(
                date.fromordinal(chunk_start),
                date.fromordinal(min(chunk_start + chunk_days - 1, end_ordinal)),
            )
            for chunk_start in range(start_ordinal, end_ordinal + 1, chunk_days)
        ]


@dataclass(frozen=True)
class DateSet:
    """A set of dates that need not be contiguous, such as those affected by a batch of records."""

    days: frozenset[date]

    @classmethod
    def of(cls, windows: Iterable[DateWindow]) -> DateSet:
        """Create a set of all dates in the given bounded windows."""
        return cls(
            frozenset(day.start for window in windows for day in window.chunks(1))
        )

    @classmethod
    def found_in(cls, df: DataFrame, day: str) -> DateSet:
        """Collect the distinct dates in ``df``. The result size is bounded by the date range, not the row count."""
        return cls(frozenset(row[0] for row in df.selectExpr(day).distinct().collect()))

    def covers(self, day: str) -> str:
        """Return a SQL predicate that checks whether the date expression ``day`` is in the set."""
        return is_in(day, sorted(self.days))

    def __contains__(self, day: date) -> bool:
        return day in self.days


DateSelection = DateWindow | DateSet

ALL_DATES = DateWindow()


def bounding_window(selections: Iterable[DateSelection]) -> DateWindow | None:
    """Return the smallest window containing all selected dates, or None if there are none."""
    bounds = []
    for selection in selections:
        bounds += (
            selection.days
            if isinstance(selection, DateSet)
            else (selection.start or date.min, selection.end or date.max)
        )
    if not bounds:
        return None
    return DateWindow(
        None if date.min in bounds else min(bounds),
        None if date.max in bounds else max(bounds),
    )
