"""Report request filters. Values are passed to Spark as literals and never interpreted as SQL."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.text import matches_search

COMPARISONS = {
    "eq": operator.eq,
    "neq": operator.ne,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}

# Maps each operator to the filter keys that hold its operands.
_OPERAND_KEYS = {
    **dict.fromkeys((*COMPARISONS, "contains", "not_contains"), ("value",)),
    "between": ("value", "value2"),
    "is_null": (),
    "not_null": (),
}


@dataclass(frozen=True)
class Filter:
    """A predicate on a single field. Null values match only the ``is_null`` operator."""

    field: str
    op: str
    values: tuple[str, ...]

    @classmethod
    def parse(cls, entry: object, allowed_fields: Collection[str]) -> Filter | None:
        """Parse ``{"field", "op", "value", "value2"}``.

        Return None if the field or operator is not allowed, or a required value is empty.
        """
        if not isinstance(entry, Mapping):
            return None
        field = str(entry.get("field"))
        op = str(entry.get("op"))
        if field not in allowed_fields or op not in _OPERAND_KEYS:
            return None
        values = [entry.get(key) for key in _OPERAND_KEYS[op]]
        return (
            None
            if None in values or "" in values
            else cls(field, op, tuple(map(str, values)))
        )

    def condition(self, df: DataFrame) -> Column:
        """Build the predicate, casting values to the field's type to allow predicate pushdown."""
        column = col(self.field)
        typed_values = [
            lit(value).try_cast(df.schema[self.field].dataType) for value in self.values
        ]
        match self.op:
            case "is_null":
                return column.isNull()
            case "not_null":
                return column.isNotNull()
            case "contains":
                return matches_search(column, *self.values)
            case "not_contains":
                return ~matches_search(column, *self.values)
            case "between":
                return column.between(*typed_values)
            case comparison:
                return COMPARISONS[comparison](column, *typed_values)


def get_pruning_window(filters: Iterable[Filter]) -> DateWindow:
    """Return a date window for partition pruning. No row outside it can match all the filters."""
    lower_bounds, upper_bounds = [], []
    for date_filter in (
        filter_ for filter_ in filters if filter_.field == "business_date"
    ):
        with suppress(ValueError):
            dates = [date.fromisoformat(value) for value in date_filter.values]
            lower_bounds += (
                dates[:1] if date_filter.op in ("eq", "gt", "gte", "between") else []
            )
            upper_bounds += (
                dates[-1:] if date_filter.op in ("eq", "lt", "lte", "between") else []
            )
    start = max(lower_bounds, default=None)
    end = min(upper_bounds, default=None)
    return DateWindow(start, max(start, end) if start and end else end)
