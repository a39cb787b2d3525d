"""Report builder: validate a request against its subject, then filter, aggregate and rank the data.

A request is a mapping, typically decoded from JSON, with the optional keys ``subject``,
``dimensions``, ``metrics``, ``filters``, ``order_by``, ``order_dir``, ``limit``, ``grand_total`` and
``report_first``, which reads sales from the marts where the back-office report takes precedence.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    desc_nulls_last,
    explode,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.sql import named
from tillhouse.operators.ordering import take_top_n
from tillhouse.reporting.filters import Filter, get_pruning_window
from tillhouse.reporting.subjects import REPORT_FIRST_SUBJECTS, SUBJECTS, Subject
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.warehouse import Warehouse

DEFAULT_SUBJECT = "sales"
DEFAULT_DIMENSION = "business_date"
DEFAULT_ROWS = 50
MAX_ROWS = 1_000
MAX_CSV_ROWS = 10_000


@dataclass(frozen=True)
class ReportRequest:
    """A validated request containing only the fields allowed by its subject."""

    subject: Subject
    dimensions: tuple[str, ...]
    metrics: tuple[str, ...]
    filters: tuple[Filter, ...]
    ignored_filters: tuple[object, ...]
    order_by: str
    descending: bool
    limit: int

    @classmethod
    def parse(
        cls, request: Mapping[str, Any], max_rows: int = MAX_ROWS
    ) -> ReportRequest:
        """Check a request. An unknown subject is an error; other invalid parts give way to defaults."""
        subject_name = str(request.get("subject", DEFAULT_SUBJECT))
        subjects = REPORT_FIRST_SUBJECTS if request.get("report_first") else SUBJECTS
        if subject_name not in subjects:
            raise ValueError(
                f"unknown subject {subject_name!r}; the subjects are {', '.join(subjects)}"
            )
        subject = subjects[subject_name]
        dimensions = _filter_allowed_names(
            request.get("dimensions"), subject.dimensions
        ) or (DEFAULT_DIMENSION,)
        if request.get("grand_total"):
            dimensions = ()
        metrics = (
            _filter_allowed_names(request.get("metrics"), subject.metrics)
            or tuple(subject.metrics)[:1]
        )
        filters = [
            (entry, Filter.parse(entry, subject.filters))
            for entry in _list_or_empty(request.get("filters"))
        ]
        has_valid_order_by = request.get("order_by") in dimensions + metrics
        return cls(
            subject,
            dimensions,
            metrics,
            filters=tuple(parsed for _, parsed in filters if parsed),
            ignored_filters=tuple(entry for entry, parsed in filters if not parsed),
            order_by=request["order_by"] if has_valid_order_by else metrics[0],
            descending=not (
                has_valid_order_by and str(request.get("order_dir")).lower() == "asc"
            ),
            limit=clamp_limit(int(request.get("limit") or DEFAULT_ROWS), max_rows),
        )

    def condition(self, df: DataFrame) -> Column:
        """Combine all filters into a single predicate with AND."""
        return reduce(
            operator.and_,
            (filter_.condition(df) for filter_ in self.filters),
            lit(True),
        )

    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions for the requested metrics."""
        return named(
            **{name: self.subject.metrics[name].expression for name in self.metrics}
        )

    def ordering(self) -> list[Column]:
        """Return the sort expressions, with dimensions as tiebreakers so that a limit is deterministic."""
        direction = desc_nulls_last if self.descending else asc_nulls_last
        tiebreakers = [
            asc_nulls_last(name) for name in self.dimensions if name != self.order_by
        ]
        return [direction(self.order_by), *tiebreakers]


def clamp_limit(limit: int, max_rows: int) -> int:
    """Clamp a row limit between 1 and ``max_rows``."""
    return min(max(limit, 1), max_rows)


def run_report(
    warehouse: Warehouse, request: Mapping[str, Any], max_rows: int = MAX_ROWS
) -> DataFrame:
    """Run a report and return its dimensions, each row's ``position`` in the requested order, and its metrics."""
    report = ReportRequest.parse(request, max_rows)
    ranked_df = take_top_n(
        aggregate_report(warehouse, request), report.ordering(), report.limit
    )
    return ranked_df.select(*report.dimensions, "position", *report.metrics)


def aggregate_report(warehouse: Warehouse, request: Mapping[str, Any]) -> DataFrame:
    """Filter and aggregate a report's data without sorting or limiting it."""
    report = ReportRequest.parse(request)
    df = _read_subject_rows(warehouse, report, report.filters)
    return (
        df.filter(report.condition(df))
        .groupBy(*report.dimensions)
        .agg(*report.aggregates())
    )


def run_report_cases(
    warehouse: Warehouse, request: Mapping[str, Any], cases: Mapping[str, list]
) -> DataFrame:
    """Aggregate a report for several named sets of additional filters, identified by ``case_name``.

    Each case gives the same result as :func:`aggregate_report`, but all cases share one scan of the subject.
    """
    report = ReportRequest.parse(request)
    variants = {
        name: ReportRequest.parse({**request, "filters": filters})
        for name, filters in cases.items()
    }
    df = _read_subject_rows(
        warehouse,
        report,
        (filter_ for case in (report, *variants.values()) for filter_ in case.filters),
    )
    matched_cases = array(
        *(when(case.condition(df), name) for name, case in variants.items())
    )
    return (
        df.filter(report.condition(df))
        .withColumn("case_name", explode(matched_cases))
        .filter("case_name IS NOT NULL")
        .groupBy("case_name", *report.dimensions)
        .agg(*report.aggregates())
    )


def export_report(
    warehouse: Warehouse, request: Mapping[str, Any], path: str
) -> StructType:
    """Write a report to a new CSV file using the higher export row limit, and return its schema."""
    report_df = run_report(warehouse, request, MAX_CSV_ROWS)
    write_csv(report_df, path)
    return report_df.drop("position").schema


def _read_subject_rows(
    warehouse: Warehouse, report: ReportRequest, filters: Iterable[Filter]
) -> DataFrame:
    metric_columns = (
        column
        for name in report.metrics
        for column in report.subject.metrics[name].columns
    )
    columns = [
        *report.dimensions,
        *metric_columns,
        *(filter_.field for filter_ in filters),
    ]
    return report.subject.dataset.rows(
        warehouse, columns, get_pruning_window(report.filters)
    )


def _list_or_empty(value: object) -> list:
    return list(value) if isinstance(value, list | tuple) else []


def _filter_allowed_names(names: object, allowed: Collection[str]) -> tuple[str, ...]:
    return tuple(
        dict.fromkeys(
            name for name in map(str, _list_or_empty(names)) if name in allowed
        )
    )
