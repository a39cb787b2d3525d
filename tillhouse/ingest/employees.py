"""Build a single employee dimension from orders and staff reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.ids import derived_id, normalize_uuid
from tillhouse.functions.sql import let, literal, named, is_in
from tillhouse.functions.text import null_if_empty, normalized_name, trim_whitespace
from tillhouse.ingest.polls import ORDER_SYSTEM, REPORT_SYSTEM, Loader
from tillhouse.ingest.report_rows import STAFF_ROLE, STAFF_ROLES
from tillhouse.operators.merge import MergeRules, record_version_expr
from tillhouse.sources.tables import Table

EMPLOYEES = Table(
    "dim_employees",
    ("employee_id",),
    schema="""employee_id string, source_system string, role string, source_employee_id string,
        employee_name string, normalized_name string, first_seen_at timestamp, last_seen_at timestamp""",
)
EMPLOYEE_MERGE_RULES = MergeRules(
    oldest_known=("source_employee_id",),
    least=("first_seen_at",),
    greatest=("last_seen_at",),
)

# Normalized names that are treated as missing values.
PLACEHOLDER_NAMES = ("", "unknown", "none", "null", "-")


def employee_id(source_system: str, role: str, source_id: str, name: str) -> str:
    """Return the employee's source UUID, or derive an id from their source id or, failing that, their name.

    The result is null if there is no source id and the name is missing or a placeholder.
    """
    valid_name = let(
        "name_key",
        normalized_name(name),
        f"IF({is_in('name_key', PLACEHOLDER_NAMES)}, NULL, name_key)",
    )
    fallback_id = let(
        "person",
        f"coalesce(own_id, {valid_name})",
        f"CASE WHEN person IS NOT NULL THEN {derived_id('employee', literal(source_system), role, 'person')} END",
    )
    return let(
        "own_id",
        null_if_empty(trim_whitespace(source_id)),
        f"coalesce({normalize_uuid('own_id')}, {fallback_id})",
    )


def order_sightings(copies: DataFrame) -> DataFrame:
    """Build employee records for the operator and courier of each order snapshot, versioned in that order."""
    employees = copies.selectExpr(
        "poll_id",
        "fetched_at",
        "position",
        "stack(2, 0, 'operator', operator_source_id, operator_name, 1, 'courier', courier_source_id, courier_name)"
        " AS (turn, role, source_id, name)",
    )
    return _build_employee_records(
        employees, ORDER_SYSTEM, record_version_expr("position", "turn")
    )


def report_sightings(report_rows: DataFrame) -> DataFrame:
    """Build employee records from staff report rows, including superseded rows."""
    employees = report_rows.filter(is_in("dataset", STAFF_ROLES)).select(
        "poll_id",
        "fetched_at",
        "position",
        *named(role=STAFF_ROLE, source_id="''", name="label"),
    )
    return _build_employee_records(
        employees, REPORT_SYSTEM, record_version_expr("position")
    )


def _build_employee_records(
    employees: DataFrame, source_system: str, version_expr: str
) -> DataFrame:
    source_id = null_if_empty(trim_whitespace("source_id"))
    name = f"coalesce({null_if_empty(trim_whitespace('name'))}, {source_id}, '')"
    valid_employees = employees.filter(
        f"{source_id} IS NOT NULL OR NOT {is_in(normalized_name(name), PLACEHOLDER_NAMES)}"
    )
    return valid_employees.select(
        *named(
            employee_id=employee_id(source_system, "role", "source_id", "name"),
            source_system=literal(source_system),
            role="role",
            source_employee_id=source_id,
            employee_name=name,
            normalized_name=normalized_name(name),
            first_seen_at="fetched_at",
            last_seen_at="fetched_at",
            age=version_expr,
        )
    )


load_order_staff = Loader(EMPLOYEES, order_sightings, EMPLOYEE_MERGE_RULES)
load_reported_staff = Loader(EMPLOYEES, report_sightings, EMPLOYEE_MERGE_RULES)
