"""Losses aggregated by the employee who recorded them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import money_sum
from tillhouse.functions.ids import normalize_uuid
from tillhouse.functions.sql import named
from tillhouse.ingest.employees import order_sightings
from tillhouse.operators.merge import latest_per_key


def rank_employees_by_losses(
    losses_df: DataFrame, order_versions_df: DataFrame
) -> DataFrame:
    """Rank employees by total losses within each branch, with their latest name and role from the order versions.

    Late deliveries are excluded because no employee records them. Losses without an employee form an unranked
    group. Names and roles are looked up only for source-system IDs, not for IDs derived from a name.
    """
    sums_by_type = {
        f"{loss_type}_sum": money_sum(f"IF(loss_type = '{loss_type}', loss_sum, 0)")
        for loss_type in ("manual_discount", "deleted_item")
    }
    metrics = {
        "operations": "count(*)",
        "orders_affected": "count(DISTINCT order_id)",
        "loss_sum": money_sum("loss_sum"),
        **sums_by_type,
    }
    grouped_losses = losses_df.filter("loss_type <> 'delivery_late'").groupBy(
        "organization_id", "employee_id"
    )
    history_df = order_sightings(order_versions_df).filter(
        f"{normalize_uuid('source_employee_id')} IS NOT NULL"
    )
    staff_df = latest_per_key(
        history_df.select("employee_id", "employee_name", "role", "age"),
        ["employee_id"],
        ["age"],
    )
    # Window partition size is bounded by the number of employees in a branch.
    rank_expr = "rank() OVER (PARTITION BY organization_id, employee_id IS NULL ORDER BY loss_sum DESC)"
    return (
        grouped_losses.agg(*named(**metrics))
        .join(staff_df, "employee_id", "left")
        .select(
            "organization_id",
            "employee_id",
            "employee_name",
            *named(employee_role="role"),
            *metrics,
            *named(loss_rank=f"IF(employee_id IS NULL, NULL, bigint({rank_expr}))"),
        )
    )
