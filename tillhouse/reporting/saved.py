"""Saved report definitions. Each is a regular request that callers can use as a template, overriding any key."""

from __future__ import annotations

from typing import Any


def _make_request(
    subject: str, dimensions: list[str], metrics: list[str], order_by: str, limit: int
) -> dict[str, Any]:
    return {
        "subject": subject,
        "dimensions": dimensions,
        "metrics": metrics,
        "order_by": order_by,
        "limit": limit,
    }


# Arguments: subject, dimensions, metrics, sort column (descending) and row limit.
SAVED_REPORTS = {
    "revenue_by_day": _make_request(
        "sales", ["business_date"], ["net_revenue", "orders"], "business_date", 90
    ),
    "revenue_by_branch": _make_request(
        "sales",
        ["organization_name"],
        ["net_revenue", "orders", "avg_check"],
        "net_revenue",
        100,
    ),
    "top_categories": _make_request(
        "products",
        ["category_name"],
        ["net_revenue", "quantity", "orders"],
        "net_revenue",
        100,
    ),
    "top_products": _make_request(
        "products",
        ["product_name", "category_name"],
        ["net_revenue", "quantity", "avg_price"],
        "net_revenue",
        200,
    ),
    "payments_by_type": _make_request(
        "payments",
        ["payment_type", "payment_group"],
        ["payment_sum", "orders"],
        "payment_sum",
        100,
    ),
    "delivery_sla": _make_request(
        "delivery",
        ["organization_name", "delivery_zone"],
        ["deliveries", "late_rate", "avg_delivery_minutes"],
        "late_rate",
        100,
    ),
    "customer_repeat_orders": _make_request(
        "customers",
        ["business_date"],
        ["customers", "new_customers", "repeat_customers", "net_revenue"],
        "business_date",
        90,
    ),
}
