"""Input table definitions: raw poll responses, dimensions and facts.

Columns missing from older files are read as null, so columns can be added without rewriting data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: name, primary key, date partition column and, for input tables, schema.

    ``is_sharded`` hash-partitions by key, for large tables without a date column. ``is_searched_by_id``
    adds Bloom filters on the first key column, for tables that are looked up by ID across all dates.
    """

    name: str
    key: tuple[str, ...]
    dated_by: str | None = None
    schema: str | None = None
    is_sharded: bool = False
    is_searched_by_id: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names in the declared schema."""
        return re.findall(r"(?:^|,)\s*([a-z_]+) ", self.schema)


def daily_table(name: str, *key_columns: str) -> Table:
    """Define a date-partitioned table keyed by ``business_date`` and ``key_columns``."""
    return Table(name, ("business_date", *key_columns), "business_date")


def fact_table(name: str, id_column: str, schema: str | None = None) -> Table:
    """Define a fact table keyed by ``id_column`` and partitioned by ``business_date``."""
    return Table(name, (id_column,), "business_date", schema, is_searched_by_id=True)


API_POLLS = Table(
    "raw_api_polls",
    ("poll_id",),
    schema="""poll_id bigint, dataset string, request_key string, org_filter string,
        window_from timestamp, window_to timestamp, fetched_at timestamp, payload string""",
)

REPORT_POLLS = Table(
    "raw_report_polls",
    ("poll_id",),
    schema="""poll_id bigint, report_type string, request_key string,
        window_from timestamp, window_to timestamp, fetched_at timestamp, payload string""",
)

BRANCHES = Table(
    "dim_organizations",
    ("organization_id",),
    schema="""organization_id string, organization_name string, organization_code string,
        is_active boolean, updated_at timestamp""",
)

PRODUCTS = Table(
    "dim_products",
    ("product_id",),
    schema="""product_id string, product_name string, category_id string, category_name string,
        cost_price decimal(14,2), product_type string, sku string, is_active boolean,
        is_deleted boolean, updated_at timestamp""",
)

CUSTOMERS = Table(
    "dim_customers",
    ("customer_id",),
    schema="""customer_id string, phone_hash string, customer_name string, customer_surname string,
        birthdate date, gender string, customer_type string, in_blacklist boolean,
        blacklist_reason string, first_order_date date, last_order_date date,
        first_order_source string, first_organization_id string, updated_at timestamp""",
    is_sharded=True,
)

ORDERS = fact_table(
    "fact_orders",
    "order_id",
    """order_id string, business_date date, opened_at timestamp, closed_at timestamp,
        organization_id string, customer_id string, order_source string, order_type string,
        status string, is_delivery boolean, is_cancelled boolean, gross_revenue decimal(14,2),
        discount_sum decimal(14,2), net_revenue decimal(14,2), refund_sum decimal(14,2),
        tips_sum decimal(14,2), operator_name string, guests_count int, order_number string,
        operator_employee_id string, processed_payments_sum decimal(14,2), updated_at timestamp""",
)

ORDER_ITEMS = fact_table(
    "fact_order_items",
    "order_item_id",
    """order_item_id string, order_id string, business_date date, organization_id string,
        product_id string, product_name string, category_name string, size_name string,
        quantity decimal(14,3), unit_price decimal(14,2), gross_revenue decimal(14,2),
        discount_sum decimal(14,2), net_revenue decimal(14,2), cost_sum decimal(14,2),
        is_deleted boolean, is_modifier boolean, item_status string, updated_at timestamp""",
)

PAYMENTS = fact_table(
    "fact_payments",
    "payment_id",
    """payment_id string, order_id string, business_date date, organization_id string,
        payment_type string, payment_group string, payment_sum decimal(14,2), is_prepay boolean,
        is_external boolean, is_fiscalized_externally boolean, is_processed_externally boolean,
        updated_at timestamp""",
)

DISCOUNTS = fact_table(
    "fact_discounts",
    "discount_id",
    """discount_id string, order_id string, business_date date, organization_id string,
        discount_name string, discount_type string, discount_sum decimal(14,2), is_manual boolean,
        updated_at timestamp""",
)

DELIVERIES = fact_table(
    "fact_deliveries",
    "delivery_id",
    """delivery_id string, order_id string, business_date date, organization_id string,
        delivery_zone string, delivery_status string, delivery_minutes decimal(14,2),
        delay_minutes decimal(14,2), cooking_minutes decimal(14,2),
        courier_waiting_minutes decimal(14,2), is_late boolean, is_active boolean,
        address_text string, latitude decimal(12,8), longitude decimal(12,8), courier_name string,
        courier_employee_id string, external_courier_service string, complete_before timestamp,
        when_confirmed timestamp, cooking_started_at timestamp, cooking_completed_at timestamp,
        when_packed timestamp, when_sent timestamp, when_delivered timestamp, updated_at timestamp""",
)

LOSSES = fact_table(
    "fact_losses",
    "loss_id",
    """loss_id string, order_id string, business_date date, organization_id string,
        source_loss_key string, order_item_id string, loss_type string, loss_reason string,
        loss_sum decimal(14,2), employee_id string, loss_comment string, updated_at timestamp""",
)

STOPS = Table(
    "fact_stoplists",
    ("stoplist_id",),
    schema="""stoplist_id string, organization_id string, product_id string, started_at timestamp,
        ended_at timestamp, avg_revenue_per_hour decimal(14,2), updated_at timestamp""",
)

FACTS = (ORDERS, ORDER_ITEMS, PAYMENTS, DISCOUNTS, DELIVERIES, LOSSES, STOPS)
INPUTS = (API_POLLS, REPORT_POLLS, BRANCHES, PRODUCTS, CUSTOMERS, *FACTS)
