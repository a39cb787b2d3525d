"""Parse order snapshots, the input to all order loads.

The source resends an order as it progresses; each occurrence is a snapshot, or *copy*. This module
extracts and normalises the snapshots, keeping their items, payments and discounts as arrays.
It requires no shuffle, and Spark prunes any columns that the caller does not select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.ids import derived_id, entity_id, uuid_or_derived
from tillhouse.functions.payloads import (
    amount,
    finished,
    parse_flag,
    parse_timestamp,
    nonzero_or,
    number,
    parse_source_date,
)
from tillhouse.functions.sql import named, is_in, struct_of
from tillhouse.functions.text import (
    UNKNOWN,
    null_if_empty,
    default_if_empty,
    or_empty,
    trim_whitespace,
)
from tillhouse.ingest import order_entries
from tillhouse.ingest.order_payloads import (
    ORDER_FIELDS,
    TIME_FIELDS,
    raw_order_id_expr,
    with_order_list,
)
from tillhouse.ingest.polls import ORDER_SYSTEM, POLL_DAY, FIRST_ROW_ERROR, Feed

# Lowercase statuses of cancelled and in-progress orders.
CANCELLED_STATUSES = ("cancelled", "canceled", "deleted")
ACTIVE_STATUSES = (
    "unconfirmed",
    "waitcooking",
    "readyforcooking",
    "cookingstarted",
    "cookingcompleted",
    "waiting",
    "onway",
)


def order_copies(polls: DataFrame) -> DataFrame:
    """Return one row per order snapshot, keyed by ``poll_id`` and ``position``.

    ``is_usable`` is false for snapshots without an order id.
    """
    poll_columns = ("poll_id", "fetched_at", "window_from", "org_filter")
    exploded_df = with_order_list(polls, ORDER_FIELDS).selectExpr(
        *poll_columns, "problem", "posexplode_outer(elements) AS (position, element)"
    )
    unwrapped_df = exploded_df.select(
        *poll_columns,
        "position",
        *named(
            problem=FIRST_ROW_ERROR,
            id_text=raw_order_id_expr("element"),
            run_text=f"coalesce({null_if_empty('element.id')}, {raw_order_id_expr('element')})",
            raw=f"coalesce(element.order, {struct_of(**{name: f'element.`{name}`' for name in ORDER_FIELDS})})",
        ),
    )
    parsed_df = unwrapped_df.select(
        "*",
        *named(
            order_id=uuid_or_derived("id_text", "order", "org_filter", "id_text"),
            phone_hash=f"sha2({null_if_empty(trim_whitespace('coalesce(raw.phone, raw.customer.phone)'))}, 256)",
            account_id=entity_id("raw.customer.id", "customer"),
            status=or_empty("lower(coalesce(raw.status, raw.deliveryStatus))"),
            delivery_status=default_if_empty(
                "coalesce(raw.deliveryStatus, raw.status)", UNKNOWN
            ),
            gross=nonzero_or(
                number("coalesce(raw.sum, raw.subtotal, raw.total)"),
                order_entries.items_gross_expr(),
            ),
            discount=nonzero_or(
                f"abs({number('coalesce(raw.discountsSum, raw.discountSum)')})",
                order_entries.discount_total_expr(),
            ),
            **{
                column: parse_timestamp(_raw_timestamp_expr(column))
                for column in TIME_FIELDS
            },
        ),
    )
    return parsed_df.select(
        "poll_id",
        "fetched_at",
        "position",
        "order_id",
        "phone_hash",
        "account_id",
        "status",
        "delivery_status",
        *TIME_FIELDS,
        "problem",
        *named(
            is_usable="id_text IS NOT NULL",
            **_header_exprs(),
            **_customer_exprs(),
            **_delivery_exprs(),
        ),
        *named(
            items=order_entries.items(),
            payments=order_entries.payments(),
            discounts=order_entries.discounts(),
        ),
    )


ORDER_FEED = Feed(ORDER_SYSTEM, ("deliveries",), order_copies, finds_problems=True)


def _raw_timestamp_expr(column: str) -> str:
    return f"coalesce({', '.join(f'raw.{alias}' for alias in TIME_FIELDS[column])})"


def _header_exprs() -> dict[str, str]:
    closed_on, opened_on = (
        parse_source_date(_raw_timestamp_expr(column), column)
        for column in ("closed_at", "opened_at")
    )
    return {
        "business_date": f"coalesce({closed_on}, {opened_on}, {POLL_DAY})",
        "organization_id": "org_filter",
        "order_source": default_if_empty(
            "coalesce(raw.sourceKey, raw.source, raw.orderType.name)", "delivery"
        ),
        "order_type": or_empty("raw.orderType.name"),
        "order_number": "raw.number",
        "is_cancelled": f"{is_in('status', CANCELLED_STATUSES)} OR {parse_flag('raw.isDeleted')}",
        "gross_revenue": finished("gross"),
        "discount_sum": finished("discount"),
        "net_revenue": finished(
            nonzero_or(
                number("coalesce(raw.resultSum, raw.total, raw.sum)"),
                "greatest(gross - discount, 0)",
            )
        ),
        "refund_sum": f"abs({amount('coalesce(raw.refundSum, raw.refundAmount)')})",
        "tips_sum": amount("raw.tips.sum"),
        "processed_payments_sum": amount("raw.processedPaymentsSum"),
        "guests_count": f"nullif(try_cast({number('raw.guestsInfo.count')} AS int), 0)",
        "operator_source_id": "raw.operator.id",
        "operator_name": or_empty("raw.operator.name"),
    }


def _customer_exprs() -> dict[str, str]:
    """Return the customer column expressions. The id derives from the phone hash, falling back to the account id."""
    return {
        "customer_id": f"IF(phone_hash IS NULL, account_id, {derived_id('customer', 'phone_hash')})",
        "customer_name": or_empty("raw.customer.name"),
        "customer_surname": or_empty("raw.customer.surname"),
        "birthdate": parse_source_date(
            "raw.customer.birthdate", parse_timestamp("raw.customer.birthdate")
        ),
        "gender": or_empty("raw.customer.gender"),
        "customer_type": or_empty("raw.customer.type"),
        "in_blacklist": parse_flag("raw.customer.inBlacklist"),
        "blacklist_reason": or_empty("raw.customer.blacklistReason"),
    }


def _parse_coordinate(text: str) -> str:
    return f"nullif({number(text, 'decimal(12,8)')}, 0)"


def _delivery_exprs() -> dict[str, str]:
    address = "raw.deliveryPoint.address"
    coordinates = "raw.deliveryPoint.coordinates"
    return {
        "delivery_id": uuid_or_derived("run_text", "delivery", "order_id"),
        "delivery_zone": default_if_empty(
            f"coalesce({address}.city, {address}.street.name, raw.deliveryZone)",
            UNKNOWN,
        ),
        "is_late": "coalesce(closed_at > complete_before, false)",
        "is_active": is_in("lower(delivery_status)", ACTIVE_STATUSES),
        "address_text": or_empty(
            f"coalesce({address}.fullAddress, {address}.street.name, {address}.city)"
        ),
        "latitude": _parse_coordinate(f"{coordinates}.latitude"),
        "longitude": _parse_coordinate(f"{coordinates}.longitude"),
        "courier_source_id": "coalesce(raw.courierInfo.id, raw.courierInfo.courier.id)",
        "courier_name": or_empty(
            "coalesce(raw.courierInfo.name, raw.courierInfo.courier.name)"
        ),
        "external_courier_service": or_empty("raw.externalCourierService.name"),
    }
