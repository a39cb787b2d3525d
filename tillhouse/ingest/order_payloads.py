"""Order payload schemas and extraction of order lists from response envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.payloads import (
    FLAG_TYPE,
    TEXT_TYPE,
    array_schema,
    struct_schema,
    schema_with_sentinel,
    with_parsed_body,
)
from tillhouse.functions.sql import named
from tillhouse.functions.text import null_if_empty
from tillhouse.ingest.polls import validation_error_expr

# Source field aliases for each timestamp column, in order of precedence.
TIME_FIELDS = {
    "opened_at": ("whenCreated", "createdAt", "completeBefore"),
    "closed_at": ("whenClosed", "closedAt"),
    "complete_before": ("completeBefore",),
    "when_confirmed": ("whenConfirmed",),
    "cooking_started_at": ("cookingStartTime",),
    "cooking_completed_at": ("whenCookingCompleted",),
    "when_packed": ("whenPacked",),
    "when_sent": ("whenSended", "whenSent"),
    "when_delivered": ("whenDelivered",),
}

_NAME_SCHEMA = struct_schema("name")
_PERSON_SCHEMA = struct_schema("id", "name")
_ITEM_SCHEMA = struct_schema(
    "positionId",
    "productId",
    "name",
    "type",
    "status",
    "amount",
    "quantity",
    "price",
    "sum",
    "total",
    "resultSum",
    "discountSum",
    "cost",
    deleted=FLAG_TYPE,
    size=_NAME_SCHEMA,
    product=struct_schema("id", "name", category=_NAME_SCHEMA),
)
_PAYMENT_SCHEMA = struct_schema(
    "id",
    "type",
    "group",
    "sum",
    "amount",
    paymentType=struct_schema("name", "kind"),
    isPrepay=FLAG_TYPE,
    isExternal=FLAG_TYPE,
    isFiscalizedExternally=FLAG_TYPE,
    isProcessedExternally=FLAG_TYPE,
)
_DISCOUNT_SCHEMA = struct_schema(
    "id",
    "name",
    "type",
    "sum",
    "amount",
    discountType=struct_schema("name", "type"),
    isManual=FLAG_TYPE,
)
_ID_FIELDS = dict.fromkeys(("id", "orderId"), TEXT_TYPE)
ORDER_FIELDS = {
    **_ID_FIELDS,
    **dict.fromkeys(
        (
            "number",
            "status",
            "deliveryStatus",
            "sourceKey",
            "source",
            "phone",
            "deliveryZone",
        ),
        TEXT_TYPE,
    ),
    **dict.fromkeys(
        ("sum", "subtotal", "total", "resultSum", "discountsSum", "discountSum"),
        TEXT_TYPE,
    ),
    **dict.fromkeys(("refundSum", "refundAmount", "processedPaymentsSum"), TEXT_TYPE),
    **{alias: TEXT_TYPE for aliases in TIME_FIELDS.values() for alias in aliases},
    "isDeleted": FLAG_TYPE,
    "orderType": _NAME_SCHEMA,
    "tips": struct_schema("sum"),
    "guestsInfo": struct_schema("count"),
    "customer": struct_schema(
        "id",
        "phone",
        "name",
        "surname",
        "birthdate",
        "gender",
        "type",
        "blacklistReason",
        inBlacklist=FLAG_TYPE,
    ),
    "operator": _PERSON_SCHEMA,
    "courierInfo": struct_schema("id", "name", courier=_PERSON_SCHEMA),
    "externalCourierService": _NAME_SCHEMA,
    "deliveryPoint": struct_schema(
        address=struct_schema("city", "fullAddress", street=_NAME_SCHEMA),
        coordinates=struct_schema("latitude", "longitude"),
    ),
    "items": array_schema(_ITEM_SCHEMA),
    "payments": array_schema(_PAYMENT_SCHEMA),
    "discounts": array_schema(_DISCOUNT_SCHEMA),
    "discountsInfo": array_schema(_DISCOUNT_SCHEMA),
}


def raw_order_id_expr(element: str) -> str:
    """Return an expression for a list element's raw order id, preferring the nested order's id to its own."""
    nested_id, element_id = (
        null_if_empty(f"coalesce({path}.id, {path}.orderId)")
        for path in (f"{element}.order", element)
    )
    return f"coalesce({nested_id}, {element_id})"


def with_order_list(polls: DataFrame, fields: dict[str, str] = _ID_FIELDS) -> DataFrame:
    """Add ``elements`` (the order objects, or null if there is no list) and ``problem`` (any validation error).

    The order list may be a top-level array, split across per-branch groups, or under one of three keys.
    """
    order_list_schema = array_schema(
        schema_with_sentinel(struct_schema(**fields, order=struct_schema(**fields)))
    )
    envelope_schema = struct_schema(
        ordersByOrganizations=array_schema(struct_schema(orders=order_list_schema)),
        orders=order_list_schema,
        deliveries=order_list_schema,
        items=order_list_schema,
    )
    branch_orders = "flatten(filter(body.ordersByOrganizations.orders, orders -> orders IS NOT NULL))"
    order_list = f"coalesce(bare_list, {branch_orders}, body.orders, body.deliveries, body.items)"
    elements = f"filter({order_list}, element -> element IS NOT NULL)"
    missing_id_count = (
        f"size(filter(elements, element -> {raw_order_id_expr('element')} IS NULL))"
    )
    error_expr = validation_error_expr(
        missing_id_count,
        no_order_list="elements IS NULL",
        order_without_id="unusable > 0",
    )
    parsed_df = with_parsed_body(
        polls, envelope_schema, bare_list=order_list_schema
    ).select("*", *named(elements=elements))
    return parsed_df.select(*polls.columns, "elements", *named(problem=error_expr))
