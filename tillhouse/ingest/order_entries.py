"""SQL expressions that normalise an order's item, payment and discount arrays.

Each function returns an expression over the columns ``raw`` (the source order struct) and ``order_id``.
An entry without a UUID gets one derived from its order id and array index.
"""

from __future__ import annotations

from tillhouse.functions.ids import entity_id, uuid_or_derived
from tillhouse.functions.payloads import (
    EXACT_DECIMAL_TYPE,
    amount,
    finished,
    parse_flag,
    nonzero_or,
    number,
    filter_objects,
)
from tillhouse.functions.sql import let, struct_of
from tillhouse.functions.text import (
    UNKNOWN,
    contains_any,
    null_if_empty,
    default_if_empty,
    or_empty,
)

# Russian stems of "manual" and "free-form", which staff use in the names of manually entered discounts.
MANUAL_DISCOUNT_STEMS = ("ручн", "свобод")

_ITEMS = filter_objects("raw.items")
_DISCOUNTS = filter_objects("coalesce(raw.discounts, raw.discountsInfo)")
_ITEM_QUANTITY = "coalesce(entry.amount, entry.quantity)"
# Price and quantity use lower-precision decimals so that multiplying them does not lose decimal places.
_ITEM_GROSS = nonzero_or(
    number("coalesce(entry.sum, entry.total)"),
    finished(
        f"{number('entry.price', 'decimal(21,9)')} * {number(_ITEM_QUANTITY, 'decimal(18,9)')}",
        EXACT_DECIMAL_TYPE,
    ),
)
_DISCOUNT_AMOUNT = f"abs({number('coalesce(entry.sum, entry.amount)')})"


def items() -> str:
    """Return an expression for the order's line items.

    A missing net amount or discount is inferred from the other. Amounts are rounded last.
    """
    name = "coalesce(entry.name, entry.product.name)"
    raw_product_id = null_if_empty(
        "coalesce(entry.productId, entry.product.id, entry.positionId)"
    )
    parsed_item = struct_of(
        item="entry",
        name=f"coalesce({null_if_empty(name)}, {raw_product_id}, '{UNKNOWN}')",
        product_id=let(
            "product_text",
            f"coalesce({raw_product_id}, {default_if_empty(name, UNKNOWN)})",
            entity_id("product_text", "product"),
        ),
        quantity=number(_ITEM_QUANTITY),
        gross=_ITEM_GROSS,
        discount=f"abs({number('entry.discountSum')})",
        net=number("entry.resultSum"),
    )
    is_discount_implied = "line.discount = 0 AND line.gross <> 0 AND line.net <> 0 AND line.gross > line.net"
    line_item = struct_of(
        order_item_id=uuid_or_derived(
            "line.item.positionId",
            "order_item",
            "order_id",
            "line.product_id",
            "CAST(place AS string)",
        ),
        product_id="line.product_id",
        product_name="line.name",
        category_name=or_empty("line.item.product.category.name"),
        size_name=or_empty("line.item.size.name"),
        quantity=finished("line.quantity", "decimal(14,3)"),
        unit_price=amount("line.item.price"),
        gross_revenue=finished("line.gross"),
        discount_sum=finished(
            f"IF({is_discount_implied}, line.gross - line.net, line.discount)"
        ),
        net_revenue=finished(
            "IF(line.net <> 0, line.net, greatest(line.gross - line.discount, 0))"
        ),
        cost_sum=amount("line.item.cost"),
        is_deleted=f"{parse_flag('line.item.deleted')} OR lower(line.item.status) <=> 'deleted'",
        is_modifier="lower(line.item.type) <=> 'modifier'",
        item_status=or_empty("line.item.status"),
    )
    return f"transform(transform({_ITEMS}, entry -> {parsed_item}), (line, place) -> {line_item})"


def payments() -> str:
    """Return an expression for the order's payments. Amounts keep their sign."""
    payment = struct_of(
        payment_id=uuid_or_derived(
            "entry.id", "payment", "order_id", "CAST(place AS string)"
        ),
        payment_type=or_empty("coalesce(entry.paymentType.name, entry.type)"),
        payment_group=or_empty("coalesce(entry.paymentType.kind, entry.group)"),
        payment_sum=amount("coalesce(entry.sum, entry.amount)"),
        is_prepay=parse_flag("entry.isPrepay"),
        is_external=parse_flag("entry.isExternal"),
        is_fiscalized_externally=parse_flag("entry.isFiscalizedExternally"),
        is_processed_externally=parse_flag("entry.isProcessedExternally"),
    )
    return f"transform({filter_objects('raw.payments')}, (entry, place) -> {payment})"


def discounts() -> str:
    """Return an expression for the order's discounts. Manual discounts are detected by flag or by name."""
    name = default_if_empty("coalesce(entry.name, entry.discountType.name)", UNKNOWN)
    discount = struct_of(
        discount_id=uuid_or_derived(
            "entry.id", "discount", "order_id", "CAST(place AS string)"
        ),
        discount_name=name,
        discount_type=or_empty("coalesce(entry.type, entry.discountType.type)"),
        discount_sum=finished(_DISCOUNT_AMOUNT),
        is_manual=f"{parse_flag('entry.isManual')} OR {contains_any(name, MANUAL_DISCOUNT_STEMS)}",
    )
    return f"transform({_DISCOUNTS}, (entry, place) -> {discount})"


def items_gross_expr() -> str:
    """Return an expression for the unrounded gross total of all items, including deleted ones."""
    return _array_sum_expr(_ITEMS, _ITEM_GROSS)


def discount_total_expr() -> str:
    """Return an expression for the unrounded total of all discounts."""
    return _array_sum_expr(_DISCOUNTS, _DISCOUNT_AMOUNT)


def _array_sum_expr(array_expr: str, value_expr: str) -> str:
    return f"aggregate({array_expr}, CAST(0 AS {EXACT_DECIMAL_TYPE}), (total, entry) -> try_cast(total + {value_expr} AS {EXACT_DECIMAL_TYPE}))"
