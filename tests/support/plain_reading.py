"""Pure-Python reference implementation of payload parsing, used to verify the loaders."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from tests.support.results import Row, stored
from tillhouse.sources.tables import API_POLLS, REPORT_POLLS

LOCAL_TZ = timezone(timedelta(hours=3))
ZERO = Decimal(0)
STAFF_REPORTS = {
    "SALES_STAFF_CASHIER": "cashier",
    "SALES_STAFF_WAITER": "waiter",
    "SALES_STAFF_COURIER": "courier",
}


def uuid5(name: str) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, name))


def as_uuid(value: object) -> str | None:
    return (
        str(uuid.UUID(text(value)))
        if re.fullmatch(r"[0-9a-fA-F]{32}", text(value).replace("-", ""))
        else None
    )


def entity(value: object, entity_type: str) -> str | None:
    return (
        (as_uuid(value) or uuid5(f"{entity_type}:{text(value)}"))
        if text(value)
        else None
    )


def field(record: object, *paths: str) -> object:
    for path in paths:
        value = record
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        if value is not None:
            return value
    return None


def text(value: object) -> str:
    return "" if value is None else str(value)


def objects(value: object) -> list[dict]:
    return (
        [entry for entry in value if isinstance(entry, dict)]
        if isinstance(value, list)
        else []
    )


def number(value: object) -> Decimal:
    is_number = isinstance(value, Decimal) or re.fullmatch(
        r"-?\d+(\.\d+)?", text(value)
    )
    return Decimal(value) if is_number else ZERO


def round_half_up(value: Decimal, scale: int = 2) -> Decimal:
    return Decimal(value).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)


def ratio(
    dividend: Decimal, divisor: Decimal, scale: int, default: Decimal | None = ZERO
) -> Decimal | None:
    return round_half_up(Decimal(dividend) / divisor, scale) if divisor else default


def parse_flag(value: object) -> bool:
    if isinstance(value, str):
        return value.strip().lower() in ("1", "true", "yes", "y", "on")
    return isinstance(value, bool | Decimal) and value != 0


def moment(value: object) -> datetime | None:
    """Parse a timestamp, preserving its source time zone so that ``date()`` matches the date in the payload."""
    if text(value).isdigit():
        unit = "milliseconds" if int(value) > 10**12 else "seconds"
        return (
            datetime.fromtimestamp(0, UTC) + timedelta(**{unit: int(value)})
            if int(value) > 10**9
            else None
        )
    try:
        parsed = datetime.fromisoformat(text(value))
    except ValueError:
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=LOCAL_TZ)


def minutes(start: datetime | None, end: datetime | None) -> Decimal | None:
    return (
        max(ZERO, Decimal((end - start) // timedelta(microseconds=1)) / 60_000_000)
        if start and end
        else None
    )


@cache
def polls(folder: str) -> list[Row]:
    """Return deduplicated polls, oldest first, with the parsed ``body`` and ``is_broken`` set for malformed JSON."""
    polls_by_key = {}
    for system, table in (("cloud", API_POLLS), ("server_olap", REPORT_POLLS)):
        for poll in stored(folder, table):
            try:
                parsed = {
                    "body": json.loads(
                        poll["payload"], parse_int=Decimal, parse_float=Decimal
                    ),
                    "is_broken": False,
                }
            except ValueError:
                parsed = {"body": None, "is_broken": True}
            dataset = poll.get("dataset") or poll["report_type"]
            polls_by_key[system, poll["poll_id"]] = {
                **poll,
                **parsed,
                "source_system": system,
                "dataset": dataset,
            }
    return sorted(
        polls_by_key.values(), key=lambda poll: (poll["fetched_at"], poll["poll_id"])
    )


def read_dataset_polls(folder: str, *datasets: str) -> list[Row]:
    return [poll for poll in polls(folder) if poll["dataset"] in datasets]


def extract_orders(body: object) -> list[dict] | None:
    groups = field(body, "ordersByOrganizations")
    if isinstance(groups, list):
        return [
            element
            for group in objects(groups)
            for element in objects(group.get("orders"))
        ]
    candidates = [
        body,
        *(field(body, key) for key in ("orders", "deliveries", "items")),
    ]
    return next(
        (objects(candidate) for candidate in candidates if isinstance(candidate, list)),
        None,
    )


def id_text(element: dict) -> str:
    return text(field(element, "order.id", "order.orderId")) or text(
        field(element, "id", "orderId")
    )


@cache
def order_copies(folder: str) -> list[Row]:
    """Return every polled version of each order, oldest first."""
    return [
        _parse_order_version(poll, element)
        for poll in read_dataset_polls(folder, "deliveries")
        for element in extract_orders(poll["body"]) or []
        if id_text(element)
    ]


def _parse_order_version(poll: Row, element: dict) -> Row:
    order = element["order"] if isinstance(element.get("order"), dict) else element
    order_id = as_uuid(id_text(element)) or uuid5(
        f"order:{text(poll['org_filter'])}:{id_text(element)}"
    )
    opened = moment(field(order, "whenCreated", "createdAt", "completeBefore"))
    closed = moment(field(order, "whenClosed", "closedAt"))
    deadline = moment(order.get("completeBefore"))
    status = text(field(order, "status", "deliveryStatus")).lower()
    phone = text(field(order, "phone", "customer.phone")).strip()
    phone_hash = hashlib.sha256(phone.encode()).hexdigest() if phone else None
    account_id = entity(field(order, "customer.id"), "customer")
    order_fields = {
        "order_id": order_id,
        "business_date": (
            closed
            or opened
            or (poll["window_from"] or poll["fetched_at"]).astimezone(LOCAL_TZ)
        ).date(),
        "organization_id": poll["org_filter"],
        "updated_at": poll["fetched_at"],
    }
    items = list(_parse_items(order, order_fields))
    discounts = list(_parse_discounts(order, order_fields))
    gross = number(field(order, "sum", "subtotal", "total")) or sum(
        item["exact"] for item in items
    )
    discount = abs(number(field(order, "discountsSum", "discountSum"))) or sum(
        row["exact"] for row in discounts
    )
    return {
        **order_fields,
        "raw": order,
        "poll_id": poll["poll_id"],
        "delivery_id": as_uuid(text(element.get("id")) or id_text(element))
        or uuid5(f"delivery:{order_id}"),
        "opened_at": opened,
        "closed_at": closed,
        "complete_before": deadline,
        "is_late": bool(closed and deadline and closed > deadline),
        "status": status,
        "delivery_status": text(field(order, "deliveryStatus", "status")) or "unknown",
        "is_delivery": True,
        "is_cancelled": status in ("cancelled", "canceled", "deleted")
        or parse_flag(order.get("isDeleted")),
        "order_source": text(field(order, "sourceKey", "source", "orderType.name"))
        or "delivery",
        "order_type": text(field(order, "orderType.name")),
        "operator_name": text(field(order, "operator.name")),
        "guests_count": int(number(field(order, "guestsInfo.count"))) or None,
        "gross_revenue": round_half_up(gross),
        "discount_sum": round_half_up(discount),
        "net_revenue": round_half_up(
            number(field(order, "resultSum", "total", "sum"))
            or max(ZERO, gross - discount)
        ),
        "refund_sum": round_half_up(
            abs(number(field(order, "refundSum", "refundAmount")))
        ),
        "tips_sum": round_half_up(number(field(order, "tips.sum"))),
        "phone_hash": phone_hash,
        "account": account_id,
        "customer_id": uuid5(f"customer:{phone_hash}") if phone else account_id,
        "items": items,
        "payments": list(_parse_payments(order, order_fields)),
        "discounts": discounts,
    }


def _parse_items(order: dict, order_fields: Row) -> Iterator[Row]:
    for position, item in enumerate(objects(order.get("items"))):
        source_id = text(field(item, "productId", "product.id", "positionId"))
        product_id = entity(
            source_id or text(field(item, "name", "product.name")) or "unknown",
            "product",
        )
        quantity = number(field(item, "amount", "quantity"))
        price = number(item.get("price"))
        gross = number(field(item, "sum", "total")) or price * quantity
        discount = abs(number(item.get("discountSum")))
        net = number(item.get("resultSum")) or max(ZERO, gross - discount)
        derived_id = uuid5(
            f"order_item:{order_fields['order_id']}:{product_id}:{position}"
        )
        yield {
            **order_fields,
            "order_item_id": as_uuid(item.get("positionId")) or derived_id,
            "product_id": product_id,
            "quantity": round_half_up(quantity, 3),
            "unit_price": round_half_up(price),
            "exact": gross,
            "gross_revenue": round_half_up(gross),
            "discount_sum": round_half_up(
                discount or (max(ZERO, gross - net) if gross * net else ZERO)
            ),
            "net_revenue": round_half_up(net),
            "cost_sum": round_half_up(number(item.get("cost"))),
            "item_status": text(item.get("status")),
            "is_deleted": parse_flag(item.get("deleted"))
            or text(item.get("status")).lower() == "deleted",
            "is_modifier": text(item.get("type")).lower() == "modifier",
        }


def _parse_payments(order: dict, order_fields: Row) -> Iterator[Row]:
    for position, payment in enumerate(objects(order.get("payments"))):
        yield {
            **order_fields,
            "payment_id": as_uuid(payment.get("id"))
            or uuid5(f"payment:{order_fields['order_id']}:{position}"),
            "payment_type": text(field(payment, "paymentType.name", "type")),
            "payment_group": text(field(payment, "paymentType.kind", "group")),
            "payment_sum": round_half_up(number(field(payment, "sum", "amount"))),
            "is_prepay": parse_flag(payment.get("isPrepay")),
            "is_external": parse_flag(payment.get("isExternal")),
        }


def _parse_discounts(order: dict, order_fields: Row) -> Iterator[Row]:
    for position, discount in enumerate(
        objects(field(order, "discounts", "discountsInfo"))
    ):
        name = text(field(discount, "name", "discountType.name")) or "unknown"
        amount = abs(number(field(discount, "sum", "amount")))
        yield {
            **order_fields,
            "discount_id": as_uuid(discount.get("id"))
            or uuid5(f"discount:{order_fields['order_id']}:{position}"),
            "discount_name": name,
            "discount_type": text(field(discount, "type", "discountType.type")),
            "exact": amount,
            "discount_sum": round_half_up(amount),
            "is_manual": parse_flag(discount.get("isManual"))
            or bool(re.search("ручн|свобод", name.lower())),
        }


def report_date(entry: dict) -> datetime | None:
    date_str = text(entry.get("OpenDate.Typed"))[:10]
    return moment(date_str) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", date_str) else None


def report_rows(folder: str, *report_types: str) -> Iterator[Row]:
    """Yield parsed rows of the given report types, oldest first, skipping rows without a valid date."""
    for poll in read_dataset_polls(folder, *report_types):
        for entry in filter(report_date, objects(field(poll["body"], "data"))):
            yield {
                "report": poll["dataset"],
                "fetched_at": poll["fetched_at"],
                "business_date": report_date(entry).date(),
                "department_code": text(entry.get("Department.Code")).strip(),
                "department_name": text(entry.get("Department")).strip(),
                "label": _label(poll["dataset"], entry),
                "product_name": text(entry.get("DishName"))
                or text(entry.get("DishId"))
                or "unknown",
                "dish_name": text(entry.get("DishName")),
                "category_name": text(entry.get("DishCategory")),
                "orders_count": int(number(entry.get("UniqOrderId.OrdersCount"))),
                "items_qty": round_half_up(number(entry.get("DishAmountInt")), 3),
                "gross_revenue": round_half_up(number(entry.get("DishSumInt"))),
                "discount_sum": round_half_up(number(entry.get("DiscountSum"))),
                "net_revenue": round_half_up(number(entry.get("DishDiscountSumInt"))),
                "refund_sum": round_half_up(number(entry.get("DishReturnSum"))),
                "cost_sum": round_half_up(
                    number(entry.get("ProductCostBase.ProductCost"))
                ),
            }


def latest_report_rows(folder: str, *report_types: str) -> list[Row]:
    """Return the latest version of each report row, ordered oldest first."""
    key = ("report", "business_date", "department_code", "department_name", "label")
    latest = {
        tuple(row[col] for col in key): (i, row)
        for i, row in enumerate(report_rows(folder, *report_types))
    }
    return [row for _, row in sorted(latest.values())]


def _label(report_type: str, entry: dict) -> str:
    if report_type == "SALES_DAILY":
        return text(entry.get("OriginName")) or "offline"
    if report_type == "SALES_PRODUCT":
        dish_key = text(entry.get("DishId")) or text(entry.get("DishName"))
        return as_uuid(dish_key) or uuid5(
            f"olap-product:{dish_key}:{text(entry.get('DishName'))}"
        )
    label_fields = (
        "PayTypes",
        "OrderDiscount.Type",
        "Cashier",
        "WaiterName",
        "Delivery.Courier",
    )
    report_types = ("SALES_PAYMENTS", "SALES_DISCOUNTS", *STAFF_REPORTS)
    return text(entry.get(label_fields[report_types.index(report_type)])) or "unknown"


def person(system: str, role: str, source_id: object, name: object) -> Row | None:
    source_id = text(source_id).strip()
    name = text(name).strip() or source_id
    normalized = " ".join(name.lower().split())
    if not source_id and normalized in ("", "unknown", "none", "null", "-"):
        return None
    return {
        "employee_id": as_uuid(source_id)
        or uuid5(f"employee:{system}:{role}:{source_id or normalized}"),
        "source_system": system,
        "role": role,
        "source_employee_id": source_id or None,
        "employee_name": name,
        "normalized_name": normalized,
    }
