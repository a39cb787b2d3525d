"""Generate polls covering the known field aliases, envelope formats and edge cases of the sources.

All names, phone numbers and corrupted payloads here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from tests.support.plain_reading import uuid5

FIRST_FETCH = datetime(2025, 6, 18, 20, 30, tzinfo=UTC)

_NUMBERS = [
    0,
    0,
    1,
    2.5,
    0.333,
    100,
    199.995,
    -12.5,
    "7",
    "-0.005",
    "12.50",
    "1 000,5",
    "",
    "—",
    True,
    1e3,
]
_FLAGS = [True, False, 0, 1, 2, 0.5, "2", "1", " On ", "YES", "y", "no", "", []]
_TIMES = [
    "2025-06-19 01:30:00.250",
    "2025-06-19T02:45:10",
    "2025-06-18T23:15:00Z",
    "2025-06-20T00:10:00.5+05:30",
    "2025-06-19T10:00-02:00",
    "2025-05-31 23:59",
    "2025-06-19",
    "2025-02-30 10:00:00",
    "2025-06-10T12:00:00",
    1750290000,
    "1750290345",
    1750376400123,
    12345,
    "soon",
    "",
]
_NAMES = [
    "Ann Lee",
    " ann  LEE ",
    "Борис",
    "unknown",
    "-",
    " ",
    "",
    "Ручная скидка",
    "СВОБОДНАЯ",
    "None",
]
_STATUSES = [
    "Closed",
    "closed",
    "Cancelled",
    "CANCELED",
    "deleted",
    "OnWay",
    "waiting",
    "",
]
_PHONES = [f"+0 555 01{number:02d}" for number in range(14)] + [
    " +0 555 0100 ",
    " ",
    "",
]
_LABEL_FIELDS = (
    "OriginName",
    "OrderDiscount.Type",
    "Cashier",
    "WaiterName",
    "Delivery.Courier",
    "DishCategory",
)
_MEASURE_FIELDS = (
    "UniqOrderId.OrdersCount",
    "DishAmountInt",
    "DishSumInt",
    "DiscountSum",
    "DishDiscountSumInt",
    "DishReturnSum",
    "ProductCostBase.ProductCost",
)
_REPORTS = (
    "DAILY",
    "DAILY",
    "PRODUCT",
    "PAYMENTS",
    "DISCOUNTS",
    "STAFF_CASHIER",
    "STAFF_WAITER",
    "STAFF_COURIER",
)


def make_uuid(entity_type: str, index: int) -> str:
    """Return a deterministic UUID for an entity type and index."""
    return uuid5(f"test:{entity_type}:{index}")


class PayloadGenerator:
    """Generate random polls from small value pools so that the same entities are updated repeatedly."""

    def __init__(self, chance: random.Random) -> None:
        self.chance = chance

    def api_polls(self) -> list[dict]:
        """Generate polls for the order API source."""
        generators = {
            "deliveries": (70, self._order_payload),
            "organizations": (25, self._branch),
            "nomenclature": (12, self._catalog),
            "external_menus": (14, self._menu),
            "stop_lists": (60, self._stop_lists),
            "terminal_groups": (
                20,
                lambda: self._pick(
                    [{"items": [1, 2]}, {"items": [2, 1]}, [], "text", 1.50, None]
                ),
            ),
        }
        polls = [
            {
                "dataset": dataset,
                "request_key": self._request_key(dataset),
                "org_filter": self._pick(
                    [None, *(make_uuid("branch", index) for index in range(3))]
                ),
                "window_from": self._pick(
                    [None, FIRST_FETCH - timedelta(self._pick([0, 1, 75]), hours=-1)]
                ),
                "payload": make_payload(),
            }
            for dataset, (count, make_payload) in generators.items()
            for _ in range(count)
        ]
        return self._arrived(polls)

    def report_polls(self) -> list[dict]:
        """Generate polls for the report source."""
        window = {"window_from": FIRST_FETCH, "window_to": FIRST_FETCH}
        return self._arrived(
            [
                {
                    "report_type": f"SALES_{report}",
                    "request_key": self._request_key(report),
                    "payload": {
                        "data": self._list(self._report_row, 14),
                        "summary": [],
                    },
                    **window,
                }
                for report in _REPORTS * 9
            ]
        )

    def _arrived(self, polls: list[dict]) -> list[dict]:
        self.chance.shuffle(polls)
        for poll_id, poll in enumerate(polls):
            fetched_at = FIRST_FETCH + timedelta(
                days=self._pick([0, 1, 2, 6, 20]), hours=self._pick([0, 1, 5])
            )
            poll.update(
                poll_id=poll_id,
                fetched_at=fetched_at,
                payload=self._written(poll["payload"]),
            )
        return polls + self.chance.sample(polls, len(polls) // 8)

    def _written(self, value: object) -> str:
        json_options = {
            name: self.chance.random() < 0.5 for name in ("sort_keys", "ensure_ascii")
        }
        text = json.dumps(value, indent=self._pick([None, 1]), **json_options)
        malformed = [
            text[:-1] + '"',
            "",
            "<html>bad gateway</html>",
            f"{text} trailing",
            f"{text},{text}",
            f"{text}]",
        ]
        return (
            self._pick(malformed)
            if self.chance.random() < 0.1
            else self._pick(["", "\n "]) + text
        )

    def _request_key(self, dataset: str) -> str:
        if dataset != "external_menus" or self.chance.random() < 0.1:
            return f"{dataset}:{self.chance.randrange(3)}"
        branch_ids = ",".join(
            str(self._id("branch", 4)) for _ in range(self.chance.randrange(4))
        )
        return f"external_menu:by_id:m{self.chance.randrange(2)}:{branch_ids}"

    def _pick(self, values: list) -> object:
        return self.chance.choice(values)

    def _id(self, entity_type: str, cardinality: int) -> object:
        index = self.chance.randrange(cardinality)
        uid = make_uuid(entity_type, index)
        return self._pick(
            [
                uid,
                uid,
                uid,
                uid.upper(),
                uid.replace("-", ""),
                f"{entity_type}-{index}",
                index + 1,
                "",
            ]
        )

    def _object(self, **fields: object) -> object:
        """Build a JSON object with randomly missing or null fields, or occasionally a non-object value."""
        if self.chance.random() < 0.02:
            return self._pick([None, 5, "padding", [], ""])
        sampled_fields = {
            name: value for name, value in fields.items() if self.chance.random() < 0.8
        }
        return {
            name: None if self.chance.random() < 0.1 else value
            for name, value in sampled_fields.items()
        }

    def _list(self, make_element: Callable[[], object], max_size: int) -> list:
        return [
            None if self.chance.random() < 0.1 else make_element()
            for _ in range(self.chance.randint(0, max_size))
        ]

    def _drawn(self, pool: list, *fields: str) -> dict:
        return {field: self._pick(pool) for field in fields}

    def _named(self) -> object:
        return self._object(name=self._pick(_NAMES))

    def _person(self, **extra_fields: object) -> object:
        source_id = self._pick([None, "", " c-1 ", self._id("employee", 3)])
        return self._object(id=source_id, name=self._pick(_NAMES), **extra_fields)

    def _order_payload(self) -> object:
        def make_orders() -> list:
            return self._list(self._element, 6)

        groups = self._list(lambda: self._object(orders=make_orders()), 3)
        envelopes = [{key: make_orders()} for key in ("orders", "deliveries", "items")]
        edge_cases = [
            {"orders": "none", "items": make_orders()},
            {"errorDescription": "busy"},
        ]
        return self._pick(
            [
                make_orders(),
                {"ordersByOrganizations": groups, "orders": make_orders()},
                *envelopes,
                *edge_cases,
            ]
        )

    def _element(self) -> object:
        wrapper = self._object(
            id=self._id("run", 30), orderId=self._id("order", 25), order=self._order()
        )
        return self._pick([self._order(), wrapper])

    def _order(self) -> object:
        customer = self._object(
            id=self._id("customer", 16),
            phone=self._pick(_PHONES),
            birthdate=self._pick(_TIMES),
            inBlacklist=self._pick(_FLAGS),
            **self._drawn(
                _NAMES, "name", "surname", "gender", "type", "blacklistReason"
            ),
        )
        address = self._object(
            street=self._named(), **self._drawn(_NAMES, "city", "fullAddress")
        )
        coordinates = self._object(
            **self._drawn([0, 55.751244, "-37.5", ""], "latitude", "longitude")
        )
        return self._object(
            id=self._id("order", 25),
            orderId=self._id("order", 25),
            phone=self._pick([None, "", " ", *_PHONES[:6]]),
            isDeleted=self._pick([False] * 10 + _FLAGS),
            customer=customer,
            orderType=self._named(),
            operator=self._person(),
            courierInfo=self._person(courier=self._person()),
            deliveryPoint=self._object(address=address, coordinates=coordinates),
            tips=self._object(sum=self._pick(_NUMBERS)),
            guestsInfo=self._object(count=self._pick(_NUMBERS)),
            items=self._list(self._item, 4),
            payments=self._list(self._payment, 3),
            discounts=self._list(self._discount, 2),
            discountsInfo=self._list(self._discount, 2),
            **self._drawn(_STATUSES, "status", "deliveryStatus"),
            **self._drawn(["app", "Site ", ""], "sourceKey", "source", "deliveryZone"),
            **self._drawn(
                _NUMBERS,
                "sum",
                "subtotal",
                "total",
                "resultSum",
                "discountsSum",
                "discountSum",
            ),
            **self._drawn(_NUMBERS, "refundSum", "refundAmount"),
            **self._drawn(
                _TIMES,
                "whenCreated",
                "createdAt",
                "completeBefore",
                "whenClosed",
                "closedAt",
            ),
            **self._drawn(_TIMES, "cookingStartTime", "whenCookingCompleted"),
            **self._drawn(_TIMES, "whenSended", "whenSent", "whenDelivered"),
        )

    def _item(self) -> object:
        return self._object(
            positionId=self._pick([None, "", self._id("item", 900)]),
            productId=self._id("product", 14),
            product=self._object(
                id=self._id("product", 14),
                name=self._pick(_NAMES),
                category=self._named(),
            ),
            name=self._pick(_NAMES),
            size=self._named(),
            type=self._pick(["Product", "MODIFIER"]),
            status=self._pick(["Added", "DELETED", ""]),
            deleted=self._pick(_FLAGS),
            **self._drawn(
                _NUMBERS,
                "amount",
                "quantity",
                "price",
                "sum",
                "total",
                "resultSum",
                "discountSum",
                "cost",
            ),
        )

    def _payment(self) -> object:
        return self._object(
            id=self._id("payment", 600),
            paymentType=self._object(**self._drawn(_NAMES, "name", "kind")),
            **self._drawn(_NAMES, "type", "group"),
            **self._drawn(_NUMBERS, "sum", "amount"),
            **self._drawn(_FLAGS, "isPrepay", "isExternal"),
        )

    def _discount(self) -> object:
        return self._object(
            id=self._id("discount", 400),
            discountType=self._object(**self._drawn(_NAMES, "name", "type")),
            isManual=self._pick(_FLAGS),
            **self._drawn(_NAMES, "name", "type"),
            **self._drawn(_NUMBERS, "sum", "amount"),
        )

    def _branch(self) -> object:
        return self._object(
            id=self._id("branch", 9),
            name=self._pick(
                ["0012 Park", "\t24-Mall", "Kitchen 15", "000", "٣ Arabic digit", ""]
            ),
            code=self._pick(["11b", " 25", "", "x", 9]),
            disabled=self._pick(_FLAGS),
        )

    def _catalog(self) -> object:
        def make_category() -> object:
            return self._object(
                id=self._id("category", 12),
                parentId=self._id("category", 14),
                name=self._pick(_NAMES),
            )

        def make_price_category() -> object:
            return self._object(name=self._pick(_NAMES), price=self._pick(_NUMBERS))

        def make_product() -> object:
            return self._object(
                id=self._id("product", 14),
                type=self._pick(["Dish", "Dish", "Dish", "dish", "Goods"]),
                productCategoryId=self._id("category", 12),
                parentGroup=self._id("category", 12),
                categoryName=self._pick([None, "", "Own category"]),
                isDeleted=self._pick(_FLAGS),
                sizePrices=self._list(
                    lambda: self._object(
                        size=self._named(), price=self._pick(_NUMBERS)
                    ),
                    3,
                ),
                priceCategories=self._list(make_price_category, 2),
                **self._drawn(_NAMES, "name", "sku", "article"),
                **self._drawn(
                    _NUMBERS, "cost", "costPrice", "price", "defaultSalePrice"
                ),
            )

        return self._object(
            productCategories=self._list(make_category, 20),
            products=self._list(make_product, 20),
        )

    def _menu(self) -> object:
        def make_price() -> object:
            return self._object(
                price=self._pick(_NUMBERS),
                organizations=self._list(lambda: self._id("branch", 6), 2),
            )

        def make_size() -> object:
            name = self._pick(["S", "L", ""])
            return self._object(
                sizeName=name,
                isHidden=self._pick(_FLAGS),
                prices=self._list(make_price, 3),
            )

        def make_item() -> object:
            return self._object(
                **{field: self._id("product", 4) for field in ("itemId", "id", "sku")},
                name=self._pick(_NAMES),
                price=self._pick(_NUMBERS),
                isHidden=self._pick([False] * 10 + _FLAGS),
                prices=self._list(make_price, 2),
                itemSizes=self._list(make_size, 2),
            )

        return {
            "itemCategories": self._list(
                lambda: self._object(name="Mains", items=self._list(make_item, 6)), 4
            )
        }

    def _stop_lists(self) -> object:
        def make_entry() -> object:
            return self._object(
                productId=self._id("product", 2),
                id=self._id("product", 2),
                dateAdd=self._pick(_TIMES),
            )

        def make_terminal() -> object:
            return self._object(
                items=self._list(make_entry, 4), stopList=self._list(make_entry, 3)
            )

        def make_branch() -> object:
            return self._object(
                organizationId=self._id("branch", 2), items=self._list(make_terminal, 3)
            )

        return {"terminalGroupStopLists": self._list(make_branch, 4)}

    def _report_row(self) -> object:
        dates = [
            "2025-06-18",
            "2025-06-18T00:00:00",
            "2025-06-17",
            "2025-06-11",
            "2025-03-01",
            "2025-06-25",
        ]
        return self._object(
            **{
                "OpenDate.Typed": self._pick(
                    [*dates, *dates, "2025-02-30", "2025-6-1", "Итого", 20250618]
                ),
                "Department.Code": self._pick(["10", " 10 ", 7, "  "]),
                "Department": self._pick(["North", " North", "Север"]),
                "PayTypes": self._pick(
                    [
                        "Безналичный",
                        "VISA",
                        "Онлайн карта",
                        "Яндекс",
                        "Бонусы",
                        "Voucher",
                        " ",
                        "",
                    ]
                ),
                "DishId": self._id("product", 3),
                "DishName": self._pick(["Soup", "", make_uuid("product", 0)]),
                **self._drawn([*_NAMES[:7], "offline"], *_LABEL_FIELDS),
                **self._drawn(_NUMBERS, *_MEASURE_FIELDS),
            }
        )
