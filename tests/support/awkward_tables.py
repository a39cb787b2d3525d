"""Generate small edge-case tables that guarantee only unique keys and non-null required columns.

Values are sampled from small pools, so ties, duplicates, nulls, zeros and orphaned foreign keys are common.
"""

from __future__ import annotations

import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.awkward_payloads import PayloadGenerator, make_uuid
from tests.support.plain_reading import uuid5
from tillhouse.sources import tables
from tillhouse.sources.tables import Table

TODAY = date(2025, 6, 18)
NOW = datetime(2025, 6, 18, 17, tzinfo=UTC)

_ROWS = {
    tables.BRANCHES: ("branch", 5),
    tables.PRODUCTS: ("product", 9),
    tables.CUSTOMERS: ("customer", 40),
    tables.ORDERS: ("order", 400),
    tables.ORDER_ITEMS: ("item", 700),
    tables.PAYMENTS: ("payment", 450),
    tables.DISCOUNTS: ("discount", 300),
    tables.DELIVERIES: ("order", 450),
    tables.LOSSES: ("loss", 300),
    tables.STOPS: ("stop", 120),
}
_REQUIRED_COLUMNS = {
    "business_date",
    "updated_at",
    "started_at",
    "organization_name",
    "order_source",
    "discount_name",
    "delivery_zone",
    "delivery_status",
    "loss_type",
    "quantity",
    "unit_price",
    "gross_revenue",
    "net_revenue",
    "discount_sum",
    "refund_sum",
    "tips_sum",
    "cost_sum",
    "payment_sum",
    "loss_sum",
    "avg_revenue_per_hour",
}
_REQUIRED_BY_TABLE = {
    tables.PRODUCTS: "product_name",
    tables.ORDER_ITEMS: "order_id",
    tables.PAYMENTS: "order_id",
    tables.DISCOUNTS: "order_id",
}
# These columns are added by the loaders, so the input files do not contain them.
_LOADER_ADDED_COLUMNS = {
    "last_order_date",
    "order_number",
    "item_status",
    "when_packed",
}
_TEXTS = {
    "organization_name": [
        "10 North",
        "10 North",
        " 007 Кухня",
        'Kitchen, "Old"\r\nwing ',
        "кухня 2",
    ],
    "organization_code": ["10", " 10 ", "7", "", "12b"],
    "product_name": [
        "Ролл 2",
        "РОЛЛ 10",
        "ролл 2 ",
        "Soup\nof the day",
        "",
        "unknown",
        "Tea 🍵",
        "cr\ronly",
    ],
    "category_name": ["Rolls", "rolls", "", "unknown"],
    "order_source": ["app", "App", "", "unknown"],
    "order_type": ["На вынос", "Доставка", ""],
    "status": ["closed", "Closed", "cancelled"],
    "payment_type": ["Наличные", "Card", "card ", "Voucher", " ", ""],
    "loss_type": ["cancel", "refund", "writeoff"],
}
_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(
    folder: Path, table: Table, rows: list[dict], name: str | None = None
) -> None:
    """Write rows to an input table's Parquet file, filling missing columns with null."""
    fields = [
        (column, _ARROW_TYPES.get(dtype) or pa.decimal128(int(precision), int(scale)))
        for column, dtype, precision, scale in re.findall(
            r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", table.schema
        )
        if column not in _LOADER_ADDED_COLUMNS
    ]
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(fields)),
        folder / f"{name or table.name}.parquet",
    )


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Generate and write edge-case data for all input tables."""
    rng = random.Random(seed)
    for table, (entity_type, row_count) in _ROWS.items():
        dtypes = dict(re.findall(r"(\w+) (\w+)", table.schema))
        rows = [
            {
                column: _random_value(rng, table, column, dtypes[column])
                for column in dtypes
            }
            for _ in range(row_count)
        ]
        for i, row in enumerate(rows):
            use_loader_id = table is tables.LOSSES and i < 10
            row[table.key[0]] = (
                uuid5(f"refund:{make_uuid('order', i)}")
                if use_loader_id
                else make_uuid(entity_type, i)
            )
        write_table(folder, table, rows)
    generator = PayloadGenerator(rng)
    write_table(folder, tables.API_POLLS, generator.api_polls())
    write_table(folder, tables.REPORT_POLLS, generator.report_polls())


def _random_value(rng: random.Random, table: Table, column: str, dtype: str) -> object:
    is_required = (
        dtype == "boolean"
        or column in _REQUIRED_COLUMNS
        or _REQUIRED_BY_TABLE.get(table) == column
    )
    if not is_required and rng.random() < (
        0.5 if column.startswith(("first_", "ended_")) else 0.12
    ):
        return None
    match dtype:
        case "boolean":
            return rng.random() < 0.25
        case "int":
            return rng.randrange(4)
        case "date":
            return TODAY - timedelta(
                rng.choice(
                    [0, 0, 1, 7, 14, 28, 109, 364, 400, *rng.sample(range(130), 3)]
                )
            )
        case "timestamp":
            days = rng.choice([0, 0, 1, 30])
            seconds = rng.choice([0, 300, 300.5, 3600, 70_000])
            return NOW - timedelta(days, seconds)
        case "decimal":
            return Decimal(
                rng.choice(
                    [
                        "0",
                        "0",
                        "0.01",
                        "0.25",
                        "1",
                        "45",
                        "75",
                        "75",
                        "99.99",
                        "333.33",
                        "-1",
                    ]
                )
            )
    return _random_text(rng, column)


def _random_text(rng: random.Random, column: str) -> str:
    id_pools = {
        "organization_id": ("branch", 6),
        "product_id": ("product", 11),
        "category_id": ("category", 9),
    }
    id_pools |= {
        "customer_id": ("customer", 90),
        "order_id": ("order", 420),
        "employee_id": ("employee", 4),
    }
    for suffix, (entity_type, cardinality) in id_pools.items():
        if column.endswith(suffix):
            return make_uuid(
                entity_type, 0 if rng.random() < 0.3 else rng.randrange(cardinality)
            )
    return rng.choice(_TEXTS.get(column, ["Анна", "анна", "Bo ", " ", ""]))
