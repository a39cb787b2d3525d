"""Row-by-row reference implementation that computes the expected table contents after a load."""

from __future__ import annotations

from collections.abc import Iterable

from tests.support.plain_reading import (
    entity,
    field,
    moment,
    objects,
    order_copies,
    read_dataset_polls,
)
from tests.support.results import Row, stored
from tillhouse.sources.tables import BRANCHES, ORDERS, Table


def upsert_rows(
    folder: str,
    table: Table,
    records: Iterable[Row],
    insert_only_columns: Iterable[str] = (),
) -> list[Row]:
    """Upsert ``records`` (oldest first) into the stored rows in memory, never updating ``insert_only_columns``."""
    (key,) = table.key
    rows_by_key = {row[key]: row for row in stored(folder, table)}
    for record in records:
        existing = rows_by_key.get(record[key], record)
        rows_by_key[record[key]] = {
            **record,
            **{column: existing[column] for column in insert_only_columns},
        }
    return list(rows_by_key.values())


def merged_orders(folder: str) -> list[Row]:
    """Return the expected orders after loading all polls."""
    return upsert_rows(folder, ORDERS, order_copies(folder))


def orders_with_codes(folder: str) -> list[Row]:
    """Return the stored orders enriched with each branch's department code."""
    return rows_with_department_codes(folder, ORDERS)


def rows_with_department_codes(folder: str, table: Table) -> list[Row]:
    """Return a table's stored rows enriched with each branch's department code."""
    codes = {
        row["organization_id"]: (row["organization_code"] or "").strip()
        for row in stored(folder, BRANCHES)
    }
    return [
        {**row, "department_code": codes.get(row["organization_id"], "")}
        for row in stored(folder, table)
    ]


def stop_snapshots(folder: str) -> list[Row]:
    """Return a stop-list snapshot per poll and branch, oldest first, with (product ID, start time) in ``stops``."""
    snapshots = {}
    for poll in read_dataset_polls(folder, "stop_lists"):
        for branch in objects(field(poll["body"], "terminalGroupStopLists")):
            if organization_id := entity(branch.get("organizationId"), "org"):
                empty_snapshot = {
                    **poll,
                    "organization_id": organization_id,
                    "stops": set(),
                }
                stops = snapshots.setdefault(
                    (poll["poll_id"], organization_id), empty_snapshot
                )["stops"]
                for terminal in objects(branch.get("items")):
                    for entry in objects(field(terminal, "items", "stopList")):
                        if product_id := entity(
                            field(entry, "productId", "id"), "product"
                        ):
                            stops.add(
                                (
                                    product_id,
                                    moment(entry.get("dateAdd")) or poll["fetched_at"],
                                )
                            )
    return list(snapshots.values())
