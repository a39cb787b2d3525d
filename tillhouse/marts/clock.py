"""As-of date and time, derived from the loaded orders rather than the wall clock so reruns are deterministic.

The wall clock is used only as a fallback when the warehouse has no orders.
"""

from __future__ import annotations

import time
from datetime import date

from tillhouse.functions.date_ranges import DateWindow
from tillhouse.sources.tables import ORDERS
from tillhouse.sources.warehouse import Warehouse


def loaded_days(warehouse: Warehouse) -> DateWindow:
    """Return the window from the earliest to the latest order date."""
    return warehouse.span(ORDERS) or DateWindow.ending(date.today(), 1)


def get_latest_order_date(warehouse: Warehouse) -> date:
    """Return the latest order date, used as the as-of date."""
    return loaded_days(warehouse).end


def get_trailing_window(warehouse: Warehouse, days: int) -> DateWindow:
    """Return a window of the given number of days, up to and including the latest order date."""
    return DateWindow.ending(get_latest_order_date(warehouse), days)


def get_latest_update_micros(warehouse: Warehouse) -> int:
    """Return the latest order update time in microseconds since the Unix epoch, used as the as-of time."""
    (latest,) = (
        warehouse.read(ORDERS).selectExpr("unix_micros(max(updated_at))").first()
    )
    return time.time_ns() // 1000 if latest is None else latest
