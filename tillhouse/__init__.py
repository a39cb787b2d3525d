"""Spark jobs for order analytics in multi-branch food businesses."""

from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

__all__ = ["ALL_DATES", "DateWindow", "Warehouse", "build_session"]
