"""Streaming ingestion of order API responses into the raw landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.ingest.landing import land
from tillhouse.ingest.polls import normalize_order_polls
from tillhouse.sources.tables import API_POLLS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob


def land_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    """Write a micro-batch to the same raw tables as the scheduled load."""
    land(warehouse, normalize_order_polls(batch))


RAW_LANDING = StreamJob("raw_landing", API_POLLS, land_batch)
