"""Run a micro-batch handler over a streaming file source."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import TUNING_SETTINGS, configure
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

MAX_REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies a handler to incoming source rows matching a filter condition.

    Each micro-batch runs in one transaction, and handlers are idempotent. Spark reprocesses an
    interrupted micro-batch on restart, so no data is lost or duplicated.
    """

    name: str
    source: Table
    handle: Callable[[Warehouse, DataFrame], None]
    condition: str = "true"

    def start(
        self,
        warehouse: Warehouse,
        input_dir: str,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
        checkpoint: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the Parquet files in ``input_dir``.

        ``every`` is a trigger interval such as ``1 minute``. If omitted, the query processes all
        available files and stops.
        """
        stream_warehouse = warehouse.reopened()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Streaming queries run in a cloned session that may have adaptive query execution disabled.
            configure(batch_df.sparkSession, TUNING_SETTINGS)
            stream_warehouse.retrying(lambda: self.handle(stream_warehouse, batch_df))

        reader = warehouse.spark.readStream.schema(self.source.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            reader.parquet(input_dir)
            .filter(self.condition)
            .writeStream.foreachBatch(process_batch)
            .option(
                "checkpointLocation",
                checkpoint or (warehouse.root / f"checkpoints/{self.name}").uri,
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def replay(
        self, warehouse: Warehouse, num_batches: int = MAX_REPLAY_BATCHES
    ) -> None:
        """Backfill the job's output tables by replaying the stored source table in micro-batches."""
        source_df = (
            warehouse.read(self.source)
            .filter(self.condition)
            .select(*self.source.columns)
        )
        scratch_dir = create_scratch_dir(warehouse.spark)
        input_dir = scratch_dir / "arrivals"
        checkpoint = (scratch_dir / "checkpoint").uri
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / num_batches)
        ).parquet(input_dir.uri)
        files_per_batch = math.ceil(len(input_dir.names()) / num_batches)
        self.start(
            warehouse,
            input_dir.uri,
            files_per_batch=files_per_batch,
            checkpoint=checkpoint,
        ).awaitTermination()
