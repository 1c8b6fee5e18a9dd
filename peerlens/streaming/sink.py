"""Shared streaming sink logic: query startup, checkpointing and backlog processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peerlens.sources.warehouse import Warehouse


class TableSink(ABC):
    """Base class for ``foreachBatch`` sinks that maintain the warehouse table ``name``."""

    name: str

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current contents."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``'1 minute'``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self.apply)
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        self.start(stream_df).awaitTermination()
        return self.read()
