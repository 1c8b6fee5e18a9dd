"""Incrementally load downloaded files into a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, TimestampType

from peerlens.operators import loading, wide
from peerlens.schemas import CELL_KEY, FACT, SERIES_KEY, extend_schema
from peerlens.sources.upserts import UpsertTable
from peerlens.sources.warehouse import Warehouse
from peerlens.streaming.sink import TableSink
from peerlens.study import HEADLINE_SERIES


class DownloadedFactSink(TableSink):
    """Upserts the headline indicators, taking each cell from the latest download containing it."""

    name = "downloaded_fact"

    def __init__(self, warehouse: Warehouse, countries: DataFrame) -> None:
        super().__init__(warehouse)
        self.countries = countries
        schema = extend_schema(FACT, file_id=LongType(), downloaded_at=TimestampType())
        # For duplicate lines within a file, keep the maximum value.
        order_by = ["downloaded_at", "file_id", "value"]
        self.cells = UpsertTable(
            warehouse, self.name, schema, CELL_KEY, order_by, SERIES_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        fact_df = loading.load_series(
            wide.stage(batch_df),
            HEADLINE_SERIES,
            self.countries,
            keep=["file_id", "downloaded_at"],
        )
        self.cells.upsert(fact_df)

    def read(self) -> DataFrame:
        return self.cells.read().drop("downloaded_at")
