"""Incrementally update the fact table and the focus country's gap from the revision stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType, TimestampType

from peerlens.functions.tallies import (
    TALLY_COLUMNS,
    pooled_mean,
    merge_tallies,
    tally_from_value,
)
from peerlens.operators.revisions import (
    REVISION_ORDER,
    has_complete_key,
    get_latest_revisions,
    clean_revisions,
)
from peerlens.primitives.cells import semi_join_cells, pack, unpack
from peerlens.primitives.grouping import union_with_label
from peerlens.schemas import (
    CELL_KEY,
    CROSS_SECTION_KEY,
    FACT,
    REVISIONS,
    SERIES_KEY,
    VALUE_TYPE,
    extend_schema,
)
from peerlens.session import run_concurrently
from peerlens.sources.scratch import held
from peerlens.sources.upserts import UpsertTable, read_matching_buckets
from peerlens.sources.warehouse import Warehouse
from peerlens.star import Star
from peerlens.streaming.sink import TableSink

REVISED_CELLS = extend_schema(
    FACT, published_at=TimestampType(), revision_id=LongType()
)

_TALLY_KEY = [*CROSS_SECTION_KEY, "is_member", "is_focus"]
_TALLIES = extend_schema(
    StructType([FACT[name] for name in CROSS_SECTION_KEY]),
    is_member=BooleanType(),
    is_focus=BooleanType(),
    **dict.fromkeys(TALLY_COLUMNS, LongType()),
)


def _cell_table(warehouse: Warehouse, name: str) -> UpsertTable:
    """Open an upsert table that keeps the latest revision of each cell."""
    return UpsertTable(
        warehouse, name, REVISED_CELLS, CELL_KEY, REVISION_ORDER, SERIES_KEY, SERIES_KEY
    )


def _with_null_revision(cells_df: DataFrame) -> DataFrame:
    """Add null revision columns to baseline cells, so that any revision takes precedence."""
    return cells_df.withColumns({name: F.lit(None) for name in REVISION_ORDER})


class RevisedFactSink(TableSink):
    """Maintains a copy of the fact table with each cell's latest revision merged in.

    Revisions with an incomplete cell key are deduplicated and written to ``quarantine``.
    """

    name = "revised_fact"

    def __init__(self, warehouse: Warehouse, fact_df: DataFrame) -> None:
        """Seed the table with each cell's maximum value in ``fact_df``, on the first run only."""
        super().__init__(warehouse)
        self.cells = _cell_table(warehouse, self.name)
        self.cells.seed_folded(
            pack(fact_df),
            lambda packed_df: _with_null_revision(unpack(packed_df)),
            fact_df.count,
        )
        self.quarantine = UpsertTable(
            warehouse, "quarantined_revisions", REVISIONS, key=["revision_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.warehouse.spark,
            lambda: self.cells.upsert(
                get_latest_revisions(batch_df), removes=F.col("is_delete")
            ),
            lambda: self.quarantine.upsert(batch_df.where(~has_complete_key())),
        )

    def read(self) -> DataFrame:
        return self.cells.read().drop("published_at")


class FocusGapSink(TableSink):
    """Maintains the gap between the focus country and the members' mean using running totals.

    The fact table is read once. After that, each batch only subtracts its cells' old values from
    the totals and adds the new ones. Membership must not change for the life of the warehouse.

    The baseline (``loaded``) is stored separately from the revised ``cells``, so no batch
    rewrites it.
    """

    name = "focus_gap"

    def __init__(self, warehouse: Warehouse, star: Star) -> None:
        super().__init__(warehouse)
        self.star = star
        self.loaded = UpsertTable(
            warehouse,
            f"{self.name}_loaded",
            FACT,
            CELL_KEY,
            bucket_by=SERIES_KEY,
            spread_by=SERIES_KEY,
        )
        self.cells = _cell_table(warehouse, f"{self.name}_cells")
        self.totals = warehouse.table(f"{self.name}_totals", _TALLIES)
        if not self.totals.exists():
            self._load()
        gaps_df = self._gaps()
        self.gaps = warehouse.table(self.name, gaps_df.schema.toNullable())
        self.gaps.seed(gaps_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Incrementing the totals isn't idempotent, so the write is labeled with the batch ID.
        # Totals are written first, while the stored cells still reflect the pre-batch state.
        label = f"batch_{batch_id}"
        with held(clean_revisions(batch_df)) as incoming_df:
            if self.totals.last_label() != label:
                changes_df = self.star.with_membership(self._replacements(incoming_df))
                delta_df = self._tallies(changes_df, F.col("sign"))
                self._store_totals(self.totals.read().unionByName(delta_df), label)
            run_concurrently(
                self.warehouse.spark,
                # A delete is kept as a tombstone: a cell with a null value.
                lambda: self.cells.upsert(incoming_df, few_repeats=True),
                lambda: self.gaps.write(self._gaps()),
            )

    def read(self) -> DataFrame:
        return self.gaps.read()

    def _load(self) -> None:
        """Seed the baseline cells and their totals from a single scan of the fact table."""
        # An interrupted run may have written the baseline already. Legacy warehouses store it
        # with the revised cells.
        for table in (self.loaded, self.cells):
            if table.rows.exists():
                self._seed_totals(table.read())
                return
        with held(pack(self.star.valued_rows)) as packed_df:
            cells_df = unpack(packed_df)
            self.loaded.seed_folded(packed_df, unpack, cells_df.count)
            self._seed_totals(cells_df)

    def _seed_totals(self, cells_df: DataFrame) -> None:
        tallies_df = replace(self.star, fact=cells_df.select(*FACT.names)).tallies
        self._store_totals(
            tallies_df.withColumn("is_focus", self.star.is_focus), label="seed"
        )

    def _gaps(self) -> DataFrame:
        is_member = F.col("is_member")
        return (
            self.totals.read()
            .groupBy(*CROSS_SECTION_KEY)
            .agg(
                F.sum(F.when(is_member, F.col("count"))).alias("member_count"),
                pooled_mean(is_member).alias("peer_mean"),
                pooled_mean(F.col("is_focus")).cast(VALUE_TYPE).alias("focus_value"),
            )
            .where(F.col("member_count") > 0)
            .withColumn("gap", F.col("focus_value") - F.col("peer_mean"))
        )

    def _replacements(self, incoming_df: DataFrame) -> DataFrame:
        """Return each affected cell's value before (``sign`` -1) and after (``sign`` 1) the batch."""
        stored_dfs = read_matching_buckets(incoming_df, self.loaded, self.cells)
        baseline_df, revised_df = (
            semi_join_cells(cells_df, incoming_df) for cells_df in stored_dfs
        )
        latest_df = get_latest_revisions(incoming_df).drop("is_delete")
        sources = {
            "loaded": _with_null_revision(baseline_df),
            "revised": revised_df,
            "arrived": latest_df,
        }
        version = F.struct(*REVISION_ORDER, "value")
        old_value = F.max(F.when(F.col("source") != "arrived", version))["value"]
        values_by_sign = F.create_map(
            F.lit(-1), old_value, F.lit(1), F.max(version)["value"]
        )
        cells_df = (
            union_with_label(sources, "source")
            .groupBy(*CELL_KEY)
            .agg(values_by_sign.alias("by_sign"))
        )
        return cells_df.select(*CELL_KEY, F.explode("by_sign").alias("sign", "value"))

    def _tallies(self, cells_df: DataFrame, sign: Column) -> DataFrame:
        """Return each cell's contribution to the totals. A negative ``sign`` retracts it."""
        columns = {
            "is_focus": self.star.is_focus,
            **tally_from_value(F.col("value"), sign),
        }
        return cells_df.withColumns(columns).select(*_TALLIES.names)

    def _store_totals(self, tallies_df: DataFrame, label: str) -> None:
        self.totals.write(tallies_df.groupBy(*_TALLY_KEY).agg(*merge_tallies()), label)
