"""Monitor the revision feed for daily volume and large value changes.

Both sinks log each batch and then recompute only the affected rows of their table from the log.
This lets a late-arriving revision correct an earlier result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    TimestampType,
)

from peerlens.operators import revisions
from peerlens.operators.revisions import ACTIVITY_KEY
from peerlens.primitives.cells import semi_join_cells, to_cells
from peerlens.primitives.joins import semi_join, salted_join
from peerlens.schemas import (
    CELL_KEY,
    FACT,
    SERIES_KEY,
    TEXT,
    VALUE_TYPE,
    extend_schema,
    build_schema,
)
from peerlens.sources.scratch import held
from peerlens.sources.upserts import UpsertTable, read_matching_buckets
from peerlens.sources.warehouse import Warehouse
from peerlens.streaming.revised_fact import REVISED_CELLS
from peerlens.streaming.sink import TableSink

ARRIVALS = build_schema(
    published_day=DateType(),
    indicator_code=TEXT,
    country_code=TEXT,
    revision_id=LongType(),
    is_delete=BooleanType(),
    is_late=BooleanType(),
)

ACTIVITY = build_schema(
    published_day=DateType(),
    indicator_code=TEXT,
    revision_count=LongType(),
    delete_count=LongType(),
    late_count=LongType(),
    country_count=LongType(),
)

KEYED_REVISIONS = extend_schema(REVISED_CELLS, is_delete=BooleanType())

ALERTS = build_schema(
    revision_id=LongType(),
    published_at=TimestampType(),
    country_code=TEXT,
    indicator_code=TEXT,
    year=IntegerType(),
    old_value=VALUE_TYPE,
    new_value=VALUE_TYPE,
)


class RevisionActivitySink(TableSink):
    """Counts revisions, deletes, late arrivals and affected countries per day and indicator."""

    name = "revision_activity"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        bucket_cols = ["published_day"]
        self.log = UpsertTable(
            warehouse,
            f"{self.name}_log",
            ARRIVALS,
            ["revision_id"],
            bucket_by=bucket_cols,
        )
        self.counts = UpsertTable(
            warehouse, self.name, ACTIVITY, ACTIVITY_KEY, bucket_by=bucket_cols
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = revisions.extract_arrivals(batch_df)
        self.log.upsert(arrivals_df)
        affected_df = semi_join(
            self.log.read(near=arrivals_df), arrivals_df, ACTIVITY_KEY
        )
        self.counts.upsert(revisions.aggregate_daily_activity(affected_df))

    def read(self) -> DataFrame:
        return self.counts.read()


class RevisionAlertsSink(TableSink):
    """Flags revisions that change a cell by more than ``percent`` of its previous value.

    A late-arriving revision changes the previous value of the next revision, so it may insert,
    update or delete that revision's alert. ``fact`` is read on the first run only, as the baseline
    of each cell's history. The baseline is immutable and stored separately from the log so that
    no batch rewrites it.
    """

    name = "revision_alerts"

    def __init__(
        self,
        warehouse: Warehouse,
        fact: DataFrame,
        percent: int = revisions.ALERT_PERCENT,
    ) -> None:
        super().__init__(warehouse)
        self.percent = percent
        self.log = UpsertTable(
            warehouse,
            f"{self.name}_log",
            KEYED_REVISIONS,
            [*CELL_KEY, "revision_id"],
            bucket_by=SERIES_KEY,
            spread_by=[*SERIES_KEY, "revision_id"],
        )
        self.loaded = UpsertTable(
            warehouse, f"{self.name}_loaded", FACT, CELL_KEY, bucket_by=SERIES_KEY
        )
        # Legacy warehouses store the baseline cells in the log, as rows without a revision.
        if not self.log.rows.exists():
            self.loaded.seed(to_cells(fact))
        self.alerts = UpsertTable(
            warehouse, self.name, ALERTS, ["revision_id"], bucket_by=SERIES_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(revisions.clean_revisions(batch_df)) as incoming_df:
            self.log.upsert(incoming_df, few_repeats=True)
            baseline_df, log_df, alerts_df = read_matching_buckets(
                incoming_df, self.loaded, self.log, self.alerts
            )
            revised_df = salted_join(
                log_df, incoming_df.select(*CELL_KEY).distinct(), CELL_KEY, "left_semi"
            )
            history_df = revised_df.unionByName(
                semi_join_cells(baseline_df, incoming_df), allowMissingColumns=True
            )
            # Materialize first: sorting samples its input, which would run both joins twice.
            with held(history_df):
                self._update_alerts(history_df, alerts_df)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _update_alerts(self, history_df: DataFrame, alerts_df: DataFrame) -> None:
        """Recompute alerts from ``history_df`` and write only the differences from ``alerts_df``."""
        existing_df = alerts_df.select(
            "revision_id", F.col("old_value").alias("raised_from")
        )
        # An alert's old value is never null and is the only field that can change.
        expected_old_value = F.when(F.col("is_alert"), F.col("old_value"))
        changes_df = (
            revisions.flag_value_changes(history_df, self.percent)
            .join(existing_df, "revision_id", "left")
            .where(~expected_old_value.eqNullSafe(F.col("raised_from")))
        )
        self.alerts.upsert(changes_df, removes=~F.col("is_alert"))
