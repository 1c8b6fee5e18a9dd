"""Transformations for the change feed of cell revisions.

Revisions can arrive late, out of order and more than once. They are ordered by publication time
and then revision id, so arrival order never matters. The feed may be heavily skewed towards one
cell, so no window here spans all revisions of a cell.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.primitives.cells import align_packs, repartition_by_series, pack, unpack
from peerlens.primitives.grouping import latest_per_key
from peerlens.primitives.joins import semi_join
from peerlens.primitives.ordering import with_adjacent_rows, with_range_blocks
from peerlens.schemas import CELL_KEY, SERIES_KEY

REVISION_ORDER = ["published_at", "revision_id"]
ACTIVITY_KEY = ["published_day", "indicator_code"]

LATE_AFTER = timedelta(hours=24)
ALERT_PERCENT = 10


def has_complete_key() -> Column:
    """Return whether all of a revision's cell key columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in CELL_KEY))


def clean_revisions(revisions: DataFrame) -> DataFrame:
    """Keep revisions with a complete key, drop their notes and set the value to null for deletes."""
    value = F.when(~F.col("is_delete"), F.col("value"))
    valid_revisions = revisions.where(has_complete_key())
    return valid_revisions.select(
        *CELL_KEY, value.alias("value"), "is_delete", *REVISION_ORDER
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each revised cell."""
    return latest_per_key(clean_revisions(revisions), CELL_KEY, REVISION_ORDER)


def get_fact_as_of(fact: DataFrame, revisions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the cells as known just before ``as_of``, with the ``revision_id`` applied to each."""
    if as_of.tzinfo is None:
        raise ValueError("the moment needs a time zone")
    latest_revisions = get_latest_revisions(
        revisions.where(F.col("received_at") < F.lit(as_of))
    )
    packed_revisions = pack(
        latest_revisions,
        revised_value="max(value)",
        is_delete="max(is_delete)",
        revision_id="max(revision_id)",
    )
    cells = unpack(align_packs(pack(fact), packed_revisions))
    value = F.when(F.col("revision_id").isNull(), F.col("value")).otherwise(
        F.col("revised_value")
    )
    active_cells = cells.where(~F.col("is_delete").eqNullSafe(True))
    return active_cells.select(*CELL_KEY, value.alias("value"), "revision_id")


def build_version_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each revised cell's values and validity intervals.

    A revision that repeats the previous state opens no new version, and a delete only closes one.
    """
    version_key = [*CELL_KEY, "published_at"]
    deduplicated = latest_per_key(
        clean_revisions(revisions), version_key, ["revision_id"]
    )
    state_columns = ["is_delete", "value"]
    state_changes = (
        with_adjacent_rows(
            with_range_blocks(deduplicated, version_key),
            CELL_KEY,
            ["published_at"],
            state_columns,
        )
        .where(~F.struct(*state_columns).eqNullSafe(F.col("previous")))
        .drop("previous", "following")
    )
    return (
        with_adjacent_rows(state_changes, CELL_KEY, ["published_at"], ["published_at"])
        .where(~F.col("is_delete"))
        .select(
            "revision_id",
            *CELL_KEY,
            "value",
            F.col("published_at").alias("valid_from"),
            F.col("following.published_at").alias("valid_to"),
        )
    )


def compute_yoy_changelog(view: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes that apply revisions to a year-over-year view.

    Only revised series are recomputed. A revision can also change the following row, whose
    year-over-year change depends on the revised value.
    """
    packed_revisions = pack(
        get_latest_revisions(revisions), value="max(value)", is_delete="max(is_delete)"
    )
    packed_view = pack(
        view, existed="max(true)", old_value="max(value)", old_yoy="max(yoy_change)"
    )
    revised_series = align_packs(
        semi_join(packed_view, clean_revisions(revisions), SERIES_KEY), packed_revisions
    )
    is_active = ~F.coalesce("is_delete", F.lit(False))
    value = F.when(F.col("is_delete").isNull(), F.col("old_value")).otherwise(
        F.col("value")
    )
    preceding_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Wrap the value in a struct so that ignorenulls skips deleted cells but not null-valued ones.
    previous = F.last(F.when(is_active, F.struct("new_value")), ignorenulls=True).over(
        preceding_window
    )
    is_unchanged = F.col("old_value").eqNullSafe(F.col("new_value")) & F.col(
        "old_yoy"
    ).eqNullSafe(F.col("new_yoy"))
    change_type = (
        F.when(F.col("existed").isNull(), F.when(is_active, "insert"))
        .when(~is_active, "delete")
        .when(~is_unchanged, "update")
    )
    return (
        unpack(repartition_by_series(revised_series, view.count()))
        .withColumn("new_value", value)
        .withColumn("new_yoy", F.col("new_value") - previous["new_value"])
        .withColumn("change_type", change_type)
        .where(F.col("change_type").isNotNull())
        .select(
            *SERIES_KEY,
            "year",
            "change_type",
            "old_value",
            "new_value",
            "old_yoy",
            "new_yoy",
        )
    )


def extract_arrivals(
    revisions: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Extract the UTC publication day and late flag of each fully keyed revision, for monitoring."""
    published_micros = F.unix_micros("published_at")
    received_micros = F.unix_micros("received_at")
    epoch_day = F.floor(
        F.unix_seconds("published_at") / timedelta(days=1).total_seconds()
    )
    return revisions.where(has_complete_key()).select(
        F.date_from_unix_date(epoch_day.cast("int")).alias("published_day"),
        "indicator_code",
        "country_code",
        "revision_id",
        "is_delete",
        (
            received_micros - published_micros > late_after // timedelta(microseconds=1)
        ).alias("is_late"),
    )


def aggregate_daily_activity(arrivals: DataFrame) -> DataFrame:
    """Count :func:`extract_arrivals` rows per day and indicator, deduplicating redeliveries."""
    return (
        arrivals.distinct()
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.count("*").alias("revision_count"),
            F.count_if("is_delete").alias("delete_count"),
            F.count_if("is_late").alias("late_count"),
            F.count_distinct("country_code").alias("country_count"),
        )
    )


def flag_value_changes(
    history: DataFrame, threshold_percent: int = ALERT_PERCENT
) -> DataFrame:
    """Return each revision's old and new value, setting ``is_alert`` on changes above the threshold.

    ``history`` must be complete for the cells it covers: the loaded value, and each revision once.
    """
    # A loaded cell has a null publication time, so it sorts before its first revision.
    ordered = with_range_blocks(history, [*CELL_KEY, *REVISION_ORDER])
    with_previous = with_adjacent_rows(ordered, CELL_KEY, REVISION_ORDER, ["value"])
    old, new = F.col("previous.value"), F.col("value")
    return with_previous.where(F.col("revision_id").isNotNull()).select(
        "revision_id",
        "published_at",
        *SERIES_KEY,
        "year",
        old.alias("old_value"),
        new.alias("new_value"),
        F.coalesce(
            F.abs(new - old) * 100 > F.abs(old) * threshold_percent, F.lit(False)
        ).alias("is_alert"),
    )
