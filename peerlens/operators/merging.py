"""Upserts into the stored fact table and country dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.operators.quality import MAX_CODE_LENGTH, has_binary_flags
from peerlens.primitives.cells import MAX_VALUE_AGG, align_packs, pack, to_cells, unpack
from peerlens.primitives.grouping import latest_per_key
from peerlens.schemas import CELL_KEY, COUNTRIES


def deduplicate_cells(fact: DataFrame) -> DataFrame:
    """Return one row per cell with its maximum value and source row count."""
    return to_cells(fact, **MAX_VALUE_AGG, source_rows="count(*)")


def merge_cells(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert staged cells, returning every cell with its new value, old value and ``action``.

    A staged cell overwrites the stored one even if its value is null.
    """
    aligned = align_packs(
        pack(stored, old_value="max(value)", stored_rows="count(*)"),
        pack(staged, staged_value="max(value)", staged_rows="count(*)"),
    )
    is_stored = F.col("stored_rows") > 0
    is_staged = F.col("staged_rows") > 0
    old = F.col("old_value")
    new = F.col("staged_value")
    action = (
        F.when(
            is_stored & is_staged,
            F.when(new.eqNullSafe(old), "unchanged").otherwise("updated"),
        )
        .when(is_staged, "inserted")
        .otherwise("kept")
    )
    value = F.when(is_staged, new).otherwise(old)
    return unpack(aligned).select(
        *CELL_KEY, value.alias("value"), "old_value", action.alias("action")
    )


def _rejection_reason() -> Column:
    code_length = F.coalesce(F.length("country_code"), F.lit(0))
    return (
        F.when(code_length == 0, "missing_code")
        .when(code_length > MAX_CODE_LENGTH, "code_too_long")
        .when(~has_binary_flags(), "bad_flags")
    )


def find_rejected_country_updates(updates: DataFrame) -> DataFrame:
    """Return the country updates that fail validation, with a rejection ``reason``."""
    return updates.withColumn("reason", _rejection_reason()).where(
        F.col("reason").isNotNull()
    )


def merge_countries(countries: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each code's latest valid update into the country dimension and add the ``action``."""
    attributes = F.struct(*COUNTRIES.names[1:])
    valid_updates = updates.where(_rejection_reason().isNull())
    latest_updates = latest_per_key(
        valid_updates, ["country_code"], ["updated_at", "update_id"]
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull() | new.eqNullSafe(old), "unchanged")
        .otherwise("updated")
    )
    return (
        countries.select("country_code", attributes.alias("old"))
        .join(
            latest_updates.select("country_code", attributes.alias("new")),
            "country_code",
            "full",
        )
        .select(
            "country_code", F.coalesce(new, old).alias("row"), action.alias("action")
        )
        .select("country_code", "row.*", "action")
    )
