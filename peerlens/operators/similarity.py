"""Similarity search between members, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.limits import fits_window
from peerlens.primitives.grouping import top_per_group
from peerlens.primitives.joins import broadcast_if_small
from peerlens.primitives.ordering import RangeBlocks, is_pivot
from peerlens.schemas import CELL_KEY, CROSS_SECTION_KEY
from peerlens.star import Star


def _peer_struct(code_col: str) -> Column:
    return F.struct(F.col(code_col).alias("code"), "value")


def _find_candidates_by_window(
    values: DataFrame, group: Sequence[str] = tuple(CROSS_SECTION_KEY)
) -> tuple[DataFrame, list[Column]]:
    """Find two candidate peers: the next row and the first row with the previous row's value."""
    value_window = Window.partitionBy(*group).orderBy("value", "country_code")
    preceding_window = value_window.rowsBetween(Window.unboundedPreceding, -1)
    is_first_occurrence = ~F.lag("value").over(value_window).eqNullSafe(F.col("value"))
    first_occurrence = F.when(F.col("is_first_holder"), _peer_struct("country_code"))
    candidates = values.withColumn("is_first_holder", is_first_occurrence).withColumns(
        {
            "previous": F.last(first_occurrence, ignorenulls=True).over(
                preceding_window
            ),
            "following": F.lead(_peer_struct("country_code")).over(value_window),
        }
    )
    return candidates, [F.col("previous"), F.col("following")]


def _compute_block_boundaries(block_rows: DataFrame) -> DataFrame:
    """Return the first member with the adjacent value ``below`` and ``above`` each block.

    Pivot blocks, whose values are all equal, also get their own ``first`` and ``second`` member.
    """
    block_rows = block_rows.where(F.col("first_block") >= 0)
    value = F.col("value")
    bounds = block_rows.groupBy("block").agg(
        F.min(value).alias("lowest"), F.max(value).alias("highest")
    )
    boundary_rows = block_rows.join(F.broadcast(bounds), "block").where(
        F.expr("value IN (lowest, highest)")
    )
    group_keys = ["block", "first_block", "value"]
    first, second = (
        F.min(F.when(F.col("place") == rank, _peer_struct("country_code")))
        for rank in (1, 2)
    )
    value_window = Window.partitionBy("first_block").orderBy("value")
    return (
        top_per_group(boundary_rows, group_keys, ["country_code"], 2)
        .groupBy(*group_keys)
        .agg(first.alias("first"), second.alias("second"))
        .withColumns(
            {
                "below": F.lag("first").over(value_window),
                "above": F.lead("first").over(value_window),
            }
        )
        .groupBy("block")
        .agg(
            F.min_by("below", value).alias("below"),
            F.max_by("above", value).alias("above"),
            *(
                F.when(is_pivot(), F.min(name)).alias(name)
                for name in ("first", "second")
            ),
        )
    )


def _find_candidates_by_blocks(values: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Find candidate peers within each member's range block and across its boundaries."""
    blocks = RangeBlocks.cut(values, CROSS_SECTION_KEY, F.col("value"))
    candidates, (previous, following) = _find_candidates_by_window(
        blocks.dealt(), blocks.keys
    )
    candidates = candidates.join(
        F.broadcast(_compute_block_boundaries(blocks.rows)), "block", "left"
    )
    first = F.when(F.col("first.code") != F.col("country_code"), F.col("first"))
    return candidates, [
        F.coalesce(first, previous, "below"),
        F.coalesce("second", following, "above"),
    ]


def find_nearest_peers(star: Star) -> DataFrame:
    """Find each member's nearest peer by value, breaking ties by the lowest country code.

    In one dimension, the nearest neighbour either has the same value or is the first member with
    an adjacent distinct value, so each member has only a few candidates.
    """
    use_window = fits_window(star.spark, star.member_count)
    rows, peers = (
        _find_candidates_by_window if use_window else _find_candidates_by_blocks
    )(star.member_values)

    def build_distance_struct(peer: Column) -> Column:
        fields = F.struct(
            F.abs(F.col("value") - peer["value"]).alias("distance"),
            peer["code"].alias("nearest_code"),
            peer["value"].alias("nearest_value"),
        )
        return F.when(peer["code"] != F.col("country_code"), fields)

    return rows.withColumn("best", F.least(*map(build_distance_struct, peers))).select(
        *CELL_KEY, "value", "best.nearest_code", "best.nearest_value", "best.distance"
    )


def find_profiles_similar_to_focus(star: Star, top_n: int = 10) -> DataFrame:
    """Find the members whose time series are closest to the focus country's, per indicator.

    A candidate must report every year of the period that the focus country does. The distance
    is the root mean square difference; ranking uses the exact sum of squared differences.
    """
    focus = (
        star.values_of(star.study.focus, "focus_value")
        .where(star.in_period)
        .withColumn(
            "year_count", F.count("*").over(Window.partitionBy("indicator_code"))
        )
    )
    difference = F.col("value") - F.col("focus_value")
    candidates = (
        star.member_values.where(~star.is_focus)
        .join(broadcast_if_small(focus), CROSS_SECTION_KEY)
        .groupBy("indicator_code", "country_code", "year_count")
        .agg(
            F.sum(difference * difference).alias("squares"),
            F.count("*").alias("compared"),
        )
        .where(F.col("compared") == F.col("year_count"))
    )
    closest = top_per_group(
        candidates, ["indicator_code"], ["squares", "country_code"], top_n
    )
    return closest.select(
        "indicator_code",
        "place",
        "country_code",
        F.col("year_count").cast("int").alias("year_count"),
        F.sqrt(F.col("squares").cast("double") / F.col("year_count")).alias("distance"),
    )
