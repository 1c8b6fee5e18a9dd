"""Gaps to a baseline: the peer mean or the published aggregate.

The two baselines differ by design. The peer mean weights every member equally and exists
for every indicator; the published aggregate is weighted by population and may be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.numbers import value_in_year
from peerlens.functions.tallies import row_tally_mean, pooled_mean
from peerlens.functions.text import (
    label_by_sign,
    classify_gap_signs,
    concat_text,
    signed,
)
from peerlens.limits import is_auto_broadcast_enabled
from peerlens.primitives.cells import pack, pack_tallies, unpack
from peerlens.primitives.joins import auto_broadcast, allow_skew_split
from peerlens.schemas import CROSS_SECTION_KEY, SERIES_KEY
from peerlens.star import Star


def compute_peer_means(star: Star) -> DataFrame:
    """Compute the unweighted ``peer_mean`` of member fact rows per cross-section with values."""
    members = star.where(F.col("value").isNotNull()).tallies.where("is_member")
    return members.groupBy(*CROSS_SECTION_KEY).agg(pooled_mean().alias("peer_mean"))


def compute_member_gaps(star: Star) -> DataFrame:
    """Return yearly member values, each with its ``gap`` to the mean of its cross-section."""
    values = star.member_values
    means = values.groupBy(*CROSS_SECTION_KEY).agg(F.avg("value").alias("mean"))
    return star.with_summary(values, means).withColumn(
        "gap", F.col("value") - F.col("mean")
    )


def _select_country_values(star: Star, country_code: str, output_col: str) -> DataFrame:
    rows = star.fact.where(F.col("country_code") == country_code)
    return rows.select(*CROSS_SECTION_KEY, F.col("value").alias(output_col))


def _compute_focus_gap(
    star: Star, baselines: DataFrame, baseline_col: str
) -> DataFrame:
    focus = _select_country_values(star, star.study.focus, "focus_value")
    gap = F.col("focus_value") - F.col(baseline_col)
    joined = focus.join(baselines, CROSS_SECTION_KEY)
    return joined.select(
        "year", "indicator_code", "focus_value", baseline_col, gap.alias("gap")
    )


def focus_gap_to_peer_mean(star: Star) -> DataFrame:
    """Compute each focus country fact row's gap to the peer mean; positive is above the mean."""
    means = compute_peer_means(star)
    if is_auto_broadcast_enabled(star.spark):
        # Adaptive query execution broadcasts the means once it knows their runtime size.
        return _compute_focus_gap(star, allow_skew_split(means), "peer_mean")
    return _compute_focus_gap(star, allow_skew_split(means), "peer_mean")


def compute_focus_gap_to_aggregate(star: Star) -> DataFrame:
    """Compute the gap for every pair of focus and aggregate fact rows per indicator and year."""
    aggregate = _select_country_values(star, star.study.aggregate, "aggregate_value")
    return _compute_focus_gap(star, auto_broadcast(aggregate), "aggregate_value")


def member_gap_labels(star: Star) -> DataFrame:
    """Return each member's gap to the peer mean, with a below/at/above label and signed text."""
    cells = unpack(star.only_members(pack_tallies(star.valued_rows)))
    means = cells.groupBy(*CROSS_SECTION_KEY).agg(pooled_mean().alias("peer_mean"))
    gaps = star.with_summary(cells, means).withColumn(
        "gap", row_tally_mean() - F.col("peer_mean")
    )
    gap = F.col("gap")
    return star.with_indicator(gaps, "gap_unit").select(
        *SERIES_KEY,
        "year",
        "gap",
        label_by_sign(gap, "below", "at", "above").alias("side"),
        concat_text(signed(gap), " ", F.col("gap_unit")).alias("gap_text"),
    )


def gap_convergence(star: Star) -> DataFrame:
    """Classify whether each member ended the period closer to the peer mean than it started."""
    (start_year, end_year), gap = star.study.ends, F.col("gap")
    abs_gap_change = F.abs(value_in_year(end_year, gap)) - F.abs(
        value_in_year(start_year, gap)
    )
    return (
        compute_member_gaps(star.where(star.in_period))
        .groupBy(*SERIES_KEY)
        .agg(
            value_in_year(start_year, gap).alias(f"gap_{start_year}"),
            value_in_year(end_year, gap).alias(f"gap_{end_year}"),
            label_by_sign(abs_gap_change, "closer", "same", "further").alias("verdict"),
            classify_gap_signs(gap).alias("side"),
            F.min(F.struct(F.abs(gap), "year"))["year"].alias("closest_year"),
        )
        .where(F.col("verdict").isNotNull())
    )


def compare_baselines(star: Star, population: DataFrame) -> DataFrame:
    """Compare the unweighted mean, the population-weighted mean and the published aggregate."""
    positive_population = population.where(F.col("population") > 0)
    weights = pack(
        positive_population, ["country_code"], weight="max(population)"
    ).drop("filled_slots")
    weight = F.col("weight").cast("decimal(19,0)")
    weighted_total = F.sum(F.col("value") * weight).cast("double")
    means = (
        unpack(
            star.member_packs().join(weights, ["country_code", "span_start"], "left")
        )
        .groupBy(*CROSS_SECTION_KEY)
        .agg(
            F.count("*").alias("member_count"),
            F.avg("value").alias("unweighted_mean"),
            F.count("weight").alias("weighted_count"),
            (weighted_total / F.sum(weight).cast("double")).alias("weighted_mean"),
        )
    )
    published = star.values_of(star.study.aggregate, "published_value")
    return means.join(published, CROSS_SECTION_KEY, "left").withColumn(
        "published_minus_unweighted",
        F.col("published_value") - F.col("unweighted_mean"),
    )
