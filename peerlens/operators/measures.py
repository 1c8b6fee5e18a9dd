"""Report measures and the pages built from them.

A measure is an aggregate over fact rows. The grouping keys act as the report's slicers, so
one definition serves a single year, a whole indicator or a grand total. Means are always computed
over rows, never as an average of averages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.numbers import headline_percent_change, score
from peerlens.functions.tallies import (
    TALLY_COLUMNS,
    row_tally_mean,
    pooled_mean,
    merge_tallies,
)
from peerlens.primitives.cells import pack_tallies, span_sum, unpack
from peerlens.primitives.grouping import alias_columns
from peerlens.primitives.joins import broadcast_if_small
from peerlens.primitives.ordering import with_rank_stats
from peerlens.schemas import CROSS_SECTION_KEY, SERIES_KEY
from peerlens.star import Star

ALL_YEARS = "all"
PERIOD_KEY = ["indicator_code", "period"]


def _build_comparison_measures(star: Star) -> dict[str, Column]:
    focus_mean = pooled_mean(star.is_focus)
    peer_mean = pooled_mean(F.col("is_member"))
    return {
        "focus_value": focus_mean,
        "peer_mean": peer_mean,
        "gap": focus_mean - peer_mean,
    }


def build_anchor_measures(
    star: Star, mean_fn: Callable[[str, int], Column]
) -> dict[str, Column]:
    """Build the 'focus' and 'peer' means for the start and end years, and their percent changes."""
    start_year, end_year = star.study.ends
    levels, changes = {}, {}
    for subject in ("focus", "peer"):
        start_mean = mean_fn(subject, start_year)
        end_mean = mean_fn(subject, end_year)
        levels |= {
            f"{subject}_{start_year}": start_mean,
            f"{subject}_{end_year}": end_mean,
        }
        changes[f"{subject}_change"] = headline_percent_change(start_mean, end_mean)
    return levels | changes


def _build_pooled_anchor_measures(star: Star) -> dict[str, Column]:
    filters = {"focus": star.is_focus, "peer": F.col("is_member")}
    return build_anchor_measures(
        star,
        lambda subject, year: pooled_mean(filters[subject] & (F.col("year") == year)),
    )


def build_measure_catalogue(star: Star) -> dict[str, Column]:
    """Map each measure name to its aggregate expression over ``star.tallies``."""
    return {
        "selected_value": pooled_mean(),
        **_build_comparison_measures(star),
        **_build_pooled_anchor_measures(star),
    }


def evaluate_measures(
    star: Star, group_keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Evaluate the named measures from :func:`build_measure_catalogue` per group, in one pass."""
    measures = build_measure_catalogue(star)
    if unknown := [name for name in names if name not in measures]:
        raise ValueError(f"unknown measures {unknown}; choose from {sorted(measures)}")
    return star.tallies.groupBy(*group_keys).agg(
        *(measures[name].alias(name) for name in names)
    )


def compute_yearly_comparison(star: Star) -> DataFrame:
    """Compute the focus country's mean, the peer mean and their gap per indicator and year."""
    return star.tallies.groupBy(*CROSS_SECTION_KEY).agg(
        *alias_columns(_build_comparison_measures(star))
    )


def compute_anchor_year_change(star: Star) -> DataFrame:
    """Compute the focus and peer means for the start and end years, and their percent changes."""
    return star.tallies.groupBy("indicator_code").agg(
        *alias_columns(_build_pooled_anchor_measures(star))
    )


def _compute_country_means(star: Star, fact: DataFrame) -> DataFrame:
    """Compute each country's tally and mean (``country_value``) per year and across all years."""
    packed = star.with_membership(pack_tallies(fact))
    yearly = (
        unpack(packed).withColumn("period", F.col("year").cast("string")).drop("year")
    )
    # Read the same columns as the yearly branch so that both share one scan and one shuffle.
    span_totals = packed.where("filled_slots != 0").withColumns(
        {name: span_sum(name) for name in TALLY_COLUMNS}
    )
    overall = span_totals.groupBy(*SERIES_KEY, "is_member").agg(*merge_tallies())
    periods = yearly.unionByName(overall.withColumn("period", F.lit(ALL_YEARS)))
    return periods.withColumn("country_value", row_tally_mean())


def _compute_focus_means(star: Star) -> DataFrame:
    periods = F.array(F.col("year").cast("string"), F.lit(ALL_YEARS))
    rows = star.valued_rows.where(star.is_focus).withColumn(
        "period", F.explode(periods)
    )
    return broadcast_if_small(
        rows.groupBy(*PERIOD_KEY).agg(F.avg("value").alias("focus_value"))
    )


def build_overview_page(star: Star) -> DataFrame:
    """Return the focus value, peer mean, gap and reporting member count, per year and overall."""
    country_means = _compute_country_means(star, star.keyed_rows)
    return country_means.groupBy(*PERIOD_KEY).agg(
        *alias_columns(_build_comparison_measures(star)),
        F.count_if(F.col("is_member") & (F.col("count") > 0)).alias("member_count"),
    )


def ranking_page(star: Star) -> DataFrame:
    """Return each member's value, ascending dense rank, sort key and distance to the focus."""
    value = F.col("country_value")
    members = _compute_country_means(star, star.valued_rows).where("is_member")
    members = members.select(*PERIOD_KEY, "country_code", value)
    ranked = with_rank_stats(members, PERIOD_KEY, value, star.member_count)
    with_focus = ranked.join(_compute_focus_means(star), PERIOD_KEY, "left")
    distance = F.abs(value - F.col("focus_value"))
    return star.with_indicator(with_focus, "direction").select(
        *PERIOD_KEY,
        "country_code",
        "country_value",
        (F.col("values_ahead") + 1).alias("value_rank"),
        (-score(value)).alias("sort_value"),
        distance.alias("distance"),
        (-distance).alias("similarity"),
    )


def dense_rank_of(target: Column, value: Column) -> Column:
    """Return an aggregate expression for the ascending dense rank of ``target`` in its group."""
    return F.count_distinct(F.when(value < target, value)) + 1


def focus_rank(star: Star, missing_as_zero: bool = False) -> DataFrame:
    """Compute the focus country's ascending dense rank among members by counting, without a sort.

    Members without a value are excluded, or ranked as zero if ``missing_as_zero`` is set.
    """
    member_value = F.when(F.col("is_member"), F.col("country_value"))
    focus_value = F.col("focus_value")
    ranks = (
        _compute_country_means(star, star.valued_rows)
        .join(_compute_focus_means(star), PERIOD_KEY)
        .groupBy(*PERIOD_KEY, "focus_value")
        .agg(
            dense_rank_of(focus_value, member_value).alias("focus_rank"),
            F.count(member_value).alias("member_count"),
            F.count_if(member_value == 0).alias("zero_count"),
        )
    )
    if missing_as_zero:
        has_missing = F.col("member_count") < star.member_count
        shifts_rank = has_missing & (F.col("zero_count") == 0) & (focus_value > 0)
        ranks = ranks.withColumn(
            "focus_rank", F.col("focus_rank") + shifts_rank.cast("long")
        )
    return ranks.select(*PERIOD_KEY, "focus_rank", "member_count")
