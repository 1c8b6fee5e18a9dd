"""Compute the report's key insights and generate their commentary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.numbers import headline_percent_change, value_in_year, score
from peerlens.functions.text import (
    label_by_sign,
    classify_gap_signs,
    ordinal,
    concat_text,
    signed,
)
from peerlens.operators import measures
from peerlens.primitives.grouping import top_per_group
from peerlens.primitives.joins import broadcast_if_small
from peerlens.schemas import CROSS_SECTION_KEY, SERIES_KEY
from peerlens.star import Star

LEADERS, LOOK_ALIKES = "leaders", "look_alikes"


def build_trend_insights(star: Star) -> DataFrame:
    """Compare the focus country with the peer mean per indicator: position, improvement and gap."""
    start_year, end_year = star.study.ends
    gap, focus, peers = (
        _anchor_year_aggregates(star, name)
        for name in ("gap", "focus_value", "peer_mean")
    )
    findings = (
        measures.compute_yearly_comparison(star.where(star.in_period))
        .groupBy("indicator_code")
        .agg(
            classify_gap_signs(F.col("gap")).alias("side"),
            gap[start_year].alias(f"gap_{start_year}"),
            gap[end_year].alias(f"gap_{end_year}"),
            _classify_gap_trend(gap[start_year], gap[end_year]).alias("gap_trend"),
            headline_percent_change(focus[start_year], focus[end_year]).alias(
                "focus_change"
            ),
            headline_percent_change(peers[start_year], peers[end_year]).alias(
                "peer_change"
            ),
            ((focus[start_year] > 0) & (peers[start_year] > 0)).alias("has_base"),
        )
        .where(F.col("has_base") & F.col("gap_trend").isNotNull())
    )
    change_score = score(F.col("focus_change") - F.col("peer_change"))
    return (
        star.only_directed(findings)
        .withColumn("faster", label_by_sign(change_score, "focus", "tie", "peers"))
        .withColumn("commentary", _format_trend_sentence(star))
        .drop("has_base", "direction")
    )


def _anchor_year_aggregates(star: Star, col_name: str) -> dict[int, Column]:
    """Return aggregate expressions for a column's start and end values, keyed by year."""
    return {year: value_in_year(year, F.col(col_name)) for year in star.study.ends}


def _classify_gap_trend(start_gap: Column, end_gap: Column) -> Column:
    return label_by_sign(
        F.abs(end_gap) - F.abs(start_gap), "narrowed", "same", "widened"
    )


def _map_finding_to_text(col_name: str, **text_by_value: str) -> Column:
    """Map each value of a finding column to its commentary text."""
    return F.coalesce(
        *(
            F.when(F.col(col_name) == value, text)
            for value, text in text_by_value.items()
        )
    )


def _format_trend_sentence(star: Star) -> Column:
    start_year, end_year = star.study.ends
    return concat_text(
        star.focus_label,
        _map_finding_to_text(
            "side",
            above=" stayed above",
            below=" stayed below",
            mixed=" met or crossed",
        ),
        f" the {star.study.group_label} average in {start_year}-{end_year}; it changed by ",
        signed(F.col("focus_change"), 1),
        "% against the average's ",
        signed(F.col("peer_change"), 1),
        _map_finding_to_text(
            "faster", focus="%, a better", peers="%, a worse", tie="%, an equal"
        ),
        " result, and the gap ",
        _map_finding_to_text(
            "gap_trend", widened="widened", narrowed="narrowed", same="kept its size"
        ),
        " from ",
        signed(F.col(f"gap_{start_year}")),
        " to ",
        signed(F.col(f"gap_{end_year}")),
        ".",
    )


def join_members_with_focus(star: Star, how: str = "inner") -> DataFrame:
    """Join member values of directed indicators to ``focus_value`` on indicator and year."""
    focus = star.values_of(star.study.focus, "focus_value")
    return star.only_directed(star.member_values).join(
        broadcast_if_small(focus), CROSS_SECTION_KEY, how
    )


def select_leaders_and_nearest(
    star: Star,
    members: DataFrame,
    top_n: int,
    group_keys: Sequence[str] = tuple(CROSS_SECTION_KEY),
) -> DataFrame:
    """Select each group's best members and the focus country's nearest peers, by ``subject``."""
    distance = F.when(~star.is_focus, F.abs(F.col("value") - F.col("focus_value")))
    sort_keys = F.create_map(
        F.lit(LEADERS), score(F.col("value")), F.lit(LOOK_ALIKES), distance
    )
    candidates = members.select(
        "*", F.explode(sort_keys).alias("subject", "order")
    ).dropna(subset="order")
    top_rows = top_per_group(
        candidates, [*group_keys, "subject"], ["order", "country_code"], top_n
    )
    return top_rows.drop("order")


def concat_codes_by_rank(condition: Column) -> Column:
    """Aggregate a small group's matching country codes into a comma-separated string, by rank."""
    entries = F.collect_list(F.when(condition, F.struct("place", "country_code")))
    return F.array_join(F.sort_array(entries)["country_code"], ",")


def build_ranking_insights(star: Star, top_n: int = 3) -> DataFrame:
    """Return the focus country's rank, its nearest peers and the leaders per indicator and year."""
    return _summarise_rankings(star, join_members_with_focus(star), top_n).drop(
        "others"
    )


def _summarise_rankings(star: Star, members: DataFrame, top_n: int) -> DataFrame:
    is_better = score(F.col("value") - F.col("focus_value")) < 0
    ranks = (
        members.groupBy(*CROSS_SECTION_KEY)
        .agg(
            (F.count_if(is_better) + 1).alias("focus_rank"),
            F.count_if(~star.is_focus).alias("others"),
        )
        .where(F.col("others") > 0)
    )
    is_leader = F.col("subject") == LEADERS
    leaders_mean = F.avg(F.when(is_leader, F.col("value")))
    top_summary = (
        select_leaders_and_nearest(star, members, top_n)
        .groupBy(*CROSS_SECTION_KEY)
        .agg(
            concat_codes_by_rank(is_leader).alias("leader_codes"),
            concat_codes_by_rank(~is_leader).alias("similar_codes"),
            (F.max("focus_value") - leaders_mean).alias("gap_to_leaders"),
        )
    )
    commentary = concat_text(
        star.focus_label,
        " ranks ",
        ordinal(F.col("focus_rank")),
        " of ",
        F.col("others") + 1,
        ", is closest to ",
        F.col("similar_codes"),
        " and differs by ",
        signed(F.col("gap_to_leaders")),
        " from the mean of the leaders ",
        F.col("leader_codes"),
        ".",
    )
    return ranks.join(top_summary, CROSS_SECTION_KEY).withColumn(
        "commentary", commentary
    )


def compute_rank_trend(star: Star, top_n: int = 3) -> DataFrame:
    """Compute the change in the focus country's rank and gap to the leaders per indicator.

    A country can improve over the period, even faster than the mean, without gaining rank or
    narrowing the gap. Only members with values in both the start and end years are ranked, so lost
    coverage cannot improve a rank. ``field_size`` includes the focus country.
    """
    start_year, end_year = star.study.ends
    rank = _anchor_year_aggregates(star, "focus_rank")
    gap = _anchor_year_aggregates(star, "gap_to_leaders")
    value_by_year = F.create_map(
        F.lit(start_year), "start_value", F.lit(end_year), "end_value"
    )
    values = star.member_endpoints.dropna().select(
        *SERIES_KEY, F.explode(value_by_year).alias("year", "value")
    )
    focus = star.where(F.col("year").isin(start_year, end_year)).values_of(
        star.study.focus, "focus_value"
    )
    members = star.only_directed(values).join(
        broadcast_if_small(focus), CROSS_SECTION_KEY
    )
    return (
        _summarise_rankings(star, members, top_n)
        .groupBy("indicator_code")
        .agg(
            (F.max("others") + 1).alias("field_size"),
            *(rank[year].alias(f"rank_{year}") for year in rank),
            (rank[start_year] - rank[end_year]).alias("places_gained"),
            *(gap[year].alias(f"gap_to_leaders_{year}") for year in gap),
            _classify_gap_trend(gap[start_year], gap[end_year]).alias("gap_trend"),
        )
        .where(F.col("places_gained").isNotNull())
    )
