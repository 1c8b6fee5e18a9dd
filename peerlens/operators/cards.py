"""Display fields for the report's cards: formatted values, arrows and colours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.numbers import headline_percent_change, value_in_year, score
from peerlens.functions.text import label_by_sign, fixed, ordinal, concat_text, signed
from peerlens.operators import measures
from peerlens.schemas import CROSS_SECTION_KEY
from peerlens.star import Star

# The report's traffic-light colours, arrows, and inclusive upper bounds of the first two rank bands.
GREEN, AMBER, RED = "#2E7D32", "#F39C12", "#C0392B"
DOWN, UP = "↓", "↑"
LOW_BAND_END, MIDDLE_BAND_END = 10, 20


def _build_yearly_comparison(star: Star) -> DataFrame:
    """Return the years with both a focus value and a peer mean, adding each one's period change."""

    def period_change(col_name: str) -> Column:
        endpoints = (value_in_year(year, F.col(col_name)) for year in star.study.ends)
        return headline_percent_change(
            *(value.over(Window.partitionBy("indicator_code")) for value in endpoints)
        )

    return (
        measures.compute_yearly_comparison(star)
        .withColumns(
            {
                "focus_change": period_change("focus_value"),
                "peer_change": period_change("peer_mean"),
            }
        )
        .where(F.col("gap").isNotNull())
    )


def _build_card(
    name: str, amount: Column, text: Column, change: Column, arrow_up: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("card"),
        amount.cast("decimal(17,7)").alias("amount"),
        F.when(amount.isNotNull(), text).alias("value_text"),
        change.alias("change_percent"),
        F.concat(fixed(F.abs(change), 1), F.lit("%")).alias("change_text"),
        F.when(arrow_up, UP).when(~arrow_up, DOWN).alias("arrow"),
        F.when(arrow_up, RED).when(~arrow_up, GREEN).alias("colour"),
    )


def build_comparison_cards(
    star: Star, comparison: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Explode each row of indicator values, gap and changes into focus, peers and gap cards.

    Colours follow the arrow (down is green). :func:`gap_status` uses the indicator's direction instead.
    """
    unit, gap = F.col("display_unit"), F.col("gap")

    def build_value_card(name: str, value: Column, change: Column) -> Column:
        return _build_card(
            name, value, concat_text(fixed(value), " ", unit), change, change >= 0
        )

    gap_unit = F.when(unit == "%", "p.p.").otherwise(unit)
    gap_text = concat_text(F.when(gap > 0, "+"), fixed(gap), " ", gap_unit)
    cards = F.array(
        build_value_card("focus", F.col("focus_value"), F.col("focus_change")),
        build_value_card("peers", F.col("peer_mean"), F.col("peer_change")),
        _build_card("gap", gap, gap_text, F.lit(None).cast("decimal(20,1)"), gap > 0),
    )
    return star.with_indicator(comparison, "display_unit").select(
        *key_cols, F.inline(cards)
    )


def kpi_cards(star: Star) -> DataFrame:
    """Return the display fields of :func:`build_comparison_cards` for every indicator and year."""
    cards = build_comparison_cards(
        star, _build_yearly_comparison(star), CROSS_SECTION_KEY
    )
    return cards.drop("amount", "change_percent")


def gap_status(star: Star) -> DataFrame:
    """Describe the focus country's gap, and label whether the gap and the trends are favourable.

    Being above the mean is good for a renewable share and bad for emissions, so the labels
    follow the indicator's direction, and are null where it has none.
    """
    gap = F.col("gap")
    average = f"{star.study.group_label} average"
    position = label_by_sign(
        gap, f"below {average}", f"at {average} level", f"above {average}"
    )

    def label_by_direction(col_name: str, *labels: str) -> Column:
        return F.when(
            F.col("direction").isNotNull(),
            label_by_sign(score(F.col(col_name)), *labels),
        )

    comparison = _build_yearly_comparison(star).join(
        star.directions, "indicator_code", "left"
    )
    return star.with_indicator(comparison, "gap_unit").select(
        *CROSS_SECTION_KEY,
        "gap",
        concat_text(signed(gap), " ", F.col("gap_unit")).alias("gap_text"),
        concat_text(star.focus_label, " ", position).alias("description"),
        label_by_direction("gap", "better", "level", "worse").alias("standing"),
        label_by_direction("focus_change", "improving", "flat", "worsening").alias(
            "focus_trend"
        ),
        label_by_direction("peer_change", "improving", "flat", "worsening").alias(
            "peer_trend"
        ),
    )


def rank_fields() -> dict[str, Column]:
    """Build text and colour columns from ``focus_rank`` and ``direction``; null without a rank."""
    rank = F.col("focus_rank")
    lower_is_better = F.col("direction") == "lower"
    colour = (
        F.when(rank <= LOW_BAND_END, F.when(lower_is_better, GREEN).otherwise(RED))
        .when(rank <= MIDDLE_BAND_END, AMBER)
        .when(rank.isNotNull(), F.when(lower_is_better, RED).otherwise(GREEN))
    )
    return {"rank_text": F.concat(ordinal(rank), F.lit(" lowest")), "colour": colour}


def rank_card(star: Star) -> DataFrame:
    """Return the focus country's ascending dense rank with its display text and colour."""
    ranks = star.with_indicator(measures.focus_rank(star), "direction")
    return ranks.withColumns(rank_fields()).drop("direction")
