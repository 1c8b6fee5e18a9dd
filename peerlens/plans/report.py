"""Jobs that build the metrics, KPI cards, titles and commentary for the report pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import (
    cards,
    commentary,
    gaps,
    insights,
    measures,
    scopes,
    selections,
)
from peerlens.sources.inputs import read_star, read_table
from peerlens.sources.warehouse import Warehouse
from peerlens.study import DEFAULT_STUDY, Study


def overview_page(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the focus value, member mean and gap, per year and across all years."""
    overview_df = measures.build_overview_page(read_star(spark, data_dir, study))
    return Warehouse(spark, out_dir).publish("overview_page", overview_df)


def ranking_page(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish each member's value, dense rank, sort key and similarity to the focus country."""
    ranking_df = measures.ranking_page(read_star(spark, data_dir, study))
    return Warehouse(spark, out_dir).publish("ranking_page", ranking_df)


def anchor_year_change(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the focus value and member mean for the first and last year, with their changes."""
    return measures.compute_anchor_year_change(read_star(spark, data_dir, study))


def kpi_cards(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the text, arrows and colours for the focus, peer and gap KPI cards."""
    return cards.kpi_cards(read_star(spark, data_dir, study))


def focus_gap_status(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Label the focus country's gap and classify it by the indicator's preferred direction."""
    return cards.gap_status(read_star(spark, data_dir, study))


def rank_card(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the card showing the focus country's rank among members."""
    return cards.rank_card(read_star(spark, data_dir, study))


def member_gap_labels(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Label each member's gap to the member mean, so any member can be the focus country."""
    return gaps.member_gap_labels(read_star(spark, data_dir, study))


def selection_measures(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the selected value, member mean, focus value and gap for each saved selection."""
    selections_df = read_table(spark, data_dir, "report_selections")
    return selections.compute_selection_measures(
        read_star(spark, data_dir, study), selections_df
    )


def selection_anchor_change(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute first-to-last-year KPI changes per saved selection, ignoring its year filter."""
    selections_df = read_table(spark, data_dir, "report_selections")
    return selections.compute_selection_anchor_change(
        read_star(spark, data_dir, study), selections_df
    )


def selection_focus_rank(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank the focus country among the members for each saved selection."""
    selections_df = read_table(spark, data_dir, "report_selections")
    return scopes.selection_focus_rank(read_star(spark, data_dir, study), selections_df)


def selection_kpi_cards(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the focus, peer and gap cards per saved selection, with or without its year filter."""
    selections_df = read_table(spark, data_dir, "report_selections")
    return selections.build_selection_kpi_cards(
        read_star(spark, data_dir, study), selections_df
    )


def selection_ranking_insights(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the rank card, top performers and similar countries for each saved selection."""
    selections_df = read_table(spark, data_dir, "report_selections")
    return scopes.selection_ranking_insights(
        read_star(spark, data_dir, study), selections_df
    )


def selection_subtitles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a subtitle with the unit and preferred direction for each saved selection."""
    selections_df = read_table(spark, data_dir, "report_selections")
    return selections.build_selection_subtitles(
        read_star(spark, data_dir), selections_df
    )


def selection_titles(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the trend chart and ranking titles for each saved selection."""
    selections_df = read_table(spark, data_dir, "report_selections")
    return selections.build_selection_titles(
        read_star(spark, data_dir, study), selections_df
    )


def trend_insights(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report whether the focus country crossed the mean, kept pace with it and narrowed the gap."""
    return insights.build_trend_insights(read_star(spark, data_dir, study))


def ranking_insights(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report the focus country's rank, similar countries, top performers and its gap to them."""
    return insights.build_ranking_insights(read_star(spark, data_dir, study))


def focus_standing_trend(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report whether the focus country's rank improved and its gap to top performers narrowed."""
    return insights.compute_rank_trend(read_star(spark, data_dir, study))


def report_commentary(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Generate commentary on the focus country, similar countries and top performers."""
    return commentary.build_report_commentary(read_star(spark, data_dir, study))
