"""Measures and captions for saved slicer selections of indicators, years and countries.

Testing every selection against every fact row would require a cross join. Instead, the fact table
is pre-aggregated, and each selection is exploded into a few probe rows that join to the totals by
key. A null key is a wildcard for "all": totals are also rolled up under it, so an unfiltered
selection uses the same lookup.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.numbers import value_in_year
from peerlens.functions.tallies import (
    TALLY_COLUMNS,
    mean_from_tally,
    pooled_mean,
    merge_tallies,
)
from peerlens.functions.text import ascii_upper, concat_text
from peerlens.operators.cards import build_comparison_cards
from peerlens.operators.measures import build_anchor_measures
from peerlens.primitives.cells import pack, unpack
from peerlens.primitives.grouping import alias_columns
from peerlens.primitives.joins import salted_join
from peerlens.schemas import CROSS_SECTION_KEY
from peerlens.star import Star

PLACEHOLDER_LABEL = "select indicator"

# Each entry is (label keywords, chart title prefix, ranking title hint).
# The first matching topic takes precedence.
TITLE_TOPICS = [
    (
        ("GHG", "EMISSIONS"),
        "GHG emissions per capita: ",
        " (↓ lower emissions = better)",
    ),
    (
        ("RENEWABLE", "ENERGY"),
        "Renewable energy share: ",
        " (↑ higher renewable share = better)",
    ),
]


def to_lookup_keys(codes_column: str) -> Column:
    """Convert a list filter to sorted, distinct lookup keys, or one null wildcard if unfiltered."""
    distinct_codes = F.sort_array(F.array_distinct(F.array_compact(codes_column)))
    return F.when(F.array_size(codes_column) > 0, distinct_codes).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def _explode_with_wildcard(name: str) -> Column:
    return F.explode(F.array(F.col(name), F.lit(None)))


def _in_year_range(totals: Column) -> Column:
    year = totals["year"]
    return year.between(F.coalesce("year_from", year), F.coalesce("year_to", year))


def _build_probes(selections: DataFrame, country_keys: Column) -> DataFrame:
    """Explode each selection into one probe row per requested country and indicator.

    A list containing only nulls still yields one probe, with ``can_match`` set to false.
    """
    indicator_keys = to_lookup_keys("indicator_codes")
    can_match = (F.array_size(country_keys) > 0) & (F.array_size(indicator_keys) > 0)
    return (
        selections.withColumn("can_match", can_match)
        .withColumn("wanted_indicator", F.explode_outer(indicator_keys))
        .withColumn("wanted_country", F.explode_outer(country_keys))
        .drop("indicator_codes", "country_codes")
    )


def _filter_requested_series(df: DataFrame, probes: DataFrame) -> DataFrame:
    """Filter to the series requested by at least one probe with an explicit country."""
    join_condition = (F.col("wanted_country") == F.col("country_code")) & (
        F.coalesce("wanted_indicator", "indicator_code") == F.col("indicator_code")
    )
    requested_keys = probes.select("wanted_country", "wanted_indicator").distinct()
    return df.join(requested_keys, join_condition, "left_semi")


def _join_yearly_totals(
    probes: DataFrame,
    country_rows: DataFrame,
    rollup_rows: DataFrame,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Left join probes to the yearly ``totals`` of the rows that match their filters.

    ``country_rows`` holds per-country rows, and ``rollup_rows`` the rollup across all countries.
    Many selections request the same few keys, so the join is salted to mitigate skew.
    """
    yearly_totals = (
        country_rows.unionByName(rollup_rows, allowMissingColumns=True)
        .withColumn("indicator_key", _explode_with_wildcard("indicator_code"))
        .groupBy("country_code", "indicator_key", "year")
        .agg(*alias_columns(totals))
    )

    def build_join_key(country: str, indicator: str) -> Column:
        return F.struct(
            F.col(country).alias("country"), F.col(indicator).alias("indicator")
        )

    totals_by_key = yearly_totals.groupBy(
        build_join_key("country_code", "indicator_key").alias("key")
    )
    totals_by_key = totals_by_key.agg(
        F.collect_list(F.struct("year", *totals)).alias("years")
    )
    keyed_probes = probes.withColumn(
        "key", build_join_key("wanted_country", "wanted_indicator")
    )
    totals_in_range = F.when(F.col("can_match"), F.filter("years", _in_year_range))
    return salted_join(keyed_probes, totals_by_key, ["key"], "left").select(
        *probes.columns, F.inline_outer(totals_in_range)
    )


def compute_selection_measures(star: Star, selections: DataFrame) -> DataFrame:
    """Compute the core measures for each selection. The focus value ignores the country filter."""
    for_focus = F.col("for_focus")
    is_member = F.col("is_member")
    selected_probes = _build_probes(selections, to_lookup_keys("country_codes"))
    focus_probes = _build_probes(selections, F.array(F.lit(star.study.focus)))
    probes = selected_probes.withColumn("for_focus", F.lit(False)).unionByName(
        focus_probes.withColumn("for_focus", F.lit(True))
    )
    rollup_rows = star.tallies.groupBy(*CROSS_SECTION_KEY, "is_member").agg(
        *merge_tallies()
    )
    totals = {name: F.sum(name) for name in TALLY_COLUMNS}
    member_totals = {
        f"member_{name}": F.sum(F.when(is_member, F.col(name)))
        for name in TALLY_COLUMNS
    }
    peer_mean = mean_from_tally(
        *(F.sum(F.when(~for_focus, F.col(name))) for name in member_totals)
    )
    focus_value = F.col("focus_value")
    return (
        _join_yearly_totals(
            probes,
            _filter_requested_series(star.tallies, probes),
            rollup_rows,
            totals | member_totals,
        )
        .groupBy("selection_id")
        .agg(
            pooled_mean(~for_focus).alias("selected_value"),
            peer_mean.alias("peer_mean"),
            pooled_mean(for_focus).alias("focus_value"),
        )
        .withColumn("gap", focus_value - F.col("peer_mean"))
        .withColumn("distance", F.abs(F.col("selected_value") - focus_value))
    )


def compute_selection_anchor_change(star: Star, selections: DataFrame) -> DataFrame:
    """Compute each selection's focus value and member mean in the period's first and last years.

    These anchor years override the selection's year filter, so the cards show the same change
    regardless of which years are selected.
    """
    first_year, last_year = star.study.ends
    year = F.col("year")
    anchor_selections = selections.withColumn(
        "year", F.explode(F.lit([first_year, last_year]))
    ).withColumns(
        {
            "selection_id": F.struct("selection_id", "year"),
            "year_from": year,
            "year_to": year,
        }
    )
    measures = compute_selection_measures(
        star.where(year.isin(first_year, last_year)), anchor_selections.drop("year")
    )
    means = {"focus": F.col("focus_value"), "peer": F.col("peer_mean")}
    return (
        measures.select("selection_id.*", *means.values())
        .groupBy("selection_id")
        .agg(
            *alias_columns(
                build_anchor_measures(
                    star,
                    lambda subject, anchor_year: value_in_year(
                        anchor_year, means[subject]
                    ),
                )
            )
        )
    )


def get_selected_indicator(star: Star, selections: DataFrame) -> DataFrame:
    """Return the single indicator in each selection's matching rows, or null if none or several."""
    min_max_aggs = {"first": F.min("indicator_code"), "last": F.max("indicator_code")}
    single_indicator = F.when(F.min("first") == F.max("last"), F.min("first"))
    rollup_rows = star.fact.select(*CROSS_SECTION_KEY).distinct()
    probes = _build_probes(selections, to_lookup_keys("country_codes"))
    joined = _join_yearly_totals(
        probes,
        unpack(_filter_requested_series(pack(star.fact), probes)),
        rollup_rows,
        min_max_aggs,
    )
    return joined.groupBy("selection_id").agg(single_indicator.alias("indicator_code"))


def build_selection_kpi_cards(star: Star, selections: DataFrame) -> DataFrame:
    """Build the three KPI cards for each selection, showing a unit if exactly one indicator matches."""
    measures = (
        compute_selection_measures(star, selections)
        .join(compute_selection_anchor_change(star, selections), "selection_id")
        .join(get_selected_indicator(star, selections), "selection_id")
    )
    return build_comparison_cards(star, measures, ["selection_id"])


def _format_indicator_label() -> Column:
    return F.coalesce(
        F.replace("indicator_label", F.lit('"')), F.lit(PLACEHOLDER_LABEL)
    )


def build_selection_subtitles(star: Star, selections: DataFrame) -> DataFrame:
    """Build the unit, direction text and subtitle for each selection."""
    direction = F.col("direction")
    unit = F.col("display_unit")
    hint = F.when(
        direction.isin("lower", "higher"), concat_text(direction, " value = better")
    )
    subtitle = concat_text(
        "Selected indicator: ",
        _format_indicator_label(),
        " | Unit: ",
        unit,
        " | ",
        hint,
    )
    selected_indicators = get_selected_indicator(star, selections)
    return star.with_indicator(
        selected_indicators, "indicator_label", "display_unit", "direction"
    ).select(
        "selection_id",
        "indicator_code",
        unit.alias("unit"),
        hint.alias("direction_text"),
        subtitle.alias("subtitle"),
    )


def build_selection_titles(star: Star, selections: DataFrame) -> DataFrame:
    """Build the trend chart and ranking titles from keywords in the selected indicator's label."""
    study = star.study
    label = ascii_upper(_format_indicator_label())
    prefixes, hints = [], []
    for keywords, prefix, hint in TITLE_TOPICS:
        has_keyword = label.rlike("|".join(keywords))
        prefixes.append(F.when(has_keyword, prefix))
        hints.append(F.when(has_keyword, hint))
    title_suffix = f" vs {study.group_label} ({study.base_year}-{study.end_year})"
    return star.with_indicator(
        get_selected_indicator(star, selections), "indicator_label"
    ).select(
        "selection_id",
        concat_text(F.coalesce(*prefixes), star.focus_name, title_suffix).alias(
            "chart_title"
        ),
        concat_text(f"{study.group_label} Country Ranking", F.coalesce(*hints)).alias(
            "ranking_title"
        ),
    )
