"""Tests for reports filtered by saved selections, on data small enough to verify by hand."""

from __future__ import annotations

import pytest

from peerlens.operators.cards import DOWN, GREEN, RED, UP
from peerlens.plans import report
from tests.support import HEADLINE_DIMENSION, collect_by_key, write_tables

ALL, GHG, GHG_2024, LISTED, ONLY_CZ, REVERSED, ONLY_NULL, REN = range(8)

SELECTIONS = [
    (ALL, [], None, None, []),
    (GHG, ["GHG_PC", "GHG_PC", None, "ghg_pc"], None, None, None),
    (GHG_2024, ["GHG_PC"], 2024, None, None),
    (LISTED, ["GHG_PC"], 2024, 2024, ["BE", "BE", "NO", "pl"]),
    (ONLY_CZ, None, 2013, 2013, ["CZ"]),
    (REVERSED, ["GHG_PC"], 2024, 2013, None),
    (ONLY_NULL, [None], None, None, None),
    (REN, ["REN_SHARE"], None, None, None),
]

# In 2024 Poland has a duplicate key and Austria ties with Czechia. Norway is not a member.
VALUES = {
    ("GHG_PC", 2013): [("PL", 10), ("AT", 6), ("BE", 8)],
    ("GHG_PC", 2024): [
        ("PL", 7),
        ("PL", 9),
        ("AT", 4),
        ("CZ", 4),
        ("BE", 12),
        ("NO", 2),
    ],
    ("REN_SHARE", 2013): [("CZ", None)],
    ("REN_SHARE", 2024): [("PL", 20), ("AT", 60)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("selections"),
        fact_indicator_value=[
            (country, year, indicator, value)
            for (indicator, year), observations in VALUES.items()
            for country, value in observations
        ],
        dim_country=[
            ("PL", "Poland", 1, 0),
            *((code, None, 1, 0) for code in ("AT", "BE", "CZ")),
        ],
        dim_indicator=HEADLINE_DIMENSION,
        report_selections=SELECTIONS,
    )


def test_means_are_row_weighted_and_focus_ignores_country_filter(spark, data_dir):
    result = report.selection_measures(spark, data_dir)
    assert collect_by_key(
        result, "selection_id", "selected_value", "peer_mean", "focus_value"
    ) == {
        ALL: (12.9090909, 14, 11.5),
        GHG: (6.8888889, 7.5, 8.6666667),
        GHG_2024: (6.3333333, 7.2, 8),
        LISTED: (7, 12, 8),
        ONLY_CZ: (None, None, 10),
        REVERSED: (None, None, None),
        ONLY_NULL: (None, None, None),
        REN: (40, 40, 20),
    }


def test_focus_rank_is_dense_and_excludes_non_members(spark, data_dir):
    result = report.selection_focus_rank(spark, data_dir)
    assert collect_by_key(result, "selection_id", "focus_rank", "member_count") == {
        ALL: (3, 4),
        GHG: (3, 4),
        GHG_2024: (2, 4),
        LISTED: (2, 4),
        ONLY_CZ: (3, 3),
        REVERSED: (None, 0),
        ONLY_NULL: (None, 0),
        REN: (1, 2),
    }


def test_anchor_change_ignores_year_filter(spark, data_dir):
    result = report.selection_anchor_change(spark, data_dir)
    changes = collect_by_key(result, "selection_id", "focus_change", "peer_change")
    assert changes[GHG] == changes[GHG_2024] == changes[REVERSED] == (-20, -10)
    assert (changes[LISTED], changes[REN]) == ((-20, 50), (0, 0))


def test_each_selection_has_three_kpi_cards(spark, data_dir):
    result = report.selection_kpi_cards(spark, data_dir)
    actual = collect_by_key(
        result, ["selection_id", "card"], "value_text", "change_text", "arrow", "colour"
    )
    expected = {
        (GHG, "focus"): ("8.67 t", "20.0%", DOWN, GREEN),
        (GHG, "gap"): ("+1.17 t", None, UP, RED),
        (LISTED, "peers"): ("12.00 t", "50.0%", UP, RED),
        (REN, "focus"): ("20.00 %", "0.0%", UP, RED),
        (REN, "gap"): ("-20.00 p.p.", None, DOWN, GREEN),
        (ALL, "peers"): ("14.00 ", "107.1%", UP, RED),
        (ONLY_CZ, "focus"): ("10.00 %", "20.0%", UP, RED),
        (REVERSED, "focus"): (None, "20.0%", DOWN, GREEN),
        (REVERSED, "gap"): (None, None, None, None),
    }
    assert len(actual) == 3 * len(SELECTIONS)
    assert {key: actual[key] for key in expected} == expected


def test_country_filter_applies_to_ranking_lists_but_not_focus_rank(spark, data_dir):
    result = report.selection_ranking_insights(spark, data_dir)
    assert collect_by_key(result, *result.columns) == {
        ALL: (
            "3rd lowest",
            RED,
            "AT,PL,BE",
            "BE,CZ,AT",
            pytest.approx(1150 / 14.9444444),
        ),
        GHG: (
            "3rd lowest",
            GREEN,
            "CZ,AT,PL",
            "BE,AT,CZ",
            pytest.approx(866.66667 / 5.8888889),
        ),
        GHG_2024: ("2nd lowest", GREEN, "AT,CZ,PL", "AT,BE,CZ", pytest.approx(150)),
        LISTED: ("2nd lowest", GREEN, "BE", "BE", pytest.approx(800 / 12)),
        ONLY_CZ: ("3rd lowest", RED, None, None, None),
        REVERSED: (None,) * 5,
        ONLY_NULL: (None,) * 5,
        REN: ("1st lowest", RED, "AT,PL", "AT", 50),
    }


def test_row_with_null_value_still_selects_its_indicator(spark, data_dir):
    subtitles = collect_by_key(
        report.selection_subtitles(spark, data_dir), "selection_id", "subtitle"
    )
    assert subtitles[GHG] == "Selected indicator: GHG | Unit: t | lower value = better"
    assert (
        subtitles[ONLY_CZ]
        == "Selected indicator: Renewable | Unit: % | higher value = better"
    )
    assert subtitles[ALL] == "Selected indicator: select indicator | Unit:  | "
    titles = collect_by_key(
        report.selection_titles(spark, data_dir), "selection_id", "chart_title"
    )
    assert titles[ONLY_CZ] == "Renewable energy share: Poland vs EU-27 (2013-2024)"
    assert titles[ALL] == titles[REVERSED] == "Poland vs EU-27 (2013-2024)"


def test_overview_counts_distinct_members_and_averages_all_their_rows(spark, data_dir):
    page_df = report.overview_page(spark, data_dir)
    actual = collect_by_key(
        page_df,
        ["indicator_code", "period"],
        "focus_value",
        "peer_mean",
        "member_count",
    )
    assert actual["GHG_PC", "2024"] == (8, 7.2, 4)
    assert actual["GHG_PC", "all"] == (8.6666667, 7.5, 4)
    assert actual["REN_SHARE", "2013"] == (None, None, 0)
