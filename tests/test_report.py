"""Test measures, KPI cards and commentary on synthetic data small enough to verify by hand."""

from __future__ import annotations

from statistics import mean, stdev

import pytest

from peerlens.operators import cards, commentary, insights, measures
from peerlens.plans import report
from tests.support import (
    run_reference_query,
    collect_by_key,
    make_fact_rows,
    make_star_schema,
)

EMISSIONS = {"PL": [10, 9], "AT": [8, 4], "BE": [9, 8], "CZ": [5, 3], "DE": [13, 6]}
RENEWABLES = {
    "PL": [10, 16],
    "AT": [30, 40],
    "BE": [8, 18],
    "CZ": [40, 50],
    "DE": [12, 26],
}


@pytest.fixture(scope="module")
def star(spark):
    fact = make_fact_rows(EMISSIONS) + make_fact_rows(RENEWABLES, "REN_SHARE")
    return make_star_schema(spark, fact, end_year=2014)


def test_grand_total_averages_rows_not_yearly_means(spark):
    star = make_star_schema(spark, make_fact_rows({"PL": [1, 10], "AT": [1, None]}))
    by_year = measures.evaluate_measures(star, ["year"], ["peer_mean"])
    assert collect_by_key(by_year, "year", "peer_mean") == {2013: 1, 2014: 10}
    assert measures.evaluate_measures(
        star, [], ["focus_value", "peer_mean", "gap"]
    ).first() == (5.5, 4, 1.5)


def test_evaluate_measures_rejects_unknown_measure(star):
    with pytest.raises(ValueError, match="median"):
        measures.evaluate_measures(star, ["year"], ["median"])


def test_kpi_card_colour_matches_arrow_direction(star):
    latest = cards.kpi_cards(star).where("indicator_code = 'REN_SHARE' AND year = 2014")
    assert collect_by_key(
        latest, "card", "value_text", "change_text", "arrow", "colour"
    ) == {
        "focus": ("16.00 %", "60.0%", cards.UP, cards.RED),
        "peers": ("30.00 %", "50.0%", cards.UP, cards.RED),
        "gap": ("-14.00 p.p.", None, cards.DOWN, cards.GREEN),
    }


def test_gap_status_respects_indicator_direction(star):
    latest = cards.gap_status(star).where("year = 2014")
    assert collect_by_key(
        latest, "indicator_code", "description", "standing", "focus_trend"
    ) == {
        "GHG_PC": ("PL above EU-27 average", "worse", "improving"),
        "REN_SHARE": ("PL below EU-27 average", "worse", "improving"),
    }


def test_rank_bands_end_at_ten_and_twenty(spark):
    peers = {f"C{i}": [i] * 4 for i in range(1, 25)}
    fact = make_fact_rows({**peers, "PL": [10, 11, 20, 21]})
    ranks = cards.rank_card(make_star_schema(spark, fact)).where("period != 'all'")
    assert collect_by_key(ranks, "rank_text", "colour") == {
        "10th lowest": cards.GREEN,
        "11th lowest": cards.AMBER,
        "20th lowest": cards.AMBER,
        "21st lowest": cards.RED,
    }


@pytest.mark.parametrize(
    ("missing_as_zero", "expected"), [(False, [2, 2, 3]), (True, [3, 2, 3])]
)
def test_focus_rank_optionally_treats_missing_values_as_zero(
    spark, missing_as_zero, expected
):
    star = make_star_schema(
        spark, make_fact_rows({"PL": [5, 5, 5], "AT": [3, 0, 3], "BE": [None, None, 4]})
    )
    ranks = collect_by_key(
        measures.focus_rank(star, missing_as_zero), "period", "focus_rank"
    )
    assert [ranks[year] for year in ("2013", "2014", "2015")] == expected


def test_trend_commentary_reports_change_and_gap(star):
    assert collect_by_key(
        insights.build_trend_insights(star), "indicator_code", "commentary"
    )["GHG_PC"] == (
        "PL stayed above the EU-27 average in 2013-2014; it changed by -10.0% against the "
        "average's -33.3%, a worse result, and the gap widened from +1.00 to +3.00."
    )


def test_ranking_commentary_reports_rank_closest_peers_and_leaders(star):
    texts = collect_by_key(
        insights.build_ranking_insights(star), ["indicator_code", "year"], "commentary"
    )
    assert texts["GHG_PC", 2014] == (
        "PL ranks 5th of 5, is closest to BE,DE,AT and differs by +4.67 from the mean of the "
        "leaders CZ,AT,DE."
    )


def test_rank_and_gap_can_worsen_despite_faster_growth_than_peer_mean(star):
    assert (
        collect_by_key(insights.build_trend_insights(star), "indicator_code", "faster")[
            "REN_SHARE"
        ]
        == "focus"
    )
    rank_trends = collect_by_key(
        insights.compute_rank_trend(star),
        "indicator_code",
        "places_gained",
        "gap_trend",
    )
    assert rank_trends["REN_SHARE"] == (-1, "widened")


def test_rank_trend_excludes_members_that_stop_reporting(spark):
    fact = make_fact_rows(
        {"PL": [5, 5], "AT": [1], "BE": [2], "CZ": [3, 3], "DE": [9, 9]}
    )
    trend = insights.compute_rank_trend(
        make_star_schema(spark, fact, end_year=2014)
    ).first()
    assert (trend.field_size, trend.rank_2013, trend.places_gained) == (3, 2, 0)


def test_commentary_reports_smaller_rise_as_worsening_and_handles_missing_focus_value(
    spark,
):
    fact = make_fact_rows({"PL": [10, 11], "AT": [10, 15]})
    fact += make_fact_rows({"PL": [1], "AT": [2, 3]}, "REN_SHARE")
    result = commentary.build_report_commentary(
        make_star_schema(spark, fact, end_year=2014)
    )
    texts = collect_by_key(result, ["indicator_code", "subject"], "commentary")
    assert (
        "it worsened by 1.00 while the average worsened by 3.00"
        in texts["GHG_PC", "focus"]
    )
    assert [subject for code, subject in texts if code == "REN_SHARE"] == ["leaders"]


def test_commentary_decomposes_gap_and_names_related_indicator(star):
    texts = collect_by_key(
        commentary.build_report_commentary(star),
        ["indicator_code", "subject"],
        "commentary",
    )
    assert len(texts) == 6
    assert texts["GHG_PC", "focus"] == (
        "PL stands at 9.00 t in 2014, worse than the EU-27 average (+3.00). The pace weighs "
        "most: +1.00 of the gap dates from 2013 and +2.00 has come since, as it improved by 1.00 "
        "while the average improved by 3.00. This goes together with a position 0.96 standard "
        "deviations worse than average in Renewables."
    )


@pytest.mark.parametrize("folder", ["small_sample_dir", "awkward_dir", "empty_dir"])
def test_focus_commentary_metrics_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = run_reference_query(data_dir, "SELECT * FROM directed_values")

    def get_member_values(indicator, year):
        return {row[0]: float(row[3]) for row in rows if row[1:3] == (year, indicator)}

    def compute_gap(indicator, year):
        values = get_member_values(indicator, year)
        return values["PL"] - mean(values.values()) if "PL" in values else None

    focus_rows = (
        report.report_commentary(spark, data_dir).where("subject = 'focus'").collect()
    )
    assert {row.indicator_code for row in focus_rows} == {
        r[2] for r in rows if r[:2] == ("PL", 2024)
    }
    for row in focus_rows:
        for reported_gap, year in ((row.gap, 2024), (row.inherited_gap, 2013)):
            actual = None if reported_gap is None else float(reported_gap)
            assert actual == pytest.approx(
                compute_gap(row.indicator_code, year), abs=1e-6
            )
        if (related := row.related_indicator) is not None:
            z_score = compute_gap(related, 2024) / stdev(
                get_member_values(related, 2024).values()
            )
            assert abs(row.related_lead) == pytest.approx(abs(z_score), abs=0.0051)
