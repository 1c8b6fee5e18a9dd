"""Tests for the standard views, on a synthetic fact table small enough to verify by hand."""

from __future__ import annotations

import pytest

from peerlens import Study
from peerlens.operators import gaps, trends
from peerlens.operators.views import VIEWS
from peerlens.plans import views
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    make_fact_rows,
    make_star_schema,
)

SERIES = {
    "PL": [10, 8, 5],
    "TWIN": [10, 8, 5],
    "LATE": [None, 4, 6],
    "ZERO": [0, 4, 6],
    "HOLE": [8, ..., 8],
    "ONCE": [7],
    "EU27_2020": [9, 7, 6],
}


@pytest.fixture(scope="module")
def star(spark):
    return make_star_schema(spark, make_fact_rows(SERIES))


def test_aggregate_is_used_as_baseline_but_excluded_from_peer_mean(star):
    gaps_to_mean = collect_by_key(
        gaps.focus_gap_to_peer_mean(star), "year", "peer_mean", "gap"
    )
    assert gaps_to_mean == {2013: (7, 3), 2014: (6, 2), 2015: (6, -1)}
    assert collect_by_key(gaps.compute_focus_gap_to_aggregate(star), "year", "gap") == {
        2013: 1,
        2014: 1,
        2015: -1,
    }


def test_yoy_change_skips_missing_years_but_not_null_values(star):
    changes = collect_by_key(
        trends.yoy_change(star), ["country_code", "year"], "yoy_change"
    )
    assert [changes["PL", year] for year in (2013, 2014, 2015)] == [None, -2, -3]
    assert changes["HOLE", 2015] == 0
    assert changes["LATE", 2014] is None


def test_change_over_period_can_skip_null_endpoints(star):
    def collect_changes(**options):
        result = trends.change_over_period(star, **options)
        return collect_by_key(
            result, "country_code", "first_year", "absolute_change", "percent_change"
        )

    default_changes = collect_changes()
    assert default_changes["PL"] == (2013, -5, -50)
    assert default_changes["ZERO"] == (2013, 6, None)
    assert default_changes["LATE"] == (2013, None, None)
    assert collect_changes(skip_missing=True) == {
        **default_changes,
        "LATE": (2014, 2, 50),
    }


def test_cagr_requires_two_years_and_positive_start_value(star):
    rates = collect_by_key(trends.cagr(star), "country_code", "cagr_percent")
    assert rates == {
        "PL": -29.29,
        "TWIN": -29.29,
        "LATE": 50,
        "HOLE": 0,
        "EU27_2020": -18.35,
    }


def test_trend_index_excludes_series_with_null_or_zero_base(star):
    index = collect_by_key(
        trends.trend_index(star), ["country_code", "year"], "trend_index_2013_100"
    )
    assert [index["PL", year] for year in (2013, 2014, 2015)] == [100, 80, 50]
    assert {country for country, _ in index} == SERIES.keys() - {"LATE", "ZERO"}


def test_custom_study_overrides_focus_peers_and_base_year(spark):
    study_options = {
        "focus": "LATE",
        "base_year": 2014,
        "member_rule": "country_code IN ('PL', 'HOLE')",
    }
    star = make_star_schema(spark, make_fact_rows(SERIES), **study_options)
    gaps_to_mean = collect_by_key(gaps.focus_gap_to_peer_mean(star), "year", "gap")
    assert gaps_to_mean == {2013: None, 2014: -4, 2015: -0.5}
    index = collect_by_key(
        trends.trend_index(star), ["country_code", "year"], "trend_index_2014_100"
    )
    assert index["LATE", 2015] == 150


def test_base_year_must_precede_end_year():
    with pytest.raises(ValueError, match="must precede"):
        Study(base_year=2024, end_year=2013)


def test_republishing_replaces_views(spark, awkward_dir, empty_dir):
    views.publish_views(spark, awkward_dir)
    assert (
        spark.sql("SELECT * FROM cagr").count()
        == views.cagr(spark, awkward_dir).count()
        > 0
    )
    views.publish_views(spark, empty_dir)
    assert spark.sql("SELECT * FROM cagr").count() == 0


def test_stored_views_match_reference_sql(spark, awkward_dir, warehouse):
    counts_df = views.publish_views(spark, awkward_dir, warehouse.root)
    assert_matches_sql(counts_df, awkward_dir, "publish_views")
    for name in VIEWS:
        stored_df = spark.read.parquet(warehouse.path(f"views/{name}")).drop("version")
        assert_matches_sql(stored_df, awkward_dir, name)
