"""Tests for benchmarks, distributions and revision history on hand-checkable synthetic data."""

from __future__ import annotations

from math import sqrt

import pytest

from peerlens import Study
from peerlens.plans import benchmarks, maintenance, quality, statistics
from tests.support import (
    HEADLINE_DIMENSION,
    timestamp_at_hour,
    collect_by_key,
    make_fact_rows,
    as_tuples,
    write_tables,
)

STUDY = Study(end_year=2016)
LAST_YEAR_FILTER = "year = 2016"

# Lower is better. In the final year, Austria and Belgium tie and the member mean is 7.
EMISSIONS = {
    "PL": [10, 9, 7, 6],
    "AT": [4, 5, 5, 4],
    "BE": [8, None, 6, 4],
    "CZ": [10, 12, ..., 12],
    "DE": [..., 8, 8, 9],
    "EU27_2020": [9, 9, 9, 7.5],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    peer_groups = {
        "PL": "east",
        "CZ": "east",
        "AT": "west",
        "BE": "west",
        "DE": None,
        "SE": "north",
    }
    borders = ["PL CZ", "CZ PL", "DE PL", "CZ DE", "PL PL", "PL EU27_2020"]
    populations = {"PL": 30, "AT": 10, "BE": 0, "CZ": None}
    return write_tables(
        tmp_path_factory.mktemp("benchmarks"),
        # Add a duplicate key; deduplication should discard the smaller value.
        fact_indicator_value=[*make_fact_rows(EMISSIONS), ("PL", 2016, "GHG_PC", 1)],
        dim_country=[(code, None, 1, 0, group) for code, group in peer_groups.items()],
        dim_indicator=HEADLINE_DIMENSION,
        country_borders=[*(border.split() for border in borders), ("AT", None)],
        country_population=[
            ("PL", 2016, 5),
            *((code, 2016, n) for code, n in populations.items()),
        ],
    )


def test_ties_share_rank_and_rank_change_is_null_after_missing_year(spark, data_dir):
    result = benchmarks.rank_movement(spark, data_dir, STUDY).where(LAST_YEAR_FILTER)
    actual = collect_by_key(result, "country_code", "member_rank", "places_gained")
    assert actual == {
        "AT": (1, 0),
        "BE": (1, 1),
        "PL": (3, 0),
        "DE": (4, 0),
        "CZ": (5, None),
    }


def test_ranks_within_each_peer_group(spark, data_dir):
    result = benchmarks.peer_group_benchmark(spark, data_dir, STUDY).where(
        LAST_YEAR_FILTER
    )
    actual = collect_by_key(result, "country_code", "gap", "group_rank")
    assert actual == {"PL": (-3, 1), "CZ": (3, 2), "AT": (0, 1), "BE": (0, 1)}


def test_value_can_improve_without_rank_change(spark, data_dir):
    result = benchmarks.progress_vs_position(spark, data_dir, STUDY)
    assert collect_by_key(result, "country_code", "progress", "standing") == {
        "PL": ("improved", "same"),
        "AT": ("same", "same"),
        "BE": ("improved", "rose"),
        "CZ": ("worsened", "fell"),
    }


def test_weighted_mean_uses_only_positive_populations(spark, data_dir):
    row = (
        benchmarks.baseline_comparison(spark, data_dir, STUDY)
        .where(LAST_YEAR_FILTER)
        .first()
    )
    assert row[2:] == (5, 7, 2, 5.5, 7.5, 0.5)


def test_gap_convergence_uses_absolute_gap(spark, data_dir):
    result = benchmarks.gap_convergence(spark, data_dir, STUDY)
    assert collect_by_key(
        result, "country_code", "verdict", "side", "closest_year"
    ) == {
        "PL": ("closer", "mixed", 2014),
        "AT": ("closer", "below", 2015),
        "BE": ("further", "mixed", 2013),
        "CZ": ("further", "above", 2013),
    }


def test_leaders_and_laggards_break_ties_by_lowest_country_code(spark, data_dir):
    result = benchmarks.leaders_and_laggards(spark, data_dir, STUDY).where(
        LAST_YEAR_FILTER
    )
    assert collect_by_key(
        result.where("place = 1"), ["peer_group", "side"], "country_code"
    ) == {
        ("east", "leader"): "PL",
        ("east", "laggard"): "CZ",
        ("west", "leader"): "AT",
        ("west", "laggard"): "AT",
    }


def test_rank_neighbours_returns_offsets_from_focus_country(spark, data_dir):
    result = benchmarks.rank_neighbours(spark, data_dir, STUDY).where(LAST_YEAR_FILTER)
    offsets = collect_by_key(result, "country_code", "place_offset")
    assert offsets == {"AT": -2, "BE": -1, "PL": 0, "DE": 1, "CZ": 2}


def test_most_improved_lists_only_strict_improvements(spark, data_dir):
    result = benchmarks.most_improved(spark, data_dir, STUDY)
    assert collect_by_key(
        result, ["basis", "place"], "country_code", "improvement"
    ) == {
        ("absolute", 1): ("BE", 4),
        ("absolute", 2): ("PL", 4),
        ("percent", 1): ("BE", 50),
        ("percent", 2): ("PL", 40),
    }


def test_scorecard_includes_members_without_data(spark, data_dir):
    result = benchmarks.country_scorecard(spark, data_dir, STUDY)
    actual = collect_by_key(
        result, "country_code", "ghg_rank", "ghg_gap", "ghg_change", "both_improved"
    )
    assert (actual["PL"], actual["DE"]) == ((3, -1, -4, None), (4, 2, None, None))
    assert actual["SE"] == (None,) * 4


def test_borders_are_deduplicated_and_undirected(spark, data_dir):
    result = benchmarks.neighbour_benchmark(spark, data_dir, STUDY).where(
        LAST_YEAR_FILTER
    )
    actual = collect_by_key(
        result, "country_code", "neighbour_count", "neighbour_mean", "lower_count"
    )
    assert (actual["PL"], actual["DE"], actual["AT"]) == (
        (2, 10.5, 0),
        (2, 9, 1),
        (0, None, 0),
    )
    regions_df = benchmarks.lagging_regions(spark, data_dir, STUDY)
    assert sorted(as_tuples(regions_df)) == [
        ("GHG_PC", "CZ", "CZ", 2),
        ("GHG_PC", "DE", "CZ", 2),
    ]


def test_nearest_peer_breaks_distance_ties_by_country_code(spark, data_dir):
    result = benchmarks.nearest_peer_for_all(spark, data_dir, STUDY).where(
        LAST_YEAR_FILTER
    )
    nearest_peers = collect_by_key(result, "country_code", "nearest_code")
    assert nearest_peers == {"AT": "BE", "BE": "AT", "PL": "AT", "DE": "CZ", "CZ": "DE"}


def test_similar_profiles_require_all_focus_country_years(spark, data_dir):
    result = benchmarks.similar_profiles_to_focus(spark, data_dir, STUDY)
    assert collect_by_key(result, "country_code", "distance") == {
        "AT": pytest.approx(sqrt(60 / 4))
    }


def test_yoy_changes_require_consecutive_years(spark, data_dir):
    shifts_df = benchmarks.biggest_yoy_shifts(spark, data_dir)
    actual = collect_by_key(
        shifts_df,
        "country_code",
        "rise_year",
        "biggest_rise",
        "fall_year",
        "biggest_fall",
    )
    assert (actual["PL"], actual["CZ"]) == (
        (None, None, 2015, -2),
        (2014, 2, None, None),
    )
    streaks_df = benchmarks.improvement_consistency(spark, data_dir, STUDY)
    actual = collect_by_key(
        streaks_df, "country_code", "step_count", "longest_streak", "volatility"
    )
    assert (actual["AT"], actual["BE"], actual["PL"][:2]) == (
        (3, 1, 1),
        (1, 1, None),
        (3, 3),
    )
    acceleration_df = benchmarks.yoy_acceleration(spark, data_dir, STUDY).where(
        LAST_YEAR_FILTER
    )
    actual = collect_by_key(acceleration_df, "country_code", "pace")
    assert actual == {"PL": "decelerating", "AT": "accelerating", "DE": "decelerating"}


def test_quartiles_are_interpolated(spark, data_dir):
    result = statistics.member_distribution(spark, data_dir, STUDY)
    actual = collect_by_key(result, "year", "member_count", "q1", "median", "q3")
    assert (actual[2013], actual[2016]) == ((4, 7, 9, 10), (5, 4, 6, 9))


def test_outliers_must_exceed_ten_median_absolute_deviations(spark, tmp_path):
    series = {
        "BEYOND": [9, 9, 10, 10, 11, 11, 20.001],
        "AT_LIMIT": [9, 9, 10, 10, 11, 11, 20],
        "FLAT": [1, 1, 1, 1, 1, 99],
        "SHORT": [1, 2, 3, 4, 999],
    }
    data_dir = write_tables(tmp_path, fact_indicator_value=make_fact_rows(series))
    outliers_df = quality.outlier_values(spark, data_dir)
    assert collect_by_key(outliers_df, "country_code", "year", "series_median") == {
        "BEYOND": (2019, 10)
    }


def test_revision_history_closes_version_only_on_state_change(spark, tmp_path):
    changes = [
        (1, 1, 5, False),
        (2, 1, 6, False),
        (3, 2, 6, False),
        (4, 3, None, False),
        (4, 3, None, False),
        (5, 4, 6, True),
        (0, 5, 6, False),
    ]
    cell_key = ("PL", 2020, "GHG_PC")
    revisions = [
        (revision_id, timestamp_at_hour(hour), timestamp_at_hour(9), *cell_key, *state)
        for revision_id, hour, *state in changes
    ]
    history_df = maintenance.revision_history(
        spark, write_tables(tmp_path, value_revisions=revisions)
    )
    assert set(
        as_tuples(history_df.select("revision_id", "value", "valid_from", "valid_to"))
    ) == {
        (2, 6, timestamp_at_hour(1), timestamp_at_hour(3)),
        (4, None, timestamp_at_hour(3), timestamp_at_hour(4)),
        (0, 6, timestamp_at_hour(5), None),
    }
