"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from peerlens.operators import distribution, profile_search
from peerlens.plans import statistics
from peerlens.sources.inputs import read_star
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_by_key,
    make_fact_rows,
    make_star_schema,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_rows = run_reference_query(
        data_dir,
        """SELECT indicator_code, year, list(of_member ORDER BY of_member)
        FROM tagged_rows WHERE of_member IS NOT NULL GROUP BY ALL""",
    )
    result = statistics.approx_member_quantiles(spark, data_dir)
    actual = {tuple(row[:2]): row[2:] for row in result.collect()}
    assert len(actual) == len(exact_rows)
    for indicator, year, values in exact_rows:
        count, *quantiles = actual[indicator, year]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip([0.1, 0.5, 0.9], quantiles):
            assert quantile in values
            assert bisect_left(values, quantile) <= (probability + 0.002) * count + 1
            assert bisect_right(values, quantile) >= (probability - 0.002) * count - 1


def test_approx_percentile_ranks_are_within_tolerance_and_monotonic(spark, data_dir):
    exact_rows = run_reference_query(
        data_dir,
        """SELECT indicator_code, year, country_code,
            (rank() OVER (field ORDER BY sense * value) - 1) / count(*) OVER field
        FROM directed_values WINDOW field AS (PARTITION BY indicator_code, year)""",
    )
    result = statistics.approx_percentile_standing(spark, data_dir)
    actual = collect_by_key(
        result, ["indicator_code", "year", "country_code"], "share_ahead"
    )
    assert actual == pytest.approx({row[:3]: row[3] for row in exact_rows}, abs=0.01)

    pairs_by_indicator_year = defaultdict(set)
    for row in exact_rows:
        pairs_by_indicator_year[row[:2]].add((row[3], actual[row[:3]]))
    for pairs in pairs_by_indicator_year.values():
        exact_shares, estimates = zip(*sorted(pairs))
        assert len(set(exact_shares)) == len(exact_shares)
        assert list(estimates) == sorted(estimates)


def test_approx_reporting_counts_are_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    exact_rows = run_reference_query(
        data_dir,
        """SELECT
            ['indicator_year', 'indicator', 'year', 'total'][grouping(indicator_code, year) + 1],
            coalesce(indicator_code, 'all'), coalesce(year::VARCHAR, 'all'),
            count(*), count(DISTINCT country_code)
        FROM fact WHERE value IS NOT NULL
        GROUP BY CUBE (indicator_code, year) HAVING count(*) > 0""",
    )
    result = statistics.approx_reporting_counts(spark, data_dir)
    actual = collect_by_key(
        result, result.columns[:3], "value_count", "country_estimate"
    )
    assert actual == {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05, abs=2)) for row in exact_rows
    }


def test_duplicate_rows_do_not_change_distinct_country_estimates(
    spark, small_sample_dir
):
    star = read_star(spark, small_sample_dir)
    expected, actual = (
        distribution.approx_reporting_counts(replace(star, fact=fact_df)).drop(
            "value_count"
        )
        for fact_df in (star.fact, star.fact.union(star.fact))
    )
    assert_same_rows(actual, expected)


def assert_near_neighbours(
    result, profiles: dict[str, list], approx_factor: float
) -> None:
    codes = list(profiles)
    points = np.array(list(profiles.values()), dtype=float)
    actual = collect_by_key(
        result, ["country_code", "place"], "similar_code", "distance"
    )
    ranks = range(1, min(4, len(codes)))
    assert actual.keys() == {(code, rank) for code in codes for rank in ranks}
    for code, point in zip(codes, points):
        exact_distances = dict(zip(codes, np.linalg.norm(points - point, axis=1)))
        del exact_distances[code]
        neighbours = [actual[code, rank][0] for rank in ranks]
        distances = [actual[code, rank][1] for rank in ranks]
        assert len(set(neighbours)) == len(neighbours)
        assert (
            distances
            == sorted(distances)
            == pytest.approx([exact_distances[neighbour] for neighbour in neighbours])
        )
        max_distance = (
            approx_factor
            * max(sorted(exact_distances.values())[:3], default=0)
            * (1 + 1e-9)
        )
        assert all(distance <= max_distance for distance in distances)


def test_similar_profiles_are_within_approximation_factor(spark, data_dir):
    profiles = run_reference_query(
        data_dir,
        """SELECT country_code, list(value ORDER BY year) FROM member_values
        WHERE indicator_code = 'GHG_PC' AND year BETWEEN 2013 AND 2024
        GROUP BY country_code HAVING count(*) = 12""",
    )
    assert_near_neighbours(
        statistics.approx_similar_profiles(spark, data_dir), dict(profiles), 1.2
    )


@pytest.mark.parametrize("slack", [1.0, 1.2])
def test_search_spans_spatial_partitions_and_handles_many_duplicate_profiles(
    spark, slack
):
    rng = np.random.default_rng(0)
    random_walks = rng.normal(0, 1, (300, 12)).cumsum(axis=1).round(3)
    profiles = {f"W{i}": walk.tolist() for i, walk in enumerate(random_walks)}
    profiles |= {f"T{i}": [1.0] * 12 for i in range(150)}
    profiles["FAR"] = [999999999.0] * 12
    star = make_star_schema(spark, make_fact_rows(profiles))
    result = profile_search.find_similar_profiles(star, slack=slack, box_size=16)
    assert_near_neighbours(result, profiles, slack)


@pytest.mark.parametrize("size", [1, 2])
def test_search_returns_all_other_members_when_fewer_than_k(spark, size):
    profiles = {f"C{i}": [i] * 12 for i in range(size)}
    star = make_star_schema(spark, make_fact_rows({**profiles, "SHORT": [1] * 11}))
    assert_near_neighbours(profile_search.find_similar_profiles(star), profiles, 1.0)
