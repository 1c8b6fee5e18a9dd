"""Test fitted models against brute-force results, holdout years and synthetic ground truth."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlens.operators import clubs, clustering, forecast, regression
from peerlens.plans import statistics
from peerlens.schemas import COUNTRY_ATTRIBUTES
from peerlens.sources.inputs import read_star
from tests.support import (
    run_reference_query,
    make_df,
    collect_by_key,
    make_fact_rows,
    make_star_schema,
)


@pytest.fixture(params=["small_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def least_squares_means(cells: list[tuple]) -> dict[int, float]:
    """Fit country and year fixed effects and return each year's fitted mean across countries."""
    (codes, country_idx), (years, year_idx) = (
        np.unique([cell[i] for cell in cells], return_inverse=True) for i in (0, 1)
    )
    design = np.hstack([np.eye(len(codes))[country_idx], np.eye(len(years))[year_idx]])
    effects, _, rank, _ = np.linalg.lstsq(design, [float(cell[2]) for cell in cells])
    means = effects[: len(codes)].mean() + effects[len(codes) :]
    return dict(
        zip(years.tolist(), means if rank == len(effects) - 1 else [None] * len(years))
    )


def test_adjusted_means_match_full_least_squares_fit(spark, data_dir):
    panels = defaultdict(list)
    for country, year, indicator, value in run_reference_query(
        data_dir, "SELECT * FROM member_values"
    ):
        panels[indicator].append((country, year, value))
    expected = {
        (indicator, year): mean
        for indicator, cells in panels.items()
        for year, mean in least_squares_means(cells).items()
    }
    result = statistics.coverage_adjusted_trend(spark, data_dir)
    actual = collect_by_key(result, ["indicator_code", "year"], "adjusted_mean")
    assert actual == pytest.approx(expected, abs=1e-4)


def test_adjusted_mean_controls_for_late_entry_and_is_null_for_disconnected_panels(
    spark,
):
    fact = [
        *make_fact_rows({"AT": [1, 1], "BE": [..., 9]}, "JOINED"),
        *make_fact_rows({"AT": [1], "BE": [..., 9]}, "UNLINKED"),
        *make_fact_rows({"AT": [1], "BE": [2]}, "ONE_YEAR"),
    ]
    result = regression.compute_coverage_adjusted_trend(make_star_schema(spark, fact))
    assert collect_by_key(result, ["indicator_code", "year"], "adjusted_mean") == {
        ("JOINED", 2013): pytest.approx(5),
        ("JOINED", 2014): pytest.approx(5),
        ("UNLINKED", 2013): None,
        ("UNLINKED", 2014): None,
        ("ONE_YEAR", 2013): pytest.approx(1.5),
    }


def test_forecast_covers_all_members_with_three_recent_values(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """SELECT country_code, indicator_code,
            max(value) FILTER (year = 2023), max(value) FILTER (year = 2024)
        FROM member_values WHERE indicator_code IN ('GHG_PC', 'REN_SHARE')
        GROUP BY ALL HAVING count(*) FILTER (year BETWEEN 2021 AND 2023) = 3""",
    )
    actual = statistics.next_year_forecast(spark, data_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert np.isfinite([row.forecast for row in actual]).all()


def test_forecast_beats_naive_baseline_on_holdout_year(spark, sample_dir):
    def median_abs_error(col_name):
        return F.median(F.abs(F.col(col_name) - F.col("actual")))

    by_indicator = statistics.next_year_forecast(spark, sample_dir).groupBy(
        "indicator_code"
    )
    ratios = dict(
        by_indicator.agg(
            median_abs_error("forecast") / median_abs_error("last_value")
        ).collect()
    )
    assert ratios.keys() == {"GHG_PC", "REN_SHARE"}
    assert max(ratios.values()) <= 0.9


def test_forecast_is_independent_of_holdout_year_and_row_order(spark, small_sample_dir):
    star = read_star(spark, small_sample_dir)
    train_star = replace(star, fact=star.fact.where("year < 2024").repartition(5))
    with_holdout, without_holdout = (
        collect_by_key(
            forecast.forecast_next_year(source),
            ["country_code", "indicator_code"],
            "forecast",
        )
        for source in (star, train_star)
    )
    assert with_holdout == without_holdout


def test_members_without_target_value_do_not_affect_forecast(spark):
    linear_series = {"PL": [100 + 5 * step for step in range(12)]}
    short_series = {f"S{i}": [100, 105, 110] for i in range(50)}
    stars = (
        make_star_schema(spark, make_fact_rows(series))
        for series in (linear_series, linear_series | short_series)
    )
    baseline, with_short_series = (
        collect_by_key(forecast.forecast_next_year(star), "country_code", "forecast")
        for star in stars
    )
    assert with_short_series == baseline == {"PL": pytest.approx(155, abs=0.01)}


def test_median_step_uses_full_history(spark):
    values = [*(100 * step for step in range(-30, 0)), *[0, 1] * 7]
    star = make_star_schema(
        spark, make_fact_rows({"PL": values}, first_year=2024 - len(values))
    )
    features = forecast._build_features(star, ["GHG_PC"], 2024).where("year = 2023")
    assert features.first().median_step == 100


def test_gap_attribution_recovers_known_contributions(spark):
    shares = np.random.default_rng(0).integers(0, 100, (12, 3))
    values = (5 + shares @ [2, -1, 0.5]).tolist()
    fact = [(f"C{n}", 2024, "FIT", value) for n, value in enumerate(values)]
    fact += [("C0", 2024, "FIT", -999), *((f"C{n}", 2024, "FEW", n) for n in range(9))]
    star = make_star_schema(spark, [*fact, ("PARTIAL", 2024, "FIT", 999)])
    rows = [
        ("PARTIAL", 1, None, 1),
        *((f"C{n}", *row) for n, row in enumerate(shares.tolist())),
    ]
    attributes = make_df(spark, rows, COUNTRY_ATTRIBUTES)
    attribution = regression.compute_gap_attribution(star, attributes)
    assert collect_by_key(
        attribution, "country_code", "mix_part", "industry_part", "unexplained"
    ) == {
        f"C{n}": pytest.approx((2 * fossil - coal, industry / 2, 0), abs=1e-9)
        for n, (fossil, coal, industry) in enumerate(shares - shares.mean(axis=0))
    }
    for coal in (F.lit(7), F.col("fossil_share") / 2):
        assert regression.compute_gap_attribution(
            star, attributes.withColumn("coal_share", coal)
        ).isEmpty()


def check_clusters_and_get_distances(spark, data_dir) -> np.ndarray:
    """Validate cluster labels and centroid distances against the features; return the distances."""
    features = run_reference_query(
        data_dir,
        """SELECT country_code, list(value ORDER BY indicator_code, year) FROM member_values
        WHERE indicator_code IN ('GHG_PC', 'REN_SHARE') AND year IN (2013, 2024)
        GROUP BY country_code HAVING count(*) = 4""",
    )
    result = statistics.profile_clusters(spark, data_dir)
    assignments = collect_by_key(result, "country_code", "cluster_id", "distance")
    assert assignments.keys() == dict(features).keys()
    if not features:
        return np.array([])

    points = np.array([point for _, point in features], dtype=float)
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0), points.std(axis=0), 1
    )
    labels, distances = map(np.array, zip(*(assignments[code] for code, _ in features)))
    assert set(labels) == set(range(min(6, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(points)), labels], abs=1e-6
    )
    assert (distance_matrix.argmin(axis=1) == labels).mean() >= 0.98
    return distances


def test_members_are_assigned_to_nearest_centroid(spark, data_dir):
    check_clusters_and_get_distances(spark, data_dir)


def test_clustering_detects_small_outlier_cluster_in_large_dataset(spark):
    points = np.random.default_rng(0).normal(50, 1, (20_000, 4))
    points[:5] += 400
    points = points.round(3)
    fact = [
        row
        for code, features in (("GHG_PC", points[:, :2]), ("REN_SHARE", points[:, 2:]))
        for row in make_fact_rows(
            {f"C{n}": values for n, values in enumerate(features.tolist())}, code
        )
    ]
    result = clustering.profile_clusters(make_star_schema(spark, fact, end_year=2014))
    labels = collect_by_key(result, "country_code", "cluster_id")
    assert {code for code in labels if labels[code] == labels["C0"]} == {
        f"C{n}" for n in range(5)
    }


def test_clustering_converges_with_low_inertia(spark, sample_dir):
    assert (check_clusters_and_get_distances(spark, sample_dir) ** 2).mean() <= 2


def test_clustering_is_independent_of_row_order(spark, small_sample_dir):
    star = read_star(spark, small_sample_dir)
    original_labels, shuffled_labels = (
        collect_by_key(
            clustering.profile_clusters(source), "country_code", "cluster_id"
        )
        for source in (star, replace(star, fact=star.fact.repartition(5)))
    )
    assert original_labels == shuffled_labels


def test_clustering_handles_duplicate_points_and_constant_features(spark):
    emissions = {"AT": [1, 1], "BE": [1, 1], "CZ": [5, 1]}
    fact = make_fact_rows(emissions) + make_fact_rows(
        dict.fromkeys(emissions, [7, 7]), "REN_SHARE"
    )
    result = clustering.profile_clusters(make_star_schema(spark, fact, end_year=2014))
    labels = collect_by_key(result, "country_code", "cluster_id")
    assert labels["AT"] == labels["BE"] != labels["CZ"]


def path(start: float, end: float) -> list[float]:
    return np.geomspace(start, end, 12).round(3).tolist()


def test_convergence_clubs_recover_known_groups_and_exclude_outlier(spark):
    offsets = np.linspace(-0.5, 0.5, 11)
    high = {
        f"H{n}": path(30 * np.exp(offset), 20 * np.exp(offset / 10))
        for n, offset in enumerate(offsets)
    }
    low = {
        f"L{n}": path(8 * np.exp(offset), 2 * np.exp(offset / 10))
        for n, offset in enumerate(offsets)
    }
    high["H3"][5] *= 10
    fact = make_fact_rows(
        {**high, **low, "RUNAWAY": path(15, 400), "SHORT": [3, 3, 0, None]}
    )
    result = clubs.convergence_clubs(make_star_schema(spark, fact))
    assert collect_by_key(result, "country_code", "status", "club_id", "club_size") == {
        **dict.fromkeys(high, ("converging", 1, 11)),
        **dict.fromkeys(low, ("converging", 2, 11)),
        "RUNAWAY": ("diverging", None, None),
        "SHORT": ("too_few_years", None, None),
    }


def test_all_members_are_classified_and_all_clubs_converge(spark, data_dir):
    assignments = statistics.convergence_clubs(spark, data_dir).collect()
    members = run_reference_query(data_dir, "SELECT country_code FROM members")
    assert sorted(row[:1] for row in assignments) == sorted(members)
    for club_id in {row.club_id for row in assignments} - {None}:
        club = [row for row in assignments if row.club_id == club_id]
        start_std, end_std = np.log(
            [(row.start_level, row.end_level) for row in club]
        ).std(axis=0)
        assert {row.club_size for row in club} == {len(club)}
        assert (
            end_std < start_std
            and club[0].convergence_rate >= clubs.MIN_YEARLY_SHRINKAGE
        )


def get_club_statuses(spark, log_series: np.ndarray) -> list[str]:
    series = {
        f"C{n:04}": values
        for n, values in enumerate(np.exp(log_series).round(3).tolist())
    }
    result = clubs.convergence_clubs(make_star_schema(spark, make_fact_rows(series)))
    return [row.status for row in result.orderBy("country_code").collect()]


@pytest.mark.parametrize(
    "shape", ["fanning out", "parallel", "noisy parallel", "random walks"]
)
def test_non_converging_members_form_no_club(spark, shape):
    rng = np.random.default_rng(0)
    offsets = rng.normal(0, 0.2, (2000, 1))
    noise = rng.normal(0, 0.02, (2000, 12))
    gaps = {
        "fanning out": offsets * np.linspace(1, 2, 12),
        "parallel": offsets * np.ones(12),
        "noisy parallel": offsets + noise,
        "random walks": offsets + noise.cumsum(axis=1),
    }
    statuses = get_club_statuses(spark, 2 + gaps[shape])
    assert "converging" not in statuses and statuses.count("diverging") > 1900


def test_noisy_club_is_detected_only_if_convergence_persists_in_holdout_years(spark):
    rng = np.random.default_rng(0)
    offsets = rng.normal(0, 0.3, (200, 1))
    noise = rng.normal(0, 0.005, (200, 12))
    converging_scale = np.linspace(1, 0.1, 12)
    reversing_scale = np.concatenate([converging_scale[:8], converging_scale[6:2:-1]])
    groups = [
        1 + offsets * converging_scale + noise,
        5 + offsets * reversing_scale + noise,
    ]
    statuses = get_club_statuses(spark, np.vstack(groups))
    assert statuses[:200].count("converging") >= 180
    assert set(statuses[200:]) == {"diverging"}
