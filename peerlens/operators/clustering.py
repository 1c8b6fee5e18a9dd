"""K-means clustering of members on both headline indicators in the base and end years.

Spark ML's k-means initialisation depends on partitioning, so repartitioning the same rows changes
the clusters. Here initialisation samples all members by hash, and every iteration aggregates all of
them. Only centroids are collected to the driver. Several trials share each pass, and the one with
the lowest cost is selected.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.numbers import has_variation
from peerlens.sources.scratch import materialise
from peerlens.star import Star
from peerlens.study import HEADLINE_INDICATORS

Centroids = list[list[float]]

NUM_TRIALS = 4

# Stop iterating when at most this fraction of members would change cluster.
CONVERGENCE_THRESHOLD = 0.01

# Round means to this many decimals to mask differences in floating-point summation order.
_DECIMALS = 9

_FEATURE_INDICES = range(2 * len(HEADLINE_INDICATORS))


def _standardise_features(star: Star) -> DataFrame:
    """Build a ``point`` vector of z-scores for each member with no missing features."""
    endpoint_years = (star.study.base_year, star.study.end_year)
    feature_filters = {
        f"{code}_{year}": (F.col("indicator_code") == code) & (F.col("year") == year)
        for code in HEADLINE_INDICATORS
        for year in endpoint_years
    }
    observations = star.valued_rows.where(
        F.col("indicator_code").isin(HEADLINE_INDICATORS)
        & F.col("year").isin(*endpoint_years)
    )
    features = observations.groupBy("country_code").agg(
        *(
            F.max(F.when(condition, F.col("value"))).alias(name)
            for name, condition in feature_filters.items()
        )
    )
    features = materialise(star.only_members(features.dropna()), "cluster-features")
    feature_stats = features.agg(
        *(
            F.struct(
                F.coalesce(F.sum(name).cast("double") / F.count(name), F.lit(0.0)),
                F.when(has_variation(F.col(name)), F.stddev_pop(name)),
            )
            for name in feature_filters
        )
    ).first()
    z_scores = [
        (F.col(name) - mean) / float(f"{stddev:.12g}") if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_filters, feature_stats)
    ]
    return features.select("country_code", F.array(*z_scores).alias("point"))


def _assign_clusters(points: DataFrame, centroids: Column | str) -> DataFrame:
    """Add each point's nearest centroid index as ``cluster`` and its squared distance as ``gap``."""
    distances = F.transform(centroids, _squared_distance)
    return points.withColumns({"gaps": distances}).withColumns(
        {
            "gap": F.array_min("gaps"),
            "cluster": (F.array_position("gaps", F.array_min("gaps")) - 1).cast("int"),
        }
    )


def _squared_distance(centre: Column) -> Column:
    differences = [
        F.get("point", axis) - F.get(centre, axis) for axis in _FEATURE_INDICES
    ]
    return sum(difference * difference for difference in differences)


def _centroids_literal(trials: list[Centroids]) -> Column:
    return F.from_json(F.lit(json.dumps(trials)), "array<array<array<double>>>")


def _assign_clusters_per_trial(points: DataFrame, trials: list[Centroids]) -> DataFrame:
    trial_points = points.select(
        "point", F.posexplode(_centroids_literal(trials)).alias("trial", "centres")
    )
    return _assign_clusters(trial_points, "centres")


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Centroids]:
    """Sample distinct initial centroids for each trial from all points using k-means++.

    Each point gets a hash-based exponential variate whose rate is its squared distance to the
    nearest centroid so far. Taking the minimum gives a weighted sample in a single aggregation.
    """
    trials = [[] for _ in range(NUM_TRIALS)]
    for draw in range(num_clusters):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("point", "trial", F.lit(draw)), 12) + 0.5
        ) / 2**52
        rate = F.coalesce("gap", F.lit(1.0))
        sampled_point = F.min(F.struct(-F.log(uniform) / rate, "point"))["point"]
        candidates = _assign_clusters_per_trial(points, trials).where(rate > 0)
        for trial, point in candidates.groupBy("trial").agg(sampled_point).collect():
            trials[trial].append(point)
    return trials


class _StepResult(NamedTuple):
    """The result of one iteration of a trial. ``moved`` is the fraction of points reassigned."""

    cost: float
    moved: float
    means: Centroids


def _lloyd_step(
    points: DataFrame, trials: list[Centroids], previous: list[Centroids]
) -> list[_StepResult]:
    previous_assignments = _assign_clusters_per_trial(
        points, previous
    ).withColumnRenamed("cluster", "before")
    clusters = _assign_clusters(
        previous_assignments, F.get(_centroids_literal(trials), "trial")
    ).groupBy("trial", "cluster")
    rows = clusters.agg(
        F.array(
            *(
                F.round(F.avg(F.get("point", axis)), _DECIMALS)
                for axis in _FEATURE_INDICES
            )
        ).alias("mean"),
        F.count("*").alias("size"),
        F.sum("gap").alias("cost"),
        F.count_if(F.col("cluster") != F.col("before")).alias("moved"),
    ).collect()
    results = []
    for trial, centroids in enumerate(trials):
        trial_rows = sorted(row for row in rows if row.trial == trial)
        size, cost, moved = (
            sum(row[name] for row in trial_rows) for name in ("size", "cost", "moved")
        )
        means = [row.mean for row in trial_rows]
        while len(means) < len(centroids):
            # Reseed an empty cluster with the point farthest from its nearest centroid.
            farthest_points = _assign_clusters_per_trial(points, [means]).orderBy(
                F.desc("gap"), "point"
            )
            means = [*means, farthest_points.first().point]
            cost = math.inf
        results.append(_StepResult(round(cost / size, _DECIMALS), moved / size, means))
    return results


def _run_until_converged(
    points: DataFrame, seeds: list[Centroids]
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm until the best trial converges; return its assignment centroids and means."""
    previous = trials = [result.means for result in _lloyd_step(points, seeds, seeds)]
    costs = [math.inf] * len(trials)
    while True:
        results, best = _lloyd_step(points, trials, previous), costs.index(min(costs))
        if math.isfinite(costs[best]) and results[best].moved <= CONVERGENCE_THRESHOLD:
            return previous[best], trials[best]
        previous = trials
        trials = [result.means for result in results]
        costs = [result.cost for result in results]


def profile_clusters(star: Star, num_clusters: int = 6) -> DataFrame:
    """Return each member's cluster and its distance from the cluster mean, in standard deviations."""
    points = _standardise_features(star)
    seeds = _init_centroids(points, num_clusters)
    fitted = _centroids_literal(
        list(_run_until_converged(points, seeds)) if seeds[0] else [[], []]
    )
    return _assign_clusters(points, fitted[0]).select(
        "country_code",
        F.col("cluster").alias("cluster_id"),
        F.sqrt(_squared_distance(F.get(fitted[1], "cluster"))).alias("distance"),
    )
