"""Approximate nearest-neighbour search over time series profiles, using a distributed k-d tree.

Profiles are partitioned into leaves of bounded size, identified by ``box``. Each profile first
searches its own leaf, which gives an upper bound on the distance to its true neighbours, and then
searches only the other leaves within that bound divided by ``slack``. Every neighbour returned is
therefore at most ``slack`` times as far as the farthest true one (Arya and Mount's approximate
search), and a slack of 1 is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.numbers import to_unscaled
from peerlens.primitives.grouping import top_per_group
from peerlens.primitives.joins import broadcast_if_small, allow_skew_split
from peerlens.primitives.kernels import find_nearest_in_leaf
from peerlens.schemas import VALUE_TYPE
from peerlens.sources.scratch import materialise
from peerlens.star import Star
from peerlens.study import EMISSIONS

MAX_LEAF_SIZE = 1_024
BRANCHING_FACTOR = 16

# Tree coordinates are quantised to an integer grid this many times finer than the value
# precision, so that distinct profiles never share a position.
_GRID = 10


def _build_profiles(star: Star, indicator: str) -> DataFrame:
    """Return an indicator's complete member time series as arrays of unscaled values."""
    years = star.study.years
    rows = star.valued_rows.where(
        (F.col("indicator_code") == indicator) & star.in_period
    )
    yearly_values = (
        F.max(F.when(F.col("year") == year, F.col("value"))) for year in years
    )
    profile = F.array(*(to_unscaled(value).cast("double") for value in yearly_values))
    profiles = rows.groupBy("country_code").agg(profile.alias("profile"))
    return star.only_members(
        profiles.where(F.array_size(F.array_compact("profile")) == len(years))
    )


def _cosine_transform(num_dims: int) -> Column:
    """Map a profile to grid coordinates with a discrete cosine transform.

    The transform preserves distances and puts level and trend on separate axes.
    """
    coordinates = []
    for axis in range(num_dims):
        norm = _GRID * math.sqrt((2 if axis else 1) / num_dims)
        basis = (
            math.cos(math.pi * axis * (index + 0.5) / num_dims)
            for index in range(num_dims)
        )
        terms = (
            f"profile[{index}] * {norm * weight:.17e}"
            for index, weight in enumerate(basis)
        )
        coordinates.append(F.floor(F.expr(" + ".join(terms))))
    return F.array(*coordinates)


def _compute_splits(assigned: DataFrame, num_dims: int, box_size: int) -> DataFrame:
    """Return each oversized leaf's widest-spread ``axis`` and quantile split points (``cuts``)."""
    probabilities = [branch / BRANCHING_FACTOR for branch in range(1, BRANCHING_FACTOR)]
    candidate_splits = []
    for axis in range(num_dims):
        coord = F.get("position", axis)
        quantiles = F.percentile_approx(coord, probabilities, 100)
        max_coord = F.max(coord)
        candidate_splits.append(
            F.struct(
                (F.array_max(quantiles) - F.array_min(quantiles)).alias("inner_spread"),
                (max_coord - F.min(coord)).alias("spread"),
                F.lit(axis).alias("axis"),
                quantiles.alias("quantiles"),
                max_coord.alias("top"),
            )
        )
    best_split = F.greatest(*candidate_splits).alias("best")
    leaves = assigned.groupBy("box").agg(F.count("*").alias("size"), best_split)
    # Keep every split point below the maximum to guarantee that the leaf splits.
    split_points = F.transform(
        "best.quantiles", lambda cut: F.least(cut, F.col("best.top") - 1)
    )
    oversized = leaves.where(F.col("size") > box_size)
    return oversized.select(
        "box", "best.axis", F.array_distinct(split_points).alias("cuts")
    )


def _assign_to_leaves(
    points: DataFrame, tree: list[DataFrame], radius: Column
) -> DataFrame:
    """Assign each point to every leaf (``box``) within ``radius`` of it on all split axes."""

    def child_index(offset: Column) -> Column:
        limit = F.get("position", "axis") + offset
        return F.array_size(F.filter("cuts", lambda cut: cut < limit))

    assigned = points.withColumn("box", F.lit(""))
    for level in tree:
        assigned = (
            assigned.join(level, "box", "left")
            .withColumn(
                "slab",
                F.explode_outer(F.sequence(child_index(-radius), child_index(radius))),
            )
            .select(*points.columns, F.concat_ws("/", "box", "slab").alias("box"))
        )
    return assigned


def _build_tree(points: DataFrame, num_dims: int, box_size: int) -> list[DataFrame]:
    """Build the splits for each tree level until no leaf exceeds ``box_size``."""
    tree = []
    while True:
        assigned = _assign_to_leaves(points, tree, F.lit(0))
        oversized_count = (
            assigned.groupBy("box").count().where(F.col("count") > box_size).count()
        )
        if not oversized_count:
            return tree
        level = materialise(
            _compute_splits(assigned, num_dims, box_size), "profile-cuts"
        )
        tree.append(broadcast_if_small(level, oversized_count))


def _search_leaves(points: DataFrame, group_keys: list[str], k: int) -> DataFrame:
    return (
        points.select(*group_keys, "country_code", "profile", "asks", "resides")
        .groupBy(*group_keys)
        .applyInPandas(
            lambda leaf_pdf: find_nearest_in_leaf(leaf_pdf, k),
            "country_code string, similar_code string, distance double",
        )
    )


def _with_search_roles(points: DataFrame, asks: bool, resides: bool) -> DataFrame:
    return points.withColumns({"asks": F.lit(asks), "resides": F.lit(resides)})


def _search_neighbouring_leaves(
    indexed_points: DataFrame, queries: DataFrame, k: int, box_size: int
) -> DataFrame:
    """Search the leaves assigned to each query, salting hot leaves to reduce skew."""
    salt_counts = queries.groupBy("box").agg(
        F.ceil(F.count("*") / box_size).alias("copies")
    )
    salted = queries.join(allow_skew_split(salt_counts), "box").withColumn(
        "copy", F.pmod(F.xxhash64("country_code"), "copies")
    )
    salted = materialise(
        salted.join(indexed_points, "box", "left_semi"), "profile-visits"
    )
    replicated = indexed_points.join(salted.select("box", "copy").distinct(), "box")
    points = _with_search_roles(salted, asks=True, resides=False).unionByName(
        _with_search_roles(replicated, asks=False, resides=True),
        allowMissingColumns=True,
    )
    return _search_leaves(points, ["box", "copy"], k)


def find_similar_profiles(
    star: Star,
    indicator: str = EMISSIONS.indicator_code,
    count: int = 3,
    slack: float = 1.2,
    box_size: int = MAX_LEAF_SIZE,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each member with a complete profile."""
    if slack < 1 or box_size <= count:
        raise ValueError("slack must be at least 1 and box_size greater than count")
    num_dims = len(star.study.years)
    profiles = _build_profiles(star, indicator)

    # Index at most count + 1 copies of each profile. The remaining duplicates need no search,
    # as they already have enough neighbours at distance zero.
    points = top_per_group(
        profiles, ["profile"], ["country_code"], count + 1
    ).withColumns(
        {
            "twins": F.count("*").over(Window.partitionBy("profile")),
            "position": _cosine_transform(num_dims),
        }
    )
    points = materialise(points, "profiles")
    duplicates = points.where((F.col("twins") > count) & (F.col("place") <= count))
    duplicate_matches = (
        profiles.join(points, "country_code", "left_anti")
        .join(
            duplicates.select("profile", F.col("country_code").alias("similar_code")),
            "profile",
        )
        .select("country_code", "similar_code", F.lit(0.0).alias("distance"))
    )

    tree = _build_tree(points, num_dims, box_size)
    indexed_points = _assign_to_leaves(points, tree, F.lit(0))
    neighbours = _search_leaves(
        _with_search_roles(indexed_points, asks=True, resides=True), ["box"], count
    )
    if tree:
        neighbours = materialise(neighbours, "profile-neighbours")
        bounds = neighbours.groupBy("country_code").agg(
            F.when(F.count("*") == count, F.max("distance")).alias("bound")
        )
        radius = F.coalesce("bound", F.lit(math.inf)) * _GRID / slack + 1
        with_bounds = indexed_points.withColumnRenamed("box", "home").join(
            bounds, "country_code", "left"
        )
        queries = _assign_to_leaves(with_bounds, tree, radius).where(
            F.col("box") != F.col("home")
        )
        queries = queries.select("box", "country_code", "profile")
        neighbours = neighbours.unionByName(
            _search_neighbouring_leaves(indexed_points, queries, count, box_size)
        )

    nearest = top_per_group(
        neighbours.unionByName(duplicate_matches),
        ["country_code"],
        ["distance", "similar_code"],
        count,
    )
    distance = F.col("distance") / 10**VALUE_TYPE.scale
    return nearest.select(
        "country_code", "place", "similar_code", distance.alias("distance")
    )
