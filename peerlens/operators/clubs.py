"""Convergence clubs: groups of members whose time series converge.

Based on the log t method of Phillips and Sul (2007), which adds one country at a time and so
does not scale to millions of them. Its test needs only a group's variance in each year, which
can be computed from a few mergeable sums:

1. Spark fits a log-linear trend to each member's path, excluding unit errors. The last third
   of the years is held out and fitted separately.
2. Spark aggregates the trends' moments by narrow bands of the final level. From the top band down,
   the longest run of bands that passes the test becomes a club.
3. Spark compares each member with every club whose final level is near its own. The member is
   assigned to the closest one it has been approaching, or marked as diverging if there is none.
4. The clubs are retested with their assigned members. A failing club drops its outermost members,
   and step 3 is repeated until all pass.
5. With many members, some always appear to converge by chance. A club is therefore accepted only if
   its dispersion also falls significantly over the holdout years, and it retains only the members
   that end closer to it than they started.

Only per-band sums are collected to the driver. Bands are 2% wide, so the range of the value type
limits them to about 1,400.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.operators.quality import find_outliers
from peerlens.schemas import CELL_KEY, VALUE_TYPE
from peerlens.sources.scratch import materialise
from peerlens.star import Star
from peerlens.study import EMISSIONS

# The trailing fraction of years held out for validation, and the minimum observations per split.
HELD_OUT_SHARE = 1 / 3
MIN_FORMING_YEARS, MIN_HELD_OUT_YEARS = 4, 2

# On the log scale.
BAND_WIDTH = 0.02

# Over the holdout years, a club's standard deviation must fall at this annual rate and reach this
# z-score, which corresponds to a one-sided p-value of 0.001.
MIN_YEARLY_SHRINKAGE = 0.01
MIN_SIGNIFICANCE = 3.09

# The leading fraction of years excluded from the log t regression.
DISCARDED_SHARE = 0.3

_LOG_RANGE = (
    math.log(10**-VALUE_TYPE.scale),
    math.log(10 ** (VALUE_TYPE.precision - VALUE_TYPE.scale)),
)


class _ClubCore(NamedTuple):
    """A club's mean log level in the first and last year, and its radius in bands."""

    first: float
    last: float
    reach: int


def _first_held_out_year(star: Star) -> int:
    return (
        star.study.end_year + 1 - max(round(HELD_OUT_SHARE * len(star.study.years)), 2)
    )


def _smoothed_paths(star: Star, indicator: str) -> DataFrame:
    """Fit log-linear trends for each member and bucket its ``last`` level into a ``band``.

    ``first`` and ``last`` are the training trend's values at the start and end of the period.
    ``held_first`` and ``held_last`` are the endpoints of the trend fitted to the holdout years.
    """
    split_year, (first_year, last_year) = _first_held_out_year(star), star.study.ends
    is_training = F.col("year") < split_year
    is_holdout = F.col("year") >= split_year

    def predict_log_level(year_filter: Column, year: int) -> Column:
        return F.round(
            F.regr_intercept(F.when(year_filter, F.log("value")), F.col("year") - year),
            6,
        )

    values = star.where(
        (F.col("indicator_code") == indicator) & star.in_period & (F.col("value") > 0)
    ).member_timelines
    trends = (
        values.join(find_outliers(values), CELL_KEY, "left_anti")
        .groupBy("country_code")
        .agg(
            (F.count_if(is_training) >= MIN_FORMING_YEARS).alias("can_form"),
            (F.count_if(is_holdout) >= MIN_HELD_OUT_YEARS).alias("can_test"),
            predict_log_level(is_training, first_year).alias("first"),
            predict_log_level(is_training, last_year).alias("last"),
            predict_log_level(is_holdout, split_year).alias("held_first"),
            predict_log_level(is_holdout, last_year).alias("held_last"),
        )
    )
    clamped_level = F.least(
        F.greatest("last", F.lit(_LOG_RANGE[0])), F.lit(_LOG_RANGE[1])
    )
    return trends.where("can_form AND can_test").withColumn(
        "band", F.floor(clamped_level / BAND_WIDTH)
    )


def _compute_moments(paths: DataFrame, *key_cols: str) -> dict[tuple, np.ndarray]:
    """Collect the sums of 1, first, last, first^2, first*last and last^2 per key, sorted by key."""
    first, last = F.col("first"), F.col("last")
    terms = [F.lit(1.0), first, last, first * first, first * last, last * last]
    sums = (
        paths.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.array(*map(F.sum, terms)))
    )
    return {row[:-1]: np.array(row[-1]) for row in sorted(sums.collect())}


def _passes_log_t(moments: np.ndarray, year_count: int) -> bool:
    """Return whether a group's variance falls fast enough to pass the log t convergence test.

    Smoothed paths have no residual noise to estimate significance from, so the slope itself must
    be non-negative, which is stricter than the usual t-test.
    """
    if moments[0] < 2:
        return False
    first, last, first_square, product, last_square = moments[1:] / moments[0]
    w_last = np.linspace(0, 1, year_count)
    w_first = 1 - w_last
    variance = (
        w_first**2 * first_square
        + 2 * w_first * w_last * product
        + w_last**2 * last_square
    )
    variance = np.maximum(variance - (w_first * first + w_last * last) ** 2, 1e-12)
    skipped = max(int(DISCARDED_SHARE * year_count), 1)
    log_time = np.log(np.arange(skipped + 1, year_count + 1))
    decay = np.log(variance[0] / variance[skipped:]) - 2 * np.log(log_time)
    return variance[-1] < variance[0] and np.polyfit(log_time, decay, 1)[0] >= 0


def _confirmed_shrinkage(moments: np.ndarray, years: int) -> float | None:
    """Return the annual decline in standard deviation, if large enough and significant (Pitman-Morgan)."""
    first, last, first_square, product, last_square = moments[1:] / moments[0]
    first_var = max(first_square - first**2, 1e-12)
    last_var = max(last_square - last**2, 1e-12)
    shrinkage = 1 - (last_var / first_var) ** (0.5 / years)
    cov_determinant = max(first_var * last_var - (product - first * last) ** 2, 1e-24)
    fisher_z = math.asinh((first_var - last_var) / (2 * math.sqrt(cov_determinant)))
    is_significant = fisher_z * math.sqrt(max(moments[0] - 3, 0)) >= MIN_SIGNIFICANCE
    is_confirmed = is_significant and shrinkage >= MIN_YEARLY_SHRINKAGE
    return round(float(shrinkage), 4) if is_confirmed else None


def _longest_converging_prefix(moments: list[np.ndarray], year_count: int) -> int:
    """Return the length of the longest prefix whose combined moments pass the log t test."""
    prefix_sums = enumerate(np.cumsum(moments, axis=0), start=1)
    passing = [
        length for length, sums in prefix_sums if _passes_log_t(sums, year_count)
    ]
    return max(passing, default=0)


def _find_club_cores(paths: DataFrame, year_count: int) -> list[_ClubCore]:
    """Merge bands into club cores, in descending order of final level."""
    band_moments = _compute_moments(paths, "band")
    remaining, cores = [band for (band,) in reversed(band_moments)], []
    while remaining:
        moments = [band_moments[(band,)] for band in remaining]
        if length := _longest_converging_prefix(moments, year_count):
            count, first, last, *_ = sum(moments[:length]).tolist()
            radius = remaining[0] - remaining[length - 1] + 1
            cores.append(
                _ClubCore(round(first / count, 9), round(last / count, 9), radius)
            )
        remaining = remaining[length or 1 :]
    return cores


def _assign_to_cores(paths: DataFrame, cores: list[_ClubCore]) -> DataFrame:
    """Assign each path to the closest ``core`` that it approaches and whose radius it ends within.

    ``ring`` is the distance between the two in the last year, in whole bands.
    """

    def build_candidate(core: Column, index: Column) -> Column:
        first_gap = F.abs(F.col("first") - core[0])
        last_gap = F.abs(F.col("last") - core[1])
        ring = F.floor(last_gap / BAND_WIDTH)
        is_eligible = (ring < core[2]) & (
            last_gap <= F.greatest(first_gap, F.lit(BAND_WIDTH))
        )
        candidate = F.struct(
            last_gap.alias("gap"), index.alias("core"), ring.alias("ring")
        )
        return F.when(is_eligible, candidate)

    core_array = F.lit([list(core) for core in cores]).cast("array<array<double>>")
    assignments = paths.withColumn(
        "best", F.array_min(F.transform(core_array, build_candidate))
    )
    return assignments.select(*paths.columns, "best.core", "best.ring")


def _narrow_cores(
    paths: DataFrame, cores: list[_ClubCore], year_count: int
) -> list[_ClubCore]:
    """Narrow or drop cores until each one's members pass the log t test."""
    while True:
        ring_moments, narrowed = (
            _compute_moments(_assign_to_cores(paths, cores), "core", "ring"),
            [],
        )
        for index, core in enumerate(cores):
            core_rings = {
                ring: sums
                for (core_id, ring), sums in ring_moments.items()
                if core_id == index
            }
            if length := _longest_converging_prefix(
                list(core_rings.values()), year_count
            ):
                narrowed.append(core._replace(reach=[*core_rings, core.reach][length]))
        if narrowed == cores:
            return narrowed
        cores = narrowed


def _validate_on_holdout(assignments: DataFrame, holdout_years: int) -> DataFrame:
    """Add each club's ``rate``, and set ``core`` to null for members that fail holdout validation."""
    full_period = assignments.withColumn("last", F.col("held_last"))
    holdout_moments = _compute_moments(
        full_period.withColumn("first", F.col("held_first")), "core"
    )
    rates = {
        key: _confirmed_shrinkage(sums, holdout_years)
        for key, sums in holdout_moments.items()
    }
    means = {
        key: (sums[1:3] / sums[0]).tolist()
        for key, sums in _compute_moments(full_period, "core").items()
    }
    mean = _lookup_by_core(means, "array<double>")
    rate = _lookup_by_core(rates, "double")
    first_gap = F.abs(F.col("first") - mean[0])
    last_gap = F.abs(F.col("held_last") - mean[1])
    is_valid = rate.isNotNull() & (last_gap <= F.greatest(first_gap, F.lit(BAND_WIDTH)))
    return assignments.withColumns(
        {"core": F.when(is_valid, F.col("core")), "rate": F.when(is_valid, rate)}
    )


def _lookup_by_core(values_by_core: dict[tuple, object], data_type: str) -> Column:
    """Look up the value for each row's core, returning null for unassigned rows."""
    values = [
        values_by_core.get((core,))
        for core in range(max(values_by_core, default=(0,))[0] + 1)
    ]
    return F.get(F.from_json(F.lit(json.dumps(values)), f"array<{data_type}>"), "core")


def convergence_clubs(
    star: Star, indicator: str = EMISSIONS.indicator_code
) -> DataFrame:
    """Return each member's convergence status and club, numbered by descending final level.

    'diverging' covers members that converge with no club, including parallel paths.
    ``convergence_rate`` is the relative decline in the club's standard deviation per holdout year.
    """
    year_count = len(star.study.years)
    paths = materialise(_smoothed_paths(star, indicator), "club-paths")
    cores = _narrow_cores(paths, _find_club_cores(paths, year_count), year_count)
    assignments = _validate_on_holdout(
        _assign_to_cores(paths, cores), star.study.end_year - _first_held_out_year(star)
    )
    sizes = {
        key: int(sums[0]) for key, sums in _compute_moments(assignments, "core").items()
    }
    club_ids = {key: club_id for club_id, key in enumerate(sizes, start=1)}
    status = (
        F.when(F.col("core").isNotNull(), "converging")
        .when(F.col("band").isNotNull(), "diverging")
        .otherwise("too_few_years")
    )
    return star.members.join(assignments, "country_code", "left").select(
        "country_code",
        status.alias("status"),
        _lookup_by_core(club_ids, "int").alias("club_id"),
        _lookup_by_core(sizes, "bigint").alias("club_size"),
        F.col("rate").alias("convergence_rate"),
        F.round(F.exp("first"), VALUE_TYPE.scale).alias("start_level"),
        F.round(F.exp("held_last"), VALUE_TYPE.scale).alias("end_level"),
    )
