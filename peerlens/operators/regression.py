"""Least-squares models fitted from Spark aggregates."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.numbers import correlation, has_variation
from peerlens.primitives.joins import broadcast_if_small
from peerlens.primitives.kernels import year_effects
from peerlens.schemas import CROSS_SECTION_KEY, SERIES_KEY
from peerlens.star import Star

MIN_POINTS = 3

# Regressors for gap attribution, and the thresholds required to identify their separate effects.
SHARE_COLUMNS = ["fossil_share", "coal_share", "industry_share"]
MIN_ATTRIBUTED_MEMBERS = 10
MIN_DETERMINANT = 1e-6


def trend_projection(star: Star, target_year: int = 2030) -> DataFrame:
    """Extrapolate a linear trend to ``target_year`` for each member series of three or more years."""
    # Subtract the series minimum as a decimal to preserve precision for small trends in large values.
    series_min = F.min("value").over(Window.partitionBy(*SERIES_KEY))
    values = star.member_timelines.withColumn("floor", series_min)
    value_offset = F.col("value") - F.col("floor")
    year_offset = F.col("year") - target_year
    return (
        values.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.regr_slope(value_offset, year_offset).alias("slope"),
            (F.min("floor") + F.regr_intercept(value_offset, year_offset)).alias(
                f"projected_{target_year}"
            ),
            F.when(
                has_variation(value_offset), F.regr_r2(value_offset, year_offset)
            ).alias("r_squared"),
        )
        .where(F.col("year_count") >= MIN_POINTS)
    )


def fit_catch_up_regression(star: Star) -> DataFrame:
    """Regress yearly log growth on log starting level per indicator; a negative slope is catch-up."""
    start = F.col("start_value")
    end = F.col("end_value")
    level = F.col("level")
    growth = F.col("growth")
    count = F.count("*")
    slope = F.regr_slope(growth, level)
    level_ss = F.regr_sxx(growth, level)
    residual_ss = F.regr_syy(growth, level) - slope * F.regr_sxy(growth, level)
    slope_variance = F.try_divide(
        F.greatest(residual_ss, F.lit(0.0)), (count - 2) * level_ss
    )
    return (
        star.member_endpoints.where((start > 0) & (end > 0))
        .withColumn("level", F.log(start))
        .withColumn("growth", (F.log(end) - level) / (len(star.study.years) - 1))
        .groupBy("indicator_code")
        .agg(
            count.alias("member_count"),
            slope.alias("slope"),
            F.regr_intercept(growth, level).alias("intercept"),
            F.sqrt(slope_variance).alias("slope_error"),
            (has_variation(start) & (count >= MIN_POINTS)).alias("is_determined"),
        )
        .where("is_determined")
        .drop("is_determined")
    )


def compute_coverage_adjusted_trend(star: Star) -> DataFrame:
    """Estimate the members' yearly mean as if every member had reported every year.

    Values are fitted with country and year fixed effects. Eliminating the country effects
    leaves one equation per year, whose terms depend only on which set of years each member
    reports. Spark sums these terms, so the exact solution needs only a years-by-years matrix per
    indicator, regardless of the number of members.
    """
    values = star.member_timelines
    coverage_patterns = (
        values.groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list("year")).alias("years"),
            F.avg(F.col("value").cast("double")).alias("mean"),
        )
        .groupBy("indicator_code", "years")
        .agg(F.count("*").alias("members"), F.sum("mean").alias("means"))
    )
    year_count = F.array_size("years")
    year_pair_totals = (
        coverage_patterns.withColumn("year", F.explode("years"))
        .withColumn("other_year", F.explode("years"))
        .groupBy(*CROSS_SECTION_KEY, "other_year")
        .agg(
            F.sum("members").alias("member_count"),
            F.sum("means").alias("mean_total"),
            F.sum(F.col("members") / year_count).alias("weight"),
            F.sum(F.col("means") / year_count).alias("weighted_mean_total"),
        )
    )
    yearly_totals = values.groupBy(*CROSS_SECTION_KEY).agg(
        F.sum("value").cast("double").alias("value_total")
    )
    return (
        year_pair_totals.join(yearly_totals, CROSS_SECTION_KEY)
        .groupBy("indicator_code")
        .applyInPandas(
            year_effects,
            "indicator_code string, year int, member_count bigint, adjusted_mean double",
        )
    )


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _fit_share_effects(members: DataFrame) -> DataFrame:
    """Compute the means and each share's least-squares ``effect`` per indicator, by Cramer's rule."""
    share_pairs = {
        f"{a}_{b}": (F.col(a), F.col(b)) for a, b in combinations(SHARE_COLUMNS, 2)
    }
    moments = members.groupBy("indicator_code").agg(
        F.count("*").alias("members"),
        *(
            (F.sum(n).cast("double") / F.count(n)).alias(f"mean_{n}")
            for n in ["value", *SHARE_COLUMNS]
        ),
        *(F.stddev_pop(share).alias(f"spread_{share}") for share in SHARE_COLUMNS),
        *(
            F.covar_pop(share, "value").alias(f"with_{share}")
            for share in SHARE_COLUMNS
        ),
        *(correlation(*pair).alias(name) for name, pair in share_pairs.items()),
    )
    one, (r12, r13, r23) = F.lit(1.0), map(F.col, share_pairs)
    corr_matrix = [[one, r12, r13], [r12, one, r23], [r13, r23, one]]
    rhs = [F.try_divide(f"with_{share}", f"spread_{share}") for share in SHARE_COLUMNS]
    effects = {
        f"effect_{share}": F.try_divide(
            _determinant([*corr_matrix[:row], rhs, *corr_matrix[row + 1 :]]),
            _determinant(corr_matrix) * F.col(f"spread_{share}"),
        )
        for row, share in enumerate(SHARE_COLUMNS)
    }
    has_min_members = F.col("members") >= MIN_ATTRIBUTED_MEMBERS
    return moments.where(
        has_min_members & (_determinant(corr_matrix) > MIN_DETERMINANT)
    ).withColumns(effects)


def compute_gap_attribution(star: Star, attributes: DataFrame) -> DataFrame:
    """Decompose each member's end-year gap to the mean into energy mix, industry and a residual.

    Only members with a value and all three shares are included. An indicator is excluded if it has
    too few such members, or if their shares are constant or nearly collinear.
    """
    end_year_rows = star.where(F.col("year") == star.study.end_year).valued_rows
    values = end_year_rows.groupBy(*SERIES_KEY).agg(F.max("value").alias("value"))
    members = values.join(
        star.only_members(attributes.dropna(subset=SHARE_COLUMNS)), "country_code"
    )
    gap, *share_deltas = (
        F.col(name) - F.col(f"mean_{name}") for name in ["value", *SHARE_COLUMNS]
    )
    fossil, coal, industry = (
        F.col(f"effect_{n}") * delta for n, delta in zip(SHARE_COLUMNS, share_deltas)
    )
    return members.join(
        broadcast_if_small(_fit_share_effects(members)), "indicator_code"
    ).select(
        "indicator_code",
        "country_code",
        gap.alias("gap"),
        (fossil + coal).alias("mix_part"),
        industry.alias("industry_part"),
        (gap - fossil - coal - industry).alias("unexplained"),
    )
