"""Exact and approximate distribution statistics for member values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.numbers import (
    correlation,
    from_unscaled,
    sample_stddev,
    score,
    to_unscaled,
)
from peerlens.limits import fits_window
from peerlens.operators.measures import ALL_YEARS
from peerlens.primitives.ordering import build_frequency_table, with_rank_stats
from peerlens.schemas import CELL_KEY, CROSS_SECTION_KEY, VALUE_TYPE
from peerlens.star import Star
from peerlens.study import HEADLINE_INDICATORS

# Quantile sketch accuracy: the rank error is at most 0.1% of the row count.
SKETCH_ACCURACY = 1_000

# Percentile ranks have a resolution of 1/128, so a binary search takes seven iterations.
PERCENTILE_RANK_BITS = 7

# Target relative standard deviation for approximate distinct counts.
DISTINCT_COUNT_RSD = 0.02


def _quartile(quartile: int) -> Column:
    """Aggregate a frequency table to the linearly interpolated quantile at ``quartile`` / 4."""
    position = (F.col("group_size") - 1) * quartile
    lower_index = F.shiftright(position, 2)
    remainder = position % 4

    def contains_index(index: Column) -> Column:
        return (index - F.col("rows_ahead")).between(0, F.col("ties") - 1).cast("long")

    weight_pct = 25 * (
        contains_index(lower_index) * (4 - remainder)
        + contains_index(lower_index + 1) * remainder
    )
    return from_unscaled(F.sum(F.col("units") * weight_pct), VALUE_TYPE.scale + 2).cast(
        "decimal(14,5)"
    )


def _build_member_frequencies(star: Star, values: DataFrame) -> DataFrame:
    """Build the member frequency table. Small groups use a window and keep one row per member."""
    if not fits_window(star.spark, star.member_count):
        return build_frequency_table(values, CROSS_SECTION_KEY, F.col("value"))
    window = Window.partitionBy(*CROSS_SECTION_KEY)
    return values.withColumns(
        {
            "units": to_unscaled(F.col("value")),
            "ties": F.lit(1),
            "rows_ahead": F.row_number().over(window.orderBy("value")) - 1,
            "group_size": F.count("*").over(window),
        }
    )


def compute_member_distribution(star: Star) -> DataFrame:
    """Compute the min, max, exact quartiles, mean and standard deviation per indicator and year.

    Quartiles come from the frequency table because Spark's exact percentile collects a group's
    distinct values in a single task's memory.
    """
    values = star.member_values
    quartiles = (
        _build_member_frequencies(star, values)
        .groupBy(*CROSS_SECTION_KEY)
        .agg(
            _quartile(1).alias("q1"),
            _quartile(2).alias("median"),
            _quartile(3).alias("q3"),
        )
    )
    summary_stats = values.groupBy(*CROSS_SECTION_KEY).agg(
        F.count("*").alias("member_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean"),
        sample_stddev(F.col("value")).alias("std_dev"),
    )
    return summary_stats.join(quartiles, CROSS_SECTION_KEY).select(
        *CROSS_SECTION_KEY,
        "member_count",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
        "mean",
        "std_dev",
    )


def compute_indicator_correlation(
    star: Star,
    first: str = HEADLINE_INDICATORS[0],
    second: str = HEADLINE_INDICATORS[1],
) -> DataFrame:
    """Compute the yearly Pearson and Spearman correlations of two indicators across members."""

    def pivot_indicator(code: str, column: Column) -> Column:
        return F.max(F.when(F.col("indicator_code") == code, column))

    value = F.col("value")
    pair_key = ["country_code", "year"]
    rows = star.valued_rows.where(F.col("indicator_code").isin(first, second))
    pairs = rows.groupBy(*pair_key).agg(
        pivot_indicator(first, value).alias("x"),
        pivot_indicator(second, value).alias("y"),
    )
    unpivoted = star.only_members(pairs.dropna()).unpivot(
        pair_key, ["x", "y"], "indicator_code", "value"
    )
    average_rank = F.col("rows_ahead") + (F.col("ties") + 1) / 2
    ranked = (
        with_rank_stats(unpivoted, CROSS_SECTION_KEY, value, star.member_count)
        .groupBy(*pair_key)
        .agg(
            *(pivot_indicator(name, value).alias(name) for name in "xy"),
            *(
                pivot_indicator(name, average_rank).alias(f"{name}_place")
                for name in "xy"
            ),
        )
    )
    return ranked.groupBy("year").agg(
        F.count("*").alias("pair_count"),
        correlation(F.col("x"), F.col("y")).alias("pearson"),
        correlation(F.col("x_place"), F.col("y_place")).alias("spearman"),
    )


def approx_quantiles(star: Star) -> DataFrame:
    """Estimate the members' p10, p50 and p90 per indicator and year from a single sketch."""
    percentiles = [10, 50, 90]
    # Unscaled integers are exact in the sketch's doubles, so each estimate is an observed value.
    sketch = F.percentile_approx(
        to_unscaled(F.col("value")),
        [percentile / 100 for percentile in percentiles],
        SKETCH_ACCURACY,
    )
    return star.member_rows.groupBy(*CROSS_SECTION_KEY).agg(
        F.count("*").alias("value_count"),
        *(
            from_unscaled(sketch[index]).cast(VALUE_TYPE).alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def approx_percentile_rank(star: Star) -> DataFrame:
    """Estimate the fraction of members strictly better than each member, without a full ranking.

    A sketch provides evenly spaced quantiles per cross-section, and a binary search counts those
    below each value. The error is less than one bucket plus the sketch error: about 0.009.
    """
    num_buckets = 2**PERCENTILE_RANK_BITS
    values = star.only_directed(star.member_values)
    values = values.withColumn("score", score(F.col("value")).cast("double"))
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    sketch = F.percentile_approx("score", probabilities, SKETCH_ACCURACY)
    cut_points = values.groupBy(*CROSS_SECTION_KEY).agg(sketch.alias("cuts"))
    bucketed = star.with_summary(values, cut_points).withColumn("below", F.lit(0))
    for bit in reversed(range(PERCENTILE_RANK_BITS)):
        probe = F.col("below") + 2**bit
        is_above_cut = F.get("cuts", probe - 1) < F.col("score")
        bucketed = bucketed.withColumn(
            "below", F.when(is_above_cut, probe).otherwise(F.col("below"))
        )
    return bucketed.select(
        *CELL_KEY, "value", (F.col("below") / num_buckets).alias("share_ahead")
    )


def approx_reporting_counts(star: Star) -> DataFrame:
    """Count values and approximate distinct countries over a cube of indicator and year."""
    levels = F.lit(["indicator_year", "indicator", "year", "total"])
    counts = star.valued_rows.cube(*CROSS_SECTION_KEY).agg(
        F.get(levels, F.grouping_id().cast("int")).alias("group_level"),
        F.count("*").alias("value_count"),
        F.approx_count_distinct("country_code", DISTINCT_COUNT_RSD).alias(
            "country_estimate"
        ),
    )
    return counts.select(
        "group_level",
        F.coalesce("indicator_code", F.lit("all")).alias("indicator_code"),
        F.coalesce(F.col("year").cast("string"), F.lit(ALL_YEARS)).alias("period"),
        "value_count",
        "country_estimate",
    )
