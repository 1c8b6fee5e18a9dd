"""Trend metrics for annual time series.

Rows are deduplicated before any window function, so each window has one row per year of a series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from peerlens.functions.numbers import percent_of, sample_stddev, score
from peerlens.functions.text import label_by_sign
from peerlens.primitives.cells import (
    series_pack_window,
    repartition_by_series,
    pack,
    to_cells,
    to_series_partitioned_cells,
    unpack,
    with_annual_deltas,
    build_year_array,
)
from peerlens.schemas import CELL_KEY, SERIES_KEY
from peerlens.star import Star

# Roots are computed in floating point, so treat a rate this close to a rounding tie as a tie.
_HALF_TOLERANCE = 1e-9


def _series_year_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("year")


def with_yoy_change(cells: DataFrame) -> DataFrame:
    """Add each cell's change from the closest earlier year in its series.

    Missing years are skipped; years that are present with a null value are not.
    """
    return cells.withColumn(
        "yoy_change", F.col("value") - F.lag("value").over(_series_year_window())
    )


def yoy_change(star: Star) -> DataFrame:
    """Return every cell of the fact table with its year-over-year change."""
    return with_yoy_change(to_series_partitioned_cells(star.fact))


def _get_series_endpoints(rows: DataFrame) -> DataFrame:
    """Return the first and last year of each series, with their values."""
    cells = to_cells(rows)
    return cells.groupBy(*SERIES_KEY).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("start_value"),
        F.max_by("value", "year").alias("end_value"),
    )


def change_over_period(star: Star, skip_missing: bool = False) -> DataFrame:
    """Compute the absolute and percent change between the first and last year of each series.

    With ``skip_missing``, the endpoints are the first and last years with a non-null value.
    """
    change = F.col("end_value") - F.col("start_value")
    percent = (
        F.try_divide(change.cast("double"), F.col("start_value").cast("double")) * 100
    )
    endpoints = _get_series_endpoints(star.valued_rows if skip_missing else star.fact)
    return endpoints.withColumns({"absolute_change": change, "percent_change": percent})


def cagr(star: Star) -> DataFrame:
    """Compute the compound annual growth rate between each series' endpoints, where defined."""
    start = F.col("start_value")
    end = F.col("end_value")
    periods = F.col("periods")
    rate = (F.pow(end.cast("double") / start.cast("double"), 1.0 / periods) - 1) * 100
    return (
        _get_series_endpoints(star.valued_rows)
        .withColumn("periods", F.col("last_year") - F.col("first_year"))
        .where((periods > 0) & (start > 0) & (end >= 0))
        .withColumn("cagr_percent", F.round(rate + F.signum(rate) * _HALF_TOLERANCE, 2))
    )


def trend_index(star: Star) -> DataFrame:
    """Index each series to 100 in the base year, dropping series with a null or zero base value."""
    base_year = star.study.base_year
    pack_base_value = F.get("value", (base_year - F.col("span_start")).try_cast("int"))
    base_value = F.max(pack_base_value).over(Window.partitionBy(*SERIES_KEY))
    index = percent_of(F.col("value"), F.col("base_value"), 17, 2)
    packs = repartition_by_series(pack(star.fact), star.row_count).withColumn(
        "base_value", base_value
    )
    cells = unpack(packs.where(F.col("base_value") != 0))
    return cells.select(
        *CELL_KEY, "value", "base_value", index.alias(f"trend_index_{base_year}_100")
    )


def previous_year_value(col_name: str) -> Column:
    """Return a column's value for the series' previous calendar year, or null if it is missing."""
    is_consecutive = F.lag("year").over(_series_year_window()) + 1 == F.col("year")
    return F.when(is_consecutive, F.lag(col_name).over(_series_year_window()))


def _with_annual_delta(values: DataFrame) -> DataFrame:
    return values.withColumn("step", F.col("value") - previous_year_value("value"))


def biggest_shifts(star: Star) -> DataFrame:
    """Find each series' largest annual increase and decrease, breaking ties by earliest year."""
    delta, year = F.col("step"), F.col("year")
    series_window = Window.partitionBy(*SERIES_KEY)
    packs = with_annual_deltas(
        repartition_by_series(pack(star.valued_rows), star.row_count)
    ).withColumns(
        {
            "highest": F.max(F.array_max(delta)).over(series_window),
            "lowest": F.min(F.array_min(delta)).over(series_window),
        }
    )
    is_highest = delta == F.col("highest")
    is_lowest = delta == F.col("lowest")
    flags = {"is_rise": (delta > 0) & is_highest, "is_fall": (delta < 0) & is_lowest}
    extremes = unpack(packs).where(is_highest | is_lowest).withColumns(flags)
    return extremes.groupBy(*SERIES_KEY).agg(
        F.min(F.when(F.col("is_rise"), year)).alias("rise_year"),
        F.max(F.when(F.col("is_rise"), delta)).alias("biggest_rise"),
        F.min(F.when(F.col("is_fall"), year)).alias("fall_year"),
        F.min(F.when(F.col("is_fall"), delta)).alias("biggest_fall"),
    )


def improvement_consistency(star: Star) -> DataFrame:
    """Compute the count of improving years, longest streak and volatility per member series."""

    def is_improvement(delta: Column) -> Column:
        return F.coalesce(score(delta) < 0, F.lit(False))

    def get_streak_reset_year(offset: int) -> Column:
        return F.when(
            ~is_improvement(F.get("step", offset)), F.col("span_start") + offset
        )

    def get_latest_reset_year(offset: int) -> Column:
        return F.greatest(
            "earlier_break", *(F.get("breaks", i) for i in range(offset + 1))
        )

    preceding_window = series_pack_window().rowsBetween(Window.unboundedPreceding, -1)
    packs = (
        with_annual_deltas(
            repartition_by_series(
                star.only_directed(star.member_packs()), star.row_count
            )
        )
        .withColumn("breaks", build_year_array(get_streak_reset_year))
        .withColumn(
            "earlier_break", F.max(F.array_max("breaks")).over(preceding_window)
        )
        .withColumn("last_break", build_year_array(get_latest_reset_year))
    )
    return (
        unpack(packs)
        .withColumn("streak", (F.col("year") - F.col("last_break")).cast("int"))
        .where(F.col("step").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("step_count"),
            F.count_if(is_improvement(F.col("step")))
            .cast("int")
            .alias("improving_count"),
            F.max("streak").alias("longest_streak"),
            sample_stddev(F.col("step")).alias("volatility"),
        )
    )


def acceleration(star: Star) -> DataFrame:
    """Compute the change in each member's annual delta, labelled by the indicator's direction."""
    change = F.col("step") - F.col("previous_change")
    return (
        _with_annual_delta(star.only_directed(star.member_timelines))
        .withColumn("previous_change", previous_year_value("step"))
        .where(change.isNotNull())
        .select(
            *SERIES_KEY,
            "year",
            F.col("step").alias("yoy_change"),
            "previous_change",
            change.alias("acceleration"),
            label_by_sign(
                score(change), "accelerating", "steady", "decelerating"
            ).alias("pace"),
        )
    )
