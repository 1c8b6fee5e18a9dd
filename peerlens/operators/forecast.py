"""One-year-ahead forecasts from a linear model per indicator, pooled across members.

The next year-over-year change (step) of a series is predicted from its level, its last two steps
and its median step. The median captures the trend, and the last two steps indicate how much of
the level is noise.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.numbers import twice_median
from peerlens.operators.trends import previous_year_value
from peerlens.schemas import SERIES_KEY
from peerlens.sources.scratch import materialise
from peerlens.star import Star
from peerlens.study import HEADLINE_INDICATORS

# Prior weight of each feature. Without training data, the model extrapolates the trend.
PRIOR_WEIGHTS = {"level": 0.0, "step": 0.0, "earlier_step": 0.0, "median_step": 1.0}
PRIOR_STRENGTH = 0.01

# Steps above this fraction of the level are mostly unit errors and are excluded from training.
MAX_RELATIVE_STEP = 0.5

# Fixed-point scale for summing products of normalised features, each of which is at most 1.
_RESOLUTION = 2**20


def _build_features(star: Star, indicators: Sequence[str], year: int) -> DataFrame:
    """Build features and the ``next_value`` label for values with data in both preceding years."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    expanding_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_next = F.lead("year").over(series_window) == F.col("year") + 1
    history = star.where(
        F.col("indicator_code").isin(*indicators) & (F.col("year") <= year)
    )
    return (
        history.member_timelines.withColumn("level", F.col("value").cast("double"))
        .withColumn(
            "step", (F.col("value") - previous_year_value("value")).cast("double")
        )
        .withColumns(
            {
                "earlier_step": previous_year_value("step"),
                "steps": F.sort_array(F.collect_list("step").over(expanding_window)),
                "next_value": F.when(has_next, F.lead("value").over(series_window)),
            }
        )
        .dropna(subset=["step", "earlier_step"])
        .withColumn("median_step", twice_median(F.col("steps")) / 2)
        .drop("steps")
    )


def _fit_ridge_weights(examples: DataFrame) -> dict[str, list[float]]:
    """Fit ridge weights per indicator, normalising by level so large series don't dominate."""
    scale = F.abs("level")
    next_step = F.col("next_value") - F.col("level")
    largest_step = F.greatest(F.abs(next_step), *map(F.abs, list(PRIOR_WEIGHTS)[1:]))
    is_usable = next_step.isNotNull() & (largest_step < MAX_RELATIVE_STEP * scale)
    scaled = examples.where(is_usable).select(
        "indicator_code",
        *((F.col(name) / scale).alias(name) for name in PRIOR_WEIGHTS),
        (next_step / scale).alias("target"),
    )
    # Integer sums are independent of row order, which keeps the weights deterministic.
    product_sums = [
        F.expr(f"sum(bigint(rint({row} * {column} * {_RESOLUTION})))")
        for row in PRIOR_WEIGHTS
        for column in [*PRIOR_WEIGHTS, "target"]
    ]
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = {}
    for indicator, sums in (
        scaled.groupBy("indicator_code").agg(F.array(*product_sums)).collect()
    ):
        moments = np.reshape(sums, (len(prior), -1)) / _RESOLUTION
        lhs = moments[:, :-1] + PRIOR_STRENGTH * np.eye(len(prior))
        rhs = moments[:, -1] + PRIOR_STRENGTH * prior
        weights[indicator] = np.linalg.solve(lhs, rhs).tolist()
    return weights


def forecast_next_year(
    star: Star,
    indicators: Sequence[str] = tuple(HEADLINE_INDICATORS),
    year: int | None = None,
) -> DataFrame:
    """Forecast ``year`` for members with values in all three preceding years.

    ``year`` defaults to the study's last year. Training uses only earlier years, so ``actual``,
    where present, is a valid holdout.
    """
    year = star.study.end_year if year is None else year
    examples = materialise(_build_features(star, indicators, year), "forecast-examples")
    weights = F.lit(list(PRIOR_WEIGHTS.values()))
    for indicator, fitted in _fit_ridge_weights(
        examples.where(F.col("year") + 1 < year)
    ).items():
        weights = F.when(F.col("indicator_code") == indicator, F.lit(fitted)).otherwise(
            weights
        )
    predicted_step = sum(
        weights[index] * F.col(name) for index, name in enumerate(PRIOR_WEIGHTS)
    )
    return examples.where(F.col("year") + 1 == year).select(
        *SERIES_KEY,
        F.col("value").alias("last_value"),
        F.col("next_value").alias("actual"),
        (F.col("level") + predicted_step).alias("forecast"),
    )
