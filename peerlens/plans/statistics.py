"""Jobs that compute distributions, approximate statistics and models across all members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import (
    clubs,
    clustering,
    distribution,
    forecast,
    profile_search,
    regression,
)
from peerlens.sources.inputs import read_star, read_table
from peerlens.study import DEFAULT_STUDY, Study


def member_distribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the exact quartiles and spread of member values per year."""
    return distribution.compute_member_distribution(read_star(spark, data_dir, study))


def emissions_renewables_correlation(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the correlation between members' emissions and renewables per year."""
    return distribution.compute_indicator_correlation(read_star(spark, data_dir, study))


def approx_member_quantiles(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the trend chart's quantile bands in one pass, without ranking the values."""
    return distribution.approx_quantiles(read_star(spark, data_dir, study))


def approx_percentile_standing(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the fraction of members ranked above each member; cheaper than exact ranking."""
    return distribution.approx_percentile_rank(read_star(spark, data_dir, study))


def approx_reporting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting countries by indicator, by year, by both and overall."""
    return distribution.approx_reporting_counts(read_star(spark, data_dir))


def approx_similar_profiles(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find each member's three approximate nearest neighbours by emissions time series."""
    return profile_search.find_similar_profiles(read_star(spark, data_dir, study))


def coverage_adjusted_trend(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Adjust the member mean for changes in which members report each year."""
    return regression.compute_coverage_adjusted_trend(read_star(spark, data_dir, study))


def trend_projection(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Extrapolate each member's linear trend to 2030."""
    return regression.trend_projection(read_star(spark, data_dir, study))


def catch_up_regression(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Test each indicator for beta convergence (slower growth from higher initial values)."""
    return regression.fit_catch_up_regression(read_star(spark, data_dir, study))


def gap_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate how much of each member's gap to the mean its energy mix and industry explain."""
    attributes_df = read_table(spark, data_dir, "country_attributes")
    return regression.compute_gap_attribution(
        read_star(spark, data_dir, study), attributes_df
    )


def next_year_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast each headline indicator's final year from prior years and include the actuals."""
    return forecast.forecast_next_year(read_star(spark, data_dir, study))


def profile_clusters(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group members into six clusters by their first and last headline indicator values."""
    return clustering.profile_clusters(read_star(spark, data_dir, study))


def convergence_clubs(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Identify emissions convergence clubs and the members that belong to no club."""
    return clubs.convergence_clubs(read_star(spark, data_dir, study))
