"""Benchmarking jobs that cover all members, rather than only the focus country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import borders, gaps, rankings, similarity, trends
from peerlens.sources.inputs import read_star, read_table
from peerlens.study import DEFAULT_STUDY, Study


def peer_group_benchmark(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each member with its peer group's mean and rank it within the group."""
    return rankings.peer_group_benchmark(read_star(spark, data_dir, study))


def baseline_comparison(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare the unweighted mean, population-weighted mean and aggregate baselines."""
    population = read_table(spark, data_dir, "country_population")
    return gaps.compare_baselines(read_star(spark, data_dir, study), population)


def gap_convergence(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report whether each member converged towards or diverged from the member mean."""
    return gaps.gap_convergence(read_star(spark, data_dir, study))


def progress_vs_position(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each member's improvement in value with its change in rank."""
    return rankings.progress_vs_position(read_star(spark, data_dir, study))


def rank_movement(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each member's year-over-year change in rank."""
    return rankings.rank_movement(read_star(spark, data_dir, study))


def leaders_and_laggards(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the top three and the bottom three of every peer group."""
    return rankings.leaders_and_laggards(read_star(spark, data_dir, study))


def rank_neighbours(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the members within three positions of the focus country in every ranking."""
    return rankings.rank_neighbours(read_star(spark, data_dir, study))


def most_improved(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the ten most improved members per indicator, by absolute and by percent change."""
    return rankings.most_improved(read_star(spark, data_dir, study))


def country_scorecard(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarise each member's performance on both headline indicators in one row."""
    return rankings.country_scorecard(read_star(spark, data_dir, study))


def neighbour_benchmark(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each member with the members that border it."""
    border_edges = read_table(spark, data_dir, "country_borders")
    return borders.neighbour_benchmark(read_star(spark, data_dir, study), border_edges)


def lagging_regions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group bordering members that end the period worse than the mean into connected regions."""
    border_edges = read_table(spark, data_dir, "country_borders")
    return borders.lagging_regions(read_star(spark, data_dir, study), border_edges)


def nearest_peer_for_all(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find each member's nearest peer by value, per indicator and year."""
    return similarity.find_nearest_peers(read_star(spark, data_dir, study))


def similar_profiles_to_focus(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the ten members whose time series are closest to the focus country's, per indicator."""
    return similarity.find_profiles_similar_to_focus(read_star(spark, data_dir, study))


def biggest_yoy_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years with the largest annual increase and decrease in each series."""
    return trends.biggest_shifts(read_star(spark, data_dir))


def improvement_consistency(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure how consistently each member improves, using streaks and volatility."""
    return trends.improvement_consistency(read_star(spark, data_dir, study))


def yoy_acceleration(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Label each member's annual progress as accelerating, steady or decelerating."""
    return trends.acceleration(read_star(spark, data_dir, study))
