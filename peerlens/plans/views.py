"""Jobs that build the report's analytical views and their validation reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.operators import gaps, loading, rankings, trends, views
from peerlens.primitives.grouping import union_with_label
from peerlens.session import run_concurrently
from peerlens.sources.inputs import read_star
from peerlens.sources.reports import write_sorted_report
from peerlens.sources.warehouse import Warehouse
from peerlens.study import DEFAULT_STUDY, Study


def focus_gap_to_peer_mean(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the focus country's gap to the unweighted member mean per year."""
    return gaps.focus_gap_to_peer_mean(read_star(spark, data_dir, study))


def focus_gap_to_aggregate(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the focus country's gap to the publisher's aggregate per year."""
    return gaps.compute_focus_gap_to_aggregate(read_star(spark, data_dir, study))


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's change from the previous reported year in its series."""
    return trends.yoy_change(read_star(spark, data_dir))


def country_rankings(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank all countries per indicator and year, best first by the indicator's direction."""
    return rankings.country_rankings(read_star(spark, data_dir, study))


def change_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each series between its first and last year."""
    return trends.change_over_period(read_star(spark, data_dir))


def trend_index(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rebase each series to 100 in the base year, so different scales can share a chart."""
    return trends.trend_index(read_star(spark, data_dir, study))


def cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compound annual growth rate of each series."""
    return trends.cagr(read_star(spark, data_dir))


def flat_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the fact table joined to both dimensions, for BI tools that import a single table."""
    mart_df = loading.flat_mart(read_star(spark, data_dir))
    return Warehouse(spark, out_dir).publish("flat_mart", mart_df)


def publish_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Register the seven temporary views and return their row counts per indicator.

    The views are session-scoped. If ``out_dir`` is set, they are also written to the warehouse's
    ``views`` directory for other tools to import.
    """
    names = views.register(read_star(spark, data_dir, study))
    if out_dir:
        for name in names:
            published_df = Warehouse(spark, out_dir).publish(
                f"views/{name}", spark.table(name)
            )
            published_df.createOrReplaceTempView(name)
    union_df = union_with_label(
        {name: spark.table(name).select("indicator_code") for name in names},
        "view_name",
    )
    return union_df.groupBy("view_name", "indicator_code").agg(
        F.count("*").alias("row_count")
    )


def query_views(
    spark: SparkSession, data_dir: str, statement: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Run an ad-hoc SQL query against the seven views."""
    views.register(read_star(spark, data_dir, study))
    return spark.sql(statement)


def exploratory_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write three sorted reports for manual validation and return their numbered lines."""
    warehouse = Warehouse(spark, out_dir)
    with views.validation_reports(read_star(spark, data_dir, study)) as reports:
        writers = [
            partial(
                write_sorted_report,
                warehouse,
                f"reports/{name}",
                df,
                order_by,
                in_ranges=True,
            )
            for name, (df, order_by) in reports.items()
        ]
        return union_with_label(
            dict(zip(reports, run_concurrently(spark, *writers))), "report"
        )
