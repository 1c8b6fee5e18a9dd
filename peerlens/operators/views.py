"""Standard views and validation reports for the star schema."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.limits import estimate_task_count
from peerlens.operators import gaps, loading, rankings, trends
from peerlens.primitives.cells import repartition_by_series, pack, unpack
from peerlens.schemas import CROSS_SECTION_KEY, SERIES_KEY
from peerlens.sources.scratch import held
from peerlens.star import Star

VIEWS = {
    "focus_gap_to_peer_mean": gaps.focus_gap_to_peer_mean,
    "yoy_change": trends.yoy_change,
    "country_rankings": rankings.country_rankings,
    "change_over_period": trends.change_over_period,
    "trend_index": trends.trend_index,
    "cagr": trends.cagr,
    "flat_mart": loading.flat_mart,
}


def register(star: Star) -> list[str]:
    """Create or replace every temporary view in the session, and return their names."""
    for name, build_view in VIEWS.items():
        build_view(star).createOrReplaceTempView(name)
    return list(VIEWS)


@contextmanager
def validation_reports(star: Star) -> Iterator[dict[str, tuple[DataFrame, list[str]]]]:
    """Yield the change, rank and gap reports for cells with complete keys, with their sort columns.

    Each report is range-partitioned in its sort order. Write the reports inside the ``with`` block,
    while their shared input is still materialised.
    """

    def build_report(rows: DataFrame, metric_col: str) -> DataFrame:
        metric = F.col(metric_col).cast("decimal(13,3)")
        return rows.select(*SERIES_KEY, "year", "value", metric.alias("result"))

    packs = pack(star.keyed_rows)
    cells = unpack(packs)
    focus_gaps = gaps.compute_focus_gap_to_aggregate(
        replace(star, fact=cells)
    ).withColumns(
        {"country_code": F.lit(star.study.focus), "value": F.col("focus_value")}
    )
    # Size tasks by row count. Spark would size them by input bytes, ignoring how many unpacked
    # cells each task must sort, either explicitly or when shuffling to many partitions.
    row_count = star.cross_section_rows.total
    with held(repartition_by_series(packs, row_count)) as repartitioned:
        # One range shuffle on a report's leading keys serves both its window and its sort order.
        series = repartitioned.repartitionByRange(
            estimate_task_count(star.spark, row_count), *SERIES_KEY
        )
        changes = trends.with_yoy_change(unpack(series))
        ranks = rankings.rank_countries(
            star, unpack(repartitioned), stored=True, listed_by="country_code"
        )
        yield {
            "yoy": (build_report(changes, "yoy_change"), [*SERIES_KEY, "year"]),
            "rank": (
                build_report(ranks, "rank_in_eu"),
                [*CROSS_SECTION_KEY, "result", "country_code"],
            ),
            "gap": (
                build_report(focus_gaps, "gap").repartitionByRange(*CROSS_SECTION_KEY),
                CROSS_SECTION_KEY,
            ),
        }
