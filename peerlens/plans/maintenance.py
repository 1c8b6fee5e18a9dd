"""Table maintenance jobs: reloads, merges, repairs, snapshots and exports.

Jobs that modify a table seed it from the data directory if it doesn't exist in the warehouse
yet. The data directory itself is never written to.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.operators import loading, merging, revisions, trends, wide
from peerlens.schemas import CELL_KEY, SERIES_KEY
from peerlens.session import run_concurrently
from peerlens.sources.inputs import read_staging, read_star, read_table
from peerlens.sources.tsv import write_wide_tsv
from peerlens.sources.upserts import UpsertTable
from peerlens.sources.warehouse import Warehouse
from peerlens.star import Star
from peerlens.study import (
    DEFAULT_STUDY,
    EMISSIONS,
    HEADLINE_INDICATORS,
    HEADLINE_SERIES,
    Study,
)

MID_2026 = datetime(2026, 7, 1, tzinfo=UTC)


def _get_indicator_mappings(star: Star, indicators: Sequence[str]) -> DataFrame:
    """Return the dimension rows for ``indicators``, raising if any has no series mapping."""
    requested = star.indicators.where(F.col("indicator_code").isin(*indicators))
    mapped = requested.dropna(subset=["dataset", "series_item", "series_unit"])
    if unmapped := set(indicators) - {row.indicator_code for row in mapped.collect()}:
        raise ValueError(f"dim_indicator maps no series to {sorted(unmapped)}")
    return mapped


def reload_indicator(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    indicator: str = EMISSIONS.indicator_code,
) -> DataFrame:
    """Overwrite one indicator's partition from staging, and return the full fact table."""
    star = read_star(spark, data_dir)
    fact = Warehouse(spark, out_dir).fact
    staging = read_staging(spark, data_dir)
    if builtin_specs := [
        spec for spec in HEADLINE_SERIES if spec.indicator_code == indicator
    ]:
        staged = loading.load_series(staging, builtin_specs, star.countries)
    else:
        staged = loading.load_mapped_series(
            staging, _get_indicator_mappings(star, [indicator]), star.countries
        )
    fact.seed(star.fact)
    fact.replace_partitions(staged, [indicator])
    return fact.read()


def reload_mapped_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    indicators: Sequence[str] | None = None,
) -> DataFrame:
    """Reload the given mapped indicators (all by default) from staging, and return the fact table.

    Partitions of indicators with no staged rows are left untouched.
    """
    star = read_star(spark, data_dir)
    fact = Warehouse(spark, out_dir).fact
    mappings = (
        star.indicators
        if indicators is None
        else _get_indicator_mappings(star, indicators)
    )
    staged = loading.load_mapped_series(
        read_staging(spark, data_dir), mappings, star.countries
    )
    fact.seed(star.fact)
    fact.replace_partitions(staged)
    return fact.read()


def upsert_staging_into_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged headline indicators into the fact table, and return the per-cell merge log."""
    warehouse = Warehouse(spark, out_dir)
    star = read_star(spark, data_dir)
    fact = warehouse.fact
    fact.seed(star.fact)
    merged = merging.merge_cells(
        stored=fact.read().where(F.col("indicator_code").isin(HEADLINE_INDICATORS)),
        staged=loading.load_series(
            read_staging(spark, data_dir), HEADLINE_SERIES, star.countries
        ),
    )
    merge_log = warehouse.publish("fact_merge_log", merged)
    fact.replace_partitions(merge_log, HEADLINE_INDICATORS)
    return merge_log


def upsert_country_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert valid updates into the country dimension, and quarantine the rejected ones."""
    warehouse = Warehouse(spark, out_dir)
    updates = read_table(spark, data_dir, "country_updates")
    source_dir = warehouse.root if warehouse.table("dim_country").exists() else data_dir
    merged = merging.merge_countries(
        read_table(spark, source_dir, "dim_country"), updates
    )
    rejected = merging.find_rejected_country_updates(updates)
    stored, _ = run_concurrently(
        spark,
        lambda: warehouse.publish("dim_country", merged),
        lambda: warehouse.publish("quarantined_country_updates", rejected),
    )
    return stored


def compact_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the fact table, with one row per cell."""
    cells = merging.deduplicate_cells(
        read_table(spark, data_dir, "fact_indicator_value")
    )
    return Warehouse(spark, out_dir).publish("compacted_fact", cells)


def fact_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moment: datetime = MID_2026,
) -> DataFrame:
    """Write a point-in-time snapshot of the fact table, to reproduce a past report."""
    snapshot = revisions.get_fact_as_of(
        read_table(spark, data_dir, "fact_indicator_value"),
        read_table(spark, data_dir, "value_revisions"),
        moment,
    )
    table_name = f"fact_as_of_{moment.astimezone(UTC):%Y%m%dT%H%M%S}"
    return Warehouse(spark, out_dir).publish(table_name, snapshot)


def revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the version history of revised values, with their validity intervals."""
    history = revisions.build_version_history(
        read_table(spark, data_dir, "value_revisions")
    )
    return Warehouse(spark, out_dir).publish("revision_history", history)


def incremental_yoy_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the revision feed to the materialised year-over-year view, and return the changelog."""
    warehouse = Warehouse(spark, out_dir)
    initial_yoy = trends.yoy_change(read_star(spark, data_dir))
    view = UpsertTable(
        warehouse,
        "yoy_change",
        initial_yoy.schema,
        CELL_KEY,
        bucket_by=SERIES_KEY,
        spread_by=SERIES_KEY,
    )
    view.seed(initial_yoy)
    feed = read_table(spark, data_dir, "value_revisions")
    stored = view.read(near=revisions.clean_revisions(feed))
    changes = warehouse.publish(
        "yoy_change_delta", revisions.compute_yoy_changelog(stored, feed)
    )
    new_rows = changes.withColumnsRenamed(
        {"new_value": "value", "new_yoy": "yoy_change"}
    )
    view.upsert(new_rows, removes=F.col("change_type") == "delete")
    return changes


def export_wide_tsv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Export the fact table to a timestamped directory as wide TSV files like the downloads."""
    series = wide.to_wide(read_star(spark, data_dir, study))
    export_rows = series.drop(*SERIES_KEY)
    export_dir = f"wide_export/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    write_wide_tsv(export_rows, Warehouse(spark, out_dir).path(export_dir))
    return series.select(
        *SERIES_KEY, F.concat_ws("\t", *export_rows.columns).alias("line")
    )
