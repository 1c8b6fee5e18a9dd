"""Tests for the warehouse output and idempotency of maintenance jobs."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from peerlens.plans import maintenance, quality, sql, views
from peerlens.schemas import CELL_KEY
from peerlens.sources.upserts import UpsertTable
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    assert_same_rows,
    run_reference_query,
    timestamp_at_hour,
    collect_by_key,
    get_parquet_mtimes,
    query_folder,
    session_settings,
    stopping_before,
    as_tuples,
    write_tables,
)


def test_reload_overwrites_one_partition_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    maintenance.reload_indicator(spark, awkward_dir, warehouse.root)
    mtimes_before = get_parquet_mtimes(warehouse.root)
    with stopping_before("fact_indicator_value"):
        maintenance.reload_indicator(spark, awkward_dir, warehouse.root)
    fact = maintenance.reload_indicator(spark, awkward_dir, warehouse.root)
    assert_matches_sql(fact, awkward_dir, "reload_indicator")
    changed_files = get_parquet_mtimes(warehouse.root).items() ^ mtimes_before.items()
    assert {path.parent.name for path, _ in changed_files} == {"indicator_code=GHG_PC"}


@pytest.fixture
def mapped_dir(tmp_path):
    """Input data where GAS and OIL have loadable staging rows, COAL has none and WOOD is unmapped."""
    codes = ["GAS", "OIL", "COAL", "WOOD"]
    return write_tables(
        tmp_path / "data",
        dim_country=[("PL",), ("AT",)],
        dim_indicator=[
            *((c, *[None] * 6, "emissions", c, "T") for c in codes[:3]),
            ("WOOD",),
        ],
        fact_indicator_value=[("AT", 2013, code, 1) for code in codes],
        stg_emissions=[("A,GAS,T,PL", "2"), ("A,OIL,T,PL", "3"), ("A,COAL,T,XX", "4")],
    )


@pytest.mark.parametrize(
    ("job", "choice", "reloaded"),
    [
        (maintenance.reload_indicator, "GAS", {"GAS": 2}),
        (maintenance.reload_mapped_indicators, ["OIL", "COAL"], {"OIL": 3}),
        (maintenance.reload_mapped_indicators, None, {"GAS": 2, "OIL": 3}),
    ],
)
def test_reload_supports_any_mapped_indicator(
    spark, mapped_dir, warehouse, job, choice, reloaded
):
    fact = job(spark, mapped_dir, warehouse.root, choice).dropna()
    original_values = dict.fromkeys(["GAS", "OIL", "COAL", "WOOD"], 1)
    assert collect_by_key(fact, "indicator_code", "value") == original_values | reloaded
    (history_dir,) = warehouse.fact.history_folders()
    assert {
        path.parent.name.partition("=")[2] for path in get_parquet_mtimes(history_dir)
    } == set(reloaded)


def test_reload_rejects_unmapped_indicator(spark, mapped_dir, warehouse):
    with pytest.raises(ValueError, match="maps no series to .'WOOD'"):
        maintenance.reload_indicator(spark, mapped_dir, warehouse.root, "WOOD")


def test_fact_upsert_is_idempotent(spark, awkward_dir, warehouse):
    first_run = maintenance.upsert_staging_into_fact(spark, awkward_dir, warehouse.root)
    first_run = spark.createDataFrame(first_run.toArrow())
    second_run = maintenance.upsert_staging_into_fact(
        spark, awkward_dir, warehouse.root
    )
    assert {row.action for row in second_run.collect()} == {"unchanged", "kept"}

    original_df = spark.read.parquet(f"{awkward_dir}/fact_indicator_value.parquet")
    unaffected_df = original_df.where("indicator_code NOT IN ('GHG_PC', 'REN_SHARE')")
    assert_same_rows(
        warehouse.fact.read(), unaffected_df.union(first_run.select(*CELL_KEY, "value"))
    )


def test_country_dimension_upsert_is_idempotent(spark, awkward_dir, warehouse):
    first_run = maintenance.upsert_country_dimension(spark, awkward_dir, warehouse.root)
    first_run = spark.createDataFrame(first_run.toArrow())
    second_run = maintenance.upsert_country_dimension(
        spark, awkward_dir, warehouse.root
    )
    assert_same_rows(second_run, first_run.withColumn("action", F.lit("unchanged")))


def test_incremental_refresh_matches_full_recomputation(spark, awkward_dir, warehouse):
    with stopping_before("yoy_change"):
        maintenance.incremental_yoy_refresh(spark, awkward_dir, warehouse.root)
    changes = maintenance.incremental_yoy_refresh(spark, awkward_dir, warehouse.root)
    assert_matches_sql(changes, awkward_dir, "incremental_yoy_refresh")
    assert maintenance.incremental_yoy_refresh(
        spark, awkward_dir, warehouse.root
    ).isEmpty()

    recompute_sql = sql.with_definitions("""SELECT * EXCLUDE (revision_id),
            value - lag(value) OVER (PARTITION BY country_code, indicator_code ORDER BY year)
        FROM revised_cells""")
    view = UpsertTable(
        warehouse, "yoy_change", views.yoy_change(spark, awkward_dir).schema, CELL_KEY
    )
    assert_same_rows(view.read(), query_folder(awkward_dir, recompute_sql))


def test_snapshot_after_last_arrival_includes_all_revisions(spark, awkward_dir):
    snapshot = maintenance.fact_as_of(
        spark, awkward_dir, moment=timestamp_at_hour(10_000)
    )
    assert_matches_sql(snapshot, awkward_dir, "stream_revision_upsert")


def test_snapshot_rejects_naive_datetime(spark, awkward_dir):
    with pytest.raises(ValueError, match="time zone"):
        maintenance.fact_as_of(spark, awkward_dir, moment=datetime(2026, 7, 1))


def test_tsv_export_round_trips_values(spark, awkward_dir, warehouse):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        maintenance.export_wide_tsv(spark, awkward_dir, warehouse.root)
    files = list(Path(warehouse.root).rglob("part-*"))
    actual = []
    for path in files:
        header, *lines = (
            line.split("\t") for line in path.read_text("utf-8").splitlines()
        )
        for key, *values in lines:
            actual += [
                (key, year, text)
                for year, text in zip(header[1:], values)
                if text != ":"
            ]
    expected = run_reference_query(
        awkward_dir,
        """SELECT indicator_code || ',' || country_code, year::VARCHAR, value::VARCHAR
        FROM valued_cells WHERE year BETWEEN 2013 AND 2024""",
    )
    assert len(files) > 1
    assert sorted(actual) == sorted(expected)


def test_validation_reports_are_written_in_sort_order(spark, awkward_dir, warehouse):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        views.exploratory_reports(spark, awkward_dir, warehouse.root)
    expected = as_tuples(
        query_folder(awkward_dir, sql.build_statement("exploratory_reports"))
    )
    for name in ("yoy", "rank", "gap"):
        paths = sorted(get_parquet_mtimes(warehouse.path(f"reports/{name}")))
        actual = [
            row for path in paths for row in as_tuples(pq.ParquetFile(path).read())
        ]
        assert actual == [row[2:] for row in sorted(expected) if row[0] == name]


def test_unparseable_fields_are_quarantined_with_raw_text(
    spark, awkward_dir, warehouse
):
    counts = quality.cell_quality_report(spark, awkward_dir, warehouse.root)
    quarantined_df = spark.read.parquet(warehouse.path("quarantined_fields"))
    group_cols = ["dataset", "year"]
    assert_same_rows(
        quarantined_df.groupBy(*group_cols).count(),
        counts.select(*group_cols, "invalid_count"),
    )
    assert {"n/a", "12,5", "\t3"} <= {row.field for row in quarantined_df.collect()}
    assert "raw_key" in quarantined_df.columns


def test_rejected_country_updates_are_quarantined_with_reason(
    spark, awkward_dir, warehouse
):
    maintenance.upsert_country_dimension(spark, awkward_dir, warehouse.root)
    expected = run_reference_query(
        awkward_dir,
        """SELECT update_id, CASE
            WHEN coalesce(country_code, '') = '' THEN 'missing_code'
            WHEN length(country_code) > 10 THEN 'code_too_long'
            WHEN (is_eu27 IN (0, 1) AND is_aggregate IN (0, 1)) IS NOT TRUE THEN 'bad_flags'
        END AS reason FROM country_updates WHERE reason IS NOT NULL""",
    )
    quarantined_df = spark.read.parquet(warehouse.path("quarantined_country_updates"))
    assert collect_by_key(quarantined_df, "update_id", "reason") == dict(expected)


def test_integrity_violations_are_quarantined_with_rule_name(
    spark, awkward_dir, warehouse
):
    quality.star_integrity_checks(spark, awkward_dir, warehouse.root)
    quarantined_df = spark.read.parquet(warehouse.path("quarantined_star_rows"))
    codes_by_rule = dict(
        quarantined_df.groupBy("rule_name").agg(F.collect_set("country_code")).collect()
    )
    assert set(codes_by_rule["unknown_country"]) == {"ZZ", " de ", "åx"}
    assert set(codes_by_rule["bad_flags"]) == {"BOTH", "NOFLAG", "ELEVENCHARS"}
    assert set(codes_by_rule["too_long"]) == {"BOTH", "ELEVENCHARS"}
