"""Scaling tests for shuffle counts, write volume and partition sizing, using synthetic tables."""

from __future__ import annotations

import re
from dataclasses import replace
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens import limits
from peerlens.cli import discover_jobs
from peerlens.primitives.ordering import RangeBlocks
from peerlens.sources.inputs import read_star, read_table
from peerlens.sources.upserts import UpsertTable
from peerlens.sources.warehouse import Table
from peerlens.streaming.monitoring import RevisionAlertsSink
from peerlens.streaming.revised_fact import FocusGapSink, RevisedFactSink
from peerlens.streaming.sink import TableSink
from tests.support import (
    HEADLINE_DIMENSION,
    assert_matches_sql,
    timestamp_at_hour,
    get_parquet_mtimes,
    session_settings,
    write_tables,
)

CODES = ["PL", *(f"C{i}" for i in range(399))]
FACT_ROWS = len(CODES) * 12

SMALL_TASKS_CONF = {limits.TASK_ROWS_KEY: "400"}
LARGE_GROUPS_CONF = {
    limits.MAX_GROUP_ROWS_KEY: "100",
    limits.MAX_BROADCAST_ROWS_KEY: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("scaling"),
        fact_indicator_value=[
            (code, year, "GHG_PC", i * year % 311)
            for i, code in enumerate(CODES)
            for year in range(2013, 2025)
        ],
        dim_country=[(code, None, 1, 0, "bloc") for code in CODES],
        dim_indicator=HEADLINE_DIMENSION,
        report_selections=[
            (1, None, None, None, None),
            (2, ["GHG_PC"], 2020, 2020, []),
            (3, ["GHG_PC"], 2020, 2020, ["C5", "C7", "C9", "PL", None]),
        ],
        value_revisions=[
            (
                i,
                timestamp_at_hour(i),
                timestamp_at_hour(99),
                CODES[i % 7],
                2015,
                "GHG_PC",
                i,
                i == 9,
            )
            for i in range(12)
        ],
    )


@pytest.fixture
def explained(spark, capsys):
    def get_plan(df: DataFrame) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[-1]

    return get_plan


@pytest.fixture
def checked_plan(spark, data_dir, explained):
    """Run a job, check its result against the reference SQL, and return the physical plan."""

    def run_job(name: str, conf: dict[str, str]) -> str:
        with session_settings(spark, conf):
            result = discover_jobs()[name](spark, data_dir)
            assert_matches_sql(result, data_dir, name)
            return explained(result)

    return run_job


def get_explicit_partition_counts(plan: str) -> set[int]:
    """Return the partition counts the library sets explicitly when repartitioning by country."""
    return set(
        map(int, re.findall(r"\(country_code.* (\d+)\), REPARTITION_BY_NUM", plan))
    )


def test_ranking_lists_sort_only_selected_members_and_those_passing_threshold(
    checked_plan,
):
    plan = checked_plan("selection_ranking_insights", {})
    assert "lead_bar" in plan
    assert "explode(array(country_code" not in plan


def assert_ranked_in_one_pass(plan: str) -> None:
    """Assert that block totals need no shuffle by value and no filter repeats the pivot search."""
    assert "windowspecdefinition(block" in plan
    assert not re.search(r"hashpartitioning\(.*number#", plan)
    assert not re.search(r"(Filter|Join) .*pivots#\d+\[", plan)


def test_countries_are_ranked_directly_from_fact_table(checked_plan):
    plan = checked_plan("country_rankings", LARGE_GROUPS_CONF)
    assert_ranked_in_one_pass(plan)
    assert "unranked" not in plan


def test_selection_mean_partitions_scale_with_row_count(checked_plan):
    plan = checked_plan("selection_focus_rank", {limits.TASK_ROWS_KEY: "40"})
    assert max(get_explicit_partition_counts(plan)) >= 2 * len(CODES) // 40


@pytest.fixture
def written_plans(monkeypatch, explained):
    """Capture the physical plan of the latest write to each table."""
    plans, original_save = {}, Table._save

    def save_spy(table: Table, df: DataFrame, *args) -> None:
        with lock:
            plans[table.name] = explained(df)
        original_save(table, df, *args)

    lock = Lock()
    monkeypatch.setattr(Table, "_save", save_spy)
    return plans


def test_rank_report_is_ranked_in_one_pass(checked_plan, written_plans):
    checked_plan("exploratory_reports", LARGE_GROUPS_CONF)
    assert_ranked_in_one_pass(written_plans["reports/rank"])


def test_view_counts_avoid_fact_table_copy_and_sort_merge_join(checked_plan):
    plan = checked_plan("publish_views", LARGE_GROUPS_CONF)
    assert "unranked" not in plan
    assert re.search(r"ShuffledHashJoin \[country_code", plan)


def test_peer_groups_are_ranked_in_one_pass(checked_plan):
    assert_ranked_in_one_pass(checked_plan("peer_group_benchmark", LARGE_GROUPS_CONF))


def test_nearest_peers_shuffle_values_once(checked_plan):
    plan = checked_plan("nearest_peer_for_all", LARGE_GROUPS_CONF)
    assert "SortMergeJoin" not in plan
    assert plan.count("REPARTITION_BY_NUM") == 1


def assert_merged_in_one_shuffle(plan: str) -> None:
    """Assert there is exactly one shuffle between the union with existing rows and the write."""
    assert plan.split("Union")[0].count("Exchange") == 1


def test_alerts_shuffle_log_once_and_use_packed_cell_lookup(
    checked_plan, written_plans
):
    checked_plan("stream_revision_alerts", SMALL_TASKS_CONF)
    assert_merged_in_one_shuffle(written_plans["revision_alerts_log"])
    assert "filled_slots" in written_plans["revision_alerts"]


def test_rank_movement_is_ranked_in_one_pass(checked_plan):
    assert_ranked_in_one_pass(checked_plan("rank_movement", LARGE_GROUPS_CONF))


def test_dense_ranks_do_not_repeat_pivot_search_in_filter(checked_plan, written_plans):
    checked_plan("ranking_page", LARGE_GROUPS_CONF)
    assert "windowspecdefinition(block" in written_plans["ranking_page"]
    assert not re.search(r"(Filter|Join) .*pivots#\d+\[", written_plans["ranking_page"])


def test_incremental_refresh_merges_stored_view_in_one_shuffle(
    checked_plan, written_plans
):
    checked_plan(
        "incremental_yoy_refresh", {**SMALL_TASKS_CONF, limits.TABLE_BUCKETS_KEY: "1"}
    )
    assert_merged_in_one_shuffle(written_plans["yoy_change"])
    assert (
        min(get_explicit_partition_counts(written_plans["yoy_change_delta"]))
        >= FACT_ROWS // 400
    )


def test_focus_gap_uses_packed_lookup_for_replaced_cells(checked_plan, written_plans):
    checked_plan("stream_focus_gap", SMALL_TASKS_CONF)
    assert_merged_in_one_shuffle(written_plans["focus_gap_cells"])
    assert "filled_slots" in written_plans["focus_gap_totals"]


def test_trend_projection_partitions_scale_with_row_count(checked_plan):
    plan = checked_plan("trend_projection", SMALL_TASKS_CONF)
    assert min(get_explicit_partition_counts(plan)) >= FACT_ROWS // 400


def test_period_endpoints_are_ranked_in_one_pass(checked_plan):
    assert_ranked_in_one_pass(checked_plan("progress_vs_position", LARGE_GROUPS_CONF))


def test_trend_index_partitions_scale_with_row_count(checked_plan):
    plan = checked_plan("trend_index", SMALL_TASKS_CONF)
    assert min(get_explicit_partition_counts(plan)) >= FACT_ROWS // 400


def test_biggest_yoy_shifts_partitions_scale_with_row_count(checked_plan):
    plan = checked_plan("biggest_yoy_shifts", SMALL_TASKS_CONF)
    assert min(get_explicit_partition_counts(plan)) >= FACT_ROWS // 400


def test_improvement_consistency_partitions_scale_with_row_count(checked_plan):
    plan = checked_plan("improvement_consistency", SMALL_TASKS_CONF)
    assert min(get_explicit_partition_counts(plan)) >= FACT_ROWS // 400


def test_revision_upsert_shuffles_stored_fact_table_once(checked_plan, written_plans):
    checked_plan("stream_revision_upsert", SMALL_TASKS_CONF)
    assert_merged_in_one_shuffle(written_plans["revised_fact"])


def test_leaders_and_laggards_partitions_scale_with_combined_row_count(checked_plan):
    plan = checked_plan("leaders_and_laggards", SMALL_TASKS_CONF)
    assert min(get_explicit_partition_counts(plan)) >= 2 * FACT_ROWS // 400


def test_scorecard_is_ranked_in_one_pass(checked_plan):
    assert_ranked_in_one_pass(checked_plan("country_scorecard", LARGE_GROUPS_CONF))


def test_focus_rank_excludes_focus_value_from_shuffle_key(checked_plan):
    plan = checked_plan("selection_focus_rank", SMALL_TASKS_CONF)
    assert "hashpartitioning(scope_id" in plan
    assert not re.search(r"hashpartitioning\(scope_id#\w+, focus_value#", plan)


@pytest.fixture(scope="module")
def long_history_dir(tmp_path_factory):
    """Write series over several year spans, with gaps, nulls, many ties and an unknown indicator."""

    def make_value(country_index: int, year: int) -> int | None:
        if country_index % 4 == 0:
            return 2100 - year
        return None if (country_index + year) % 17 == 0 else country_index * year % 5

    return write_tables(
        tmp_path_factory.mktemp("long_history"),
        fact_indicator_value=[
            (code, year, indicator, make_value(i, year))
            for i, code in enumerate(CODES[:24])
            for indicator in ("GHG_PC", "REN_SHARE", "OTHER")
            for year in range(1996, 2029)
            if year != 2003 + i and (i % 5 != 3 or not 2001 <= year <= 2012)
        ],
        dim_country=[(code, None, 1, 0, "bloc") for code in CODES[:24]],
        dim_indicator=HEADLINE_DIMENSION,
    )


def test_rank_report_is_not_shuffled_after_ranking(
    spark, long_history_dir, written_plans
):
    with session_settings(
        spark,
        {
            **LARGE_GROUPS_CONF,
            limits.MAX_GROUP_ROWS_KEY: "5",
            limits.TASK_ROWS_KEY: "90",
        },
    ):
        report_df = discover_jobs()["exploratory_reports"](spark, long_history_dir)
        assert_matches_sql(report_df, long_history_dir, "exploratory_reports")
    after_ranking, found, _ = written_plans["reports/rank"].partition(
        "windowspecdefinition(block"
    )
    assert found and "Exchange" not in after_ranking


def test_groups_without_pivots_get_mostly_distinct_block_ids(spark):
    df = spark.range(4000).select(F.col("id").alias("team"), F.lit(1).alias("score"))
    unsplit_df = RangeBlocks.cut(df, ["team"], F.col("score")).rows.where(
        "first_block < 0"
    )
    blocks = [row.block for row in unsplit_df.collect()]
    assert all(block < 0 and block % 2 == 0 for block in blocks)
    assert len(set(blocks)) > 0.9 * len(blocks) > 2000


def test_rank_movement_partitions_scale_with_row_count(checked_plan):
    plan = checked_plan("rank_movement", SMALL_TASKS_CONF)
    assert min(get_explicit_partition_counts(plan), default=0) >= FACT_ROWS // 400


def test_ranking_page_explodes_years_once(checked_plan, written_plans):
    checked_plan("ranking_page", {})
    assert (
        len(re.findall(r"Generate explode.*\[slot#", written_plans["ranking_page"]))
        == 1
    )


def test_endpoint_pairing_partitions_scale_with_row_count(checked_plan):
    plan = checked_plan("progress_vs_position", {limits.TASK_ROWS_KEY: "40"})
    assert min(get_explicit_partition_counts(plan), default=0) >= 2 * len(CODES) // 40


@pytest.fixture
def keys_sorted_by(spark, long_history_dir, explained):
    """Run a job on long series, check it against the reference SQL, and return its sort keys."""

    def run_job(name: str) -> set[str]:
        result = discover_jobs()[name](spark, long_history_dir)
        assert_matches_sql(result, long_history_dir, name)
        return set(re.findall(r"(\w+)#\w+ ASC", explained(result)))

    return run_job


def test_trend_index_sorts_only_by_series_key(keys_sorted_by):
    assert keys_sorted_by("trend_index") == {"country_code", "indicator_code"}


def test_biggest_yoy_shifts_sorts_by_span_not_year(keys_sorted_by):
    assert keys_sorted_by("biggest_yoy_shifts") & {"span_start", "year"} == {
        "span_start"
    }


def test_improvement_consistency_sorts_by_span_not_year(keys_sorted_by):
    assert keys_sorted_by("improvement_consistency") & {"span_start", "year"} == {
        "span_start"
    }


def test_initial_load_explodes_after_all_shuffles(
    spark, data_dir, warehouse, written_plans
):
    sink = RevisedFactSink(
        warehouse, read_table(spark, data_dir, "fact_indicator_value")
    )
    assert sink.read().count() == FACT_ROWS
    assert (
        "Exchange" not in written_plans["revised_fact"].partition("Generate explode")[0]
    )


def test_scorecard_partitions_scale_with_member_count(checked_plan):
    plan = checked_plan("country_scorecard", {limits.TASK_ROWS_KEY: "40"})
    assert min(get_explicit_partition_counts(plan), default=0) >= 2 * len(CODES) // 40


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.fixture
def batch_cost(spark, data_dir):
    """Apply the revision feed as one batch and return its scan count and the rows written."""

    def apply_batch(sink: TableSink) -> tuple[float, int]:
        revisions_df = read_table(spark, data_dir, "value_revisions")
        batch_df, rows_read = with_read_counter(revisions_df)
        mtimes_before = get_parquet_mtimes(sink.warehouse.root)
        sink.apply(batch_df, 0)
        new_files = (
            get_parquet_mtimes(sink.warehouse.root).keys() - mtimes_before.keys()
        )
        rows_written = sum(pq.read_metadata(path).num_rows for path in new_files)
        return rows_read.value / revisions_df.count(), rows_written

    return apply_batch


def test_alerts_scan_batch_once_without_rewriting_initial_load(
    spark, data_dir, warehouse, batch_cost
):
    fact_df = read_table(spark, data_dir, "fact_indicator_value")
    scan_count, rows_written = batch_cost(RevisionAlertsSink(warehouse, fact_df))
    assert scan_count == 1
    assert rows_written < FACT_ROWS / 50


def test_focus_gap_scans_batch_once_without_rewriting_initial_load(
    spark, data_dir, warehouse, batch_cost
):
    scan_count, rows_written = batch_cost(
        FocusGapSink(warehouse, read_star(spark, data_dir))
    )
    assert scan_count == 1
    assert rows_written < FACT_ROWS / 50


def test_focus_gap_loads_fact_table_in_one_scan(
    spark, data_dir, warehouse, written_plans
):
    star = read_star(spark, data_dir)
    fact_df, rows_read = with_read_counter(star.fact)
    FocusGapSink(warehouse, replace(star, fact=fact_df))
    assert rows_read.value == FACT_ROWS
    assert warehouse.root not in written_plans["focus_gap_totals"]


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 1), (500, 2)])
def test_deduplication_adds_shuffle_only_for_potential_hot_keys(
    spark, warehouse, written_plans, copies, shuffles
):
    df = spark.range(3 * copies).select((F.col("id") % 3).alias("key"))
    table = UpsertTable(warehouse, "keys", df.schema, ["key"])
    with session_settings(spark, LARGE_GROUPS_CONF):
        table.upsert(df, few_repeats=True)
    assert sorted(row.key for row in table.read().collect()) == [0, 1, 2]
    assert written_plans["keys"].count("Exchange") == shuffles


@pytest.mark.parametrize("groups", [{}, LARGE_GROUPS_CONF])
def test_report_partitions_scale_with_sorted_row_count(
    checked_plan, written_plans, groups
):
    checked_plan("exploratory_reports", {**SMALL_TASKS_CONF, **groups})

    def get_partition_count(report: str) -> int:
        plan = written_plans[f"reports/{report}"]
        return int(re.search(r"rangepartitioning\(.* (\d+)\), REPARTITION", plan)[1])

    assert get_partition_count("yoy") >= FACT_ROWS // 400
    assert get_partition_count("rank") >= 2 * FACT_ROWS // 400
    # Map-side tasks also sort their rows when shuffling to many partitions.
    assert (
        min(get_explicit_partition_counts(written_plans["reports/rank"]), default=0)
        >= FACT_ROWS // 400
    )


@pytest.mark.parametrize("groups", [{}, {limits.MAX_GROUP_ROWS_KEY: "0"}])
@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_reports_handle_nulls_duplicates_and_empty_input_across_partitions(
    spark, request, tables, groups
):
    input_dir = request.getfixturevalue(tables)
    with session_settings(spark, {limits.TASK_ROWS_KEY: "40", **groups}):
        report_df = discover_jobs()["exploratory_reports"](spark, input_dir)
        assert_matches_sql(report_df, input_dir, "exploratory_reports")
