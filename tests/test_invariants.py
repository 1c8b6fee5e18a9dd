"""Tests for invariance under input transformations and consistency between related results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peerlens import Study
from peerlens.cli import discover_jobs
from peerlens.operators import gaps, measures, merging, trends, wide
from peerlens.schemas import DOWNLOADS, INPUT_TABLES, SERIES_KEY
from peerlens.sources.inputs import read_star, read_table
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, make_df, timestamp_at_hour, write_tables

YEAR_SHIFT = 3
RENAMED_COUNTRY_CODES = {"PL": "PL2", "EU27_2020": "EU27_2021"}
SHIFTED_STUDY = Study(
    "PL2", "EU27_2021", base_year=2013 - YEAR_SHIFT, end_year=2024 - YEAR_SHIFT
)

# Excluded because they also depend on the staged years, a target year or another argument.
EXCLUDED_JOBS = {
    "full_refresh",
    "refresh_from_files",
    "trend_projection",
    "query_views",
}
STUDY_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "study" in signature(job).parameters and name not in EXCLUDED_JOBS
}


def moved(column: str, value):
    """Transform a field to match ``SHIFTED_STUDY`` by shifting years and renaming country codes."""
    if isinstance(value, list):
        return [moved(column, entry) for entry in value]
    if column.startswith("year") and value is not None:
        return value - YEAR_SHIFT
    return RENAMED_COUNTRY_CODES.get(value, value)


@pytest.fixture(scope="module")
def both_studies(spark, tmp_path_factory):
    """Submit each job on the original and shifted datasets and yield the futures by job name."""
    tables = generate_edge_case_tables(seed=6)
    shifted_tables = {
        name: [tuple(map(moved, INPUT_TABLES[name].names, row)) for row in rows]
        for name, rows in tables.items()
    }
    cases = [
        (write_tables(tmp_path_factory.mktemp("original"), **tables), Study()),
        (
            write_tables(tmp_path_factory.mktemp("moved"), **shifted_tables),
            SHIFTED_STUDY,
        ),
    ]

    def run_job(job, data_dir, study):
        return job(spark.newSession(), data_dir, study=study).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: [pool.submit(run_job, job, *case) for case in cases]
        for name, job in STUDY_JOBS.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STUDY_JOBS)
def test_metrics_are_invariant_to_year_shift_and_country_rename(both_studies, name):
    original, shifted = (future.result() for future in both_studies[name])
    dimension_types = (pa.string(), pa.int32())
    metric_indices = [
        i
        for i, field in enumerate(original.schema)
        if field.type not in dimension_types
    ]
    assert shifted.num_rows == original.num_rows
    assert_same_rows(shifted.select(metric_indices), original.select(metric_indices))


@pytest.fixture
def star(spark, awkward_dir):
    return read_star(spark, awkward_dir)


def test_yoy_changes_sum_to_period_change(star):
    non_null_star = star.where(F.col("value").isNotNull())
    yoy_totals_df = (
        trends.yoy_change(non_null_star)
        .fillna(0)
        .groupBy(*SERIES_KEY)
        .sum("yoy_change")
    )
    assert_same_rows(
        yoy_totals_df,
        trends.change_over_period(non_null_star).select(*SERIES_KEY, "absolute_change"),
    )


def test_count_based_focus_rank_matches_sort_based_rank(star):
    sort_based_df = measures.ranking_page(star).where(star.is_focus)
    count_based_df = measures.focus_rank(star).drop("member_count")
    assert_same_rows(
        count_based_df, sort_based_df.select(*measures.PERIOD_KEY, "value_rank")
    )


def test_deduplication_is_idempotent(star):
    deduplicated_df = merging.deduplicate_cells(star.fact)
    assert_same_rows(
        merging.deduplicate_cells(deduplicated_df),
        deduplicated_df.withColumn("source_rows", F.lit(1)),
    )


def test_baselines_are_invariant_to_population_scaling(spark, awkward_dir, star):
    population_df = read_table(spark, awkward_dir, "country_population").where(
        "population < 1e9"
    )
    doubled_df = population_df.withColumn("population", population_df.population * 2)
    assert_same_rows(
        *(
            gaps.compare_baselines(star, weights_df)
            for weights_df in (doubled_df, population_df)
        )
    )


def test_unpivot_is_invariant_to_year_column_order(spark):
    contents = [
        "key\t2011\t2012\nA,B,C,PL\t1 e\t:",
        "key\t2012\tnote\t2011\nA,B,C,PL\t:\t7\t1 e",
    ]
    download_dfs = (
        make_df(spark, [(1, "archive", timestamp_at_hour(0), content)], DOWNLOADS)
        for content in contents
    )
    assert_same_rows(*map(wide.unpivot_by_header, download_dfs))
