"""Test physical plan properties that matter at scale: scans, shuffles, broadcasts and skew."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens import limits
from peerlens.operators import gaps, loading, trends
from peerlens.primitives.joins import broadcast_if_small
from peerlens.sources.inputs import read_staging, read_star, read_table
from peerlens.study import EMISSIONS
from tests.support import (
    HEADLINE_DIMENSION,
    CLUSTER_LIKE_CONF,
    append_table_file,
    session_settings,
    write_tables,
)

# Lower the AQE thresholds so that Spark detects skewed partitions in small test data.
SKEW_SENSITIVE_CONF = {
    **CLUSTER_LIKE_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# Disable AQE so that only the library's own skew handling applies to hot keys.
NO_SKEW_OPTIMIZATION_CONF = {
    **CLUSTER_LIKE_CONF,
    limits.MAX_GROUP_ROWS_KEY: "2000",
    limits.MAX_BROADCAST_ROWS_KEY: "100",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = Counter(
        row.task for row in df.select(F.spark_partition_id().alias("task")).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df: DataFrame) -> str:
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            df.toArrow()
            df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Skewed synthetic data: one cell has a third of the fact rows, and one country most borders."""
    codes = [f"C{i}" for i in range(4000)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("hot"),
        dim_country=[(code, None, 1, 0) for code in ["PL", *codes]],
        dim_indicator=HEADLINE_DIMENSION,
    )
    for file_idx in range(4):
        file_codes = codes[file_idx::4]
        uniform_rows = [
            (code, 2013 + n, "GHG_PC", int(code[1:]) + n)
            for code in file_codes
            for n in range(12)
        ]
        hot_key_rows = [
            ("PL", 2024, "GHG_PC", i / 8) for i in range(len(uniform_rows) // 2)
        ]
        append_table_file(data_dir, "fact_indicator_value", uniform_rows + hot_key_rows)
        append_table_file(
            data_dir, "country_borders", [("PL", code) for code in file_codes]
        )
    return data_dir


@pytest.fixture
def star(spark, small_sample_dir):
    return read_star(spark, small_sample_dir)


def test_load_scans_one_staging_table_once_without_shuffle(
    spark, small_sample_dir, star, plan_of
):
    staging = read_staging(spark, small_sample_dir)
    plan = plan_of(loading.load_series(staging, [EMISSIONS], star.countries))
    assert re.findall(r"stg_\w+", plan) == ["stg_emissions"]
    assert "ShuffleQueryStage" not in plan


@pytest.mark.parametrize(
    "view",
    [trends.yoy_change, trends.trend_index, trends.biggest_shifts, trends.acceleration],
)
def test_trends_scan_fact_once_and_do_not_shuffle_after_explode(star, plan_of, view):
    plan = plan_of(view(star))
    plan_after_explode, _ = plan.split("Generate explode")
    assert plan.count("fact_indicator_value") == 1
    assert "ShuffleQueryStage" not in plan_after_explode


@pytest.mark.parametrize("job", [gaps.gap_convergence, gaps.member_gap_labels])
def test_values_and_means_share_one_fact_scan(star, plan_of, job):
    assert plan_of(job(star)).count("fact_indicator_value") == 1


@pytest.mark.parametrize(("rows", "is_broadcast"), [(5, True), (6, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of, rows, is_broadcast):
    conf = {
        limits.MAX_BROADCAST_ROWS_KEY: "5",
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    with session_settings(spark, conf):
        plan = plan_of(
            spark.range(100).join(broadcast_if_small(spark.range(rows)), "id")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


@pytest.mark.parametrize("job", [loading.flat_mart, lambda star: star.member_rows])
def test_row_preserving_joins_salt_skewed_country_key(spark, hot_dir, job):
    with session_settings(spark, NO_SKEW_OPTIMIZATION_CONF):
        assert get_max_partition_share(job(read_star(spark, hot_dir))) < 0.1


def test_aqe_splits_skewed_focus_partition_when_means_exceed_broadcast_limit(
    spark, hot_dir, plan_of
):
    with session_settings(spark, SKEW_SENSITIVE_CONF):
        assert "skew=true" in plan_of(
            gaps.focus_gap_to_peer_mean(read_star(spark, hot_dir))
        )
