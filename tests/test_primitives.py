"""Test the scalable primitives against naive reference implementations."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from peerlens.limits import MAX_GROUP_ROWS_KEY
from peerlens.primitives import cells, ordering
from peerlens.primitives.components import symmetrise_edges, connected_components
from peerlens.primitives.joins import salted_join
from peerlens.schemas import CELL_KEY, FACT, MEAN_TYPE, TEXT, VALUE_TYPE, build_schema
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    make_df,
    collect_by_key,
    session_settings,
)

EDGE_CASE_YEARS = [-(2**31), -1, 0, 2000, 2001, 2012, 2013, 2024, 2025, 2**31 - 1]


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="module")
def fact(spark):
    rng = Random(0)
    choices = [["A", "", "B"], EDGE_CASE_YEARS, ["X", "Y"], [None, -1.5, 0, 2]]
    return make_df(spark, [tuple(map(rng.choice, choices)) for _ in range(90)], FACT)


def test_pack_and_unpack_matches_group_by_cell_key(fact):
    expected = fact.groupBy(*CELL_KEY).agg(F.max("value"), F.count("*"))
    assert_same_rows(
        cells.to_cells(fact, value="max(value)", rows="count(*)"), expected
    )


def test_align_packs_matches_full_outer_join(fact):
    negative_df = fact.where("value < 0")
    positive_df = fact.where("value > 0")
    aligned = cells.align_packs(
        cells.pack(negative_df, low="max(value)"),
        cells.pack(positive_df, high="max(value)"),
    )
    assert_same_rows(
        cells.unpack(aligned),
        negative_df.distinct().join(positive_df.distinct(), CELL_KEY, "full"),
    )


@pytest.mark.parametrize(
    "years", [(2013, 2013), (2001, 2024), (2014, 2023), (0, 2**31 - 1)]
)
def test_year_range_sums_across_packs_match_filtered_count(fact, years):
    packs = cells.pack(fact, rows="count(*)").withColumns(
        {
            "rows": cells.running_sums("rows"),
            "first": F.lit(years[0]),
            "last": F.lit(years[1]),
        }
    )
    total = packs.agg(F.sum(cells.sum_between("rows", "first", "last"))).first()[0]
    assert total == fact.where(F.col("year").between(*years)).count()


def make_block_boundary_rows(decimal_type) -> list[tuple]:
    rng, step = Random(1), 10**-decimal_type.scale
    boundaries = [
        0,
        2**ordering.BLOCK_BITS * step,
        -(2**ordering.BLOCK_BITS) * step,
        439804.651,
        10**8,
    ]
    scores = [
        f"{boundary + offset * step:.{decimal_type.scale}f}"
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    scores += ["999999999.999", "-999999999.999"]
    return [
        ("alone", "5"),
        *((rng.choice("ab"), rng.choice(scores)) for _ in range(120)),
    ]


@pytest.mark.parametrize("kind", [VALUE_TYPE, MEAN_TYPE])
def test_frequency_table_ranks_match_window_ranks(spark, kind):
    df = make_df(
        spark, make_block_boundary_rows(kind), build_schema(team=TEXT, score=kind)
    )
    expected = (
        ordering.with_rank_stats(df, ["team"], F.col("score"), 0)
        .drop("score")
        .distinct()
    )
    actual = ordering.build_frequency_table(df, ["team"], F.col("score"), kind)
    compare_cols = [
        name for name in expected.columns if kind == VALUE_TYPE or name != "group_mean"
    ]
    assert_same_rows(actual.select(*compare_cols), expected.select(*compare_cols))


@pytest.mark.parametrize(
    ("kind", "ranges"), [(VALUE_TYPE, 3), (VALUE_TYPE, 40), (MEAN_TYPE, 11)]
)
def test_range_partitioned_ranks_match_window_ranks_when_ties_span_partitions(
    spark, kind, ranges
):
    tied_rows = (
        [("a", "0")] * 90 + [("tied", "1")] * 50 + [(None, "2"), (None, "3")] * 20
    )
    df = make_df(
        spark,
        make_block_boundary_rows(kind) + tied_rows,
        build_schema(team=TEXT, score=kind),
    )
    df = df.withColumn("player", F.monotonically_increasing_id())
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(ranges)}):
        expected, actual = (
            ordering.with_rank_stats(df, ["team"], F.col("score"), size)
            for size in (0, 1)
        )
    compare_cols = [
        name for name in expected.columns if kind == VALUE_TYPE or name != "group_mean"
    ]
    assert_same_rows(actual.select(*compare_cols), expected.select(*compare_cols))


def test_sampled_range_boundaries_give_exact_ranks_and_split_skewed_group(spark):
    row_id = F.col("id")
    df = spark.range(20_000).select(
        row_id,
        F.when(row_id % 2 == 0, -1).otherwise(row_id % 501).alias("team"),
        F.when(row_id % 97 > 0, F.pmod(F.hash(row_id), F.lit(3000)))
        .cast(VALUE_TYPE)
        .alias("score"),
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        expected, actual = (
            ordering.with_rank_stats(df, ["team"], F.col("score"), size)
            for size in (0, 10**9)
        )
        partition_stats = actual.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("rows_ahead")
        )
        assert max(size for _, size, _ in partition_stats.collect()) < 2500
    assert_same_rows(actual, expected)


def test_adjacent_rows_match_lag_and_lead_across_blocks(spark):
    events = [("hot", event_time) for event_time in range(60)] + [
        ("cold", 1),
        ("pair", 1),
        ("pair", 2),
    ]
    df = make_df(spark, events, build_schema(team=TEXT, moment=IntegerType()))
    blocks = ordering.with_range_blocks(df, ["team", "moment"])
    assert blocks.where("team = 'hot'").select("block").distinct().count() > 1

    window = Window.partitionBy("team").orderBy("moment")
    row_struct = F.struct("moment")
    expected = df.select(
        "*",
        F.lag(row_struct).over(window).moment,
        F.lead(row_struct).over(window).moment,
    )
    actual = ordering.with_adjacent_rows(blocks, ["team"], ["moment"], ["moment"])
    assert_same_rows(
        actual.select(*df.columns, "previous.moment", "following.moment"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    # Keys 1, 2 and null are hot, and the join key has a different type on each side.
    keys = [1] * 30 + [2] * 30 + [None] * 30 + [3, 3, 4]
    left_df = make_df(
        spark, enumerate(keys), build_schema(line=LongType(), key=IntegerType())
    )
    right_rows = [(1, "a"), (1, "b"), (3, "c"), (5, "d"), (None, "e")]
    right_df = make_df(spark, right_rows, build_schema(key=LongType(), note=TEXT))
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: "10"}):
        assert_same_rows(
            salted_join(left_df, right_df, ["key"], how),
            left_df.join(right_df, "key", how),
        )


def brute_force_components(edges: list[tuple]) -> set[frozenset]:
    components: set[frozenset] = set()
    for graph, *endpoints in edges:
        nodes = frozenset((graph, endpoint) for endpoint in endpoints)
        overlapping = {component for component in components if component & nodes}
        components = components - overlapping | {nodes.union(*overlapping)}
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize("slice_edges", [40, 10_000])
def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(
    spark, slice_edges
):
    rng = Random(2)
    node_ids = [f"n{i}" for i in rng.sample(range(1000), 150)]
    edges = [
        *(("chain", *edge) for edge in zip(node_ids, node_ids[1:])),
        *(("star", "hub", node_id) for node_id in node_ids),
        *(("random", *rng.choices(node_ids, k=2)) for _ in range(90)),
        ("loop", "n1", "n1"),
    ]
    edges_df = make_df(
        spark, edges, build_schema(graph=TEXT, node=TEXT, neighbour=TEXT)
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        components_df = connected_components(
            symmetrise_edges(edges_df, "node", "neighbour"), slice_edges
        )
        labels = collect_by_key(components_df, ["graph", "node"], "graph", "component")
    actual = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert actual == brute_force_components(edges)
