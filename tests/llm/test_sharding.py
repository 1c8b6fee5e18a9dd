"""Tests that shards are contiguous, balanced by byte size and numbered without gaps."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from peerlens.llm import jobs, sql
from peerlens.llm.sharding import assign_shards, stored_size, write_shards
from tests.llm.support import query_documents, create_table_df
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    collect_by_key,
    session_settings,
    as_tuples,
)


@pytest.mark.parametrize("settings", [{}, CLUSTER_LIKE_CONF])
def test_shard_layout_matches_global_running_sum(
    spark, mixed_dir, mixed_texts, settings
):
    with session_settings(spark, settings):
        layout = jobs.shard_layout(spark, mixed_dir).toArrow()
    expected = query_documents(mixed_dir, sql.SHARD_SLOTS_SQL)
    assert_same_rows(layout.select(expected.column_names), expected)
    shard_sizes = Counter()
    for row in layout.to_pylist():
        assert row["text_crc32"] == zlib.crc32(
            (mixed_texts[row["doc_id"]] or "").encode()
        )
        shard_sizes[row["shard"]] += row["size"]
    max_row_size = max(layout["size"].to_pylist())
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 8) <= max_row_size
        for shard in range(8)
    )


def test_assigns_shard_by_row_midpoint_offset(spark):
    docs_df = create_table_df(
        spark, [(1, "a" * 9), (2, "b" * 69), (3, None), (None, "é" * 9)]
    )
    sharded_df = assign_shards(docs_df, 4, stored_size())
    assert collect_by_key(sharded_df, "doc_id", "shard", "slot") == {
        None: (0, 0),
        1: (0, 1),
        2: (2, 0),
        3: (3, 0),
    }


def test_duplicate_rows_get_unique_slots(spark):
    docs_df = (
        create_table_df(spark, [(7, "same")] * 40)
        .repartition(5)
        .withColumn("slot", F.lit("old"))
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assignments = as_tuples(
            assign_shards(docs_df, 4, stored_size()).select("shard", "slot")
        )
    assert sorted(assignments) == [
        (shard, slot) for shard in range(4) for slot in range(10)
    ]


def test_write_shards_sorts_rows_within_shard(spark, tmp_path):
    docs_df = create_table_df(
        spark, [(doc_id, "text") for doc_id in reversed(range(20))]
    )
    write_shards(assign_shards(docs_df, 2, stored_size()), str(tmp_path / "shards"))
    second_shard = pq.read_table(tmp_path / "shards" / "shard=1")
    assert second_shard["doc_id"].to_pylist() == list(range(10, 20))
