"""Check that warehouse tables recover from failed writes and scratch files use shared storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from peerlens import limits
from peerlens.schemas import FACT, TEXT, extend_schema, build_schema
from peerlens.sources import scratch, upserts
from peerlens.sources.folders import HadoopFolder
from peerlens.sources.inputs import read_table
from peerlens.sources.reports import write_sorted_report
from tests.support import (
    CLUSTER_LIKE_CONF,
    make_df,
    collect_by_key,
    read_raw_parquet,
    session_settings,
    as_tuples,
)

NOTES_SCHEMA = build_schema(key=TEXT, edition=IntegerType(), text=TEXT)


def make_fact_df(spark, values: dict):
    return make_df(
        spark, [("PL", 2013, code, value) for code, value in values.items()], FACT
    )


def read_fact_values(warehouse) -> dict:
    return collect_by_key(warehouse.fact.read(), "indicator_code", "value")


def test_unwritten_table_reads_as_empty(warehouse):
    assert not warehouse.fact.exists()
    assert warehouse.fact.read().schema == FACT
    assert read_fact_values(warehouse) == {}


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.fact.write(make_fact_df(spark, {"A": 1}))
    failing_df = warehouse.fact.read().withColumn(
        "year", F.raise_error("made to fail").cast("int")
    )
    with pytest.raises(Exception, match="made to fail"):
        warehouse.fact.replace_partitions(failing_df, ["A"])
    assert read_fact_values(warehouse) == {"A": 1}


def test_table_can_be_overwritten_from_itself_and_retains_history(spark, warehouse):
    warehouse.fact.write(make_fact_df(spark, {"A": 1}))
    original_df = warehouse.fact.read()
    warehouse.fact.write(original_df.withColumn("value", original_df.value + 1))
    assert as_tuples(read_raw_parquet(warehouse.fact.path, ["value"])) == [(2,)]
    (history_dir,) = warehouse.fact.history_folders()
    assert as_tuples(read_raw_parquet(history_dir, ["value"])) == [(1,)]


@pytest.mark.parametrize(("partitions", "moves"), [(None, 2), (["A", "B", "C"], 5)])
def test_commit_interrupted_at_any_move_is_rolled_forward(
    spark, warehouse, monkeypatch, partitions, moves
):
    original_move = HadoopFolder.move
    new_df = make_fact_df(spark, {"A": 10, "B": 20})
    for completed_moves in range(moves):
        warehouse.fact.write(make_fact_df(spark, {"A": 1, "B": 2, "C": 3, "D": 4}))
        remaining_moves = [original_move] * completed_moves
        with monkeypatch.context() as patch, pytest.raises(IndexError):
            patch.setattr(
                HadoopFolder, "move", lambda *args: remaining_moves.pop()(*args)
            )
            if partitions:
                warehouse.fact.replace_partitions(new_df, partitions)
            else:
                warehouse.fact.write(new_df)
        with pytest.raises(RuntimeError, match="being replaced"):
            read_table(spark, warehouse.root, "fact_indicator_value")
        assert read_fact_values(warehouse) == {"A": 10, "B": 20} | (
            {"D": 4} if partitions else {}
        )


def test_last_write_wins(spark, warehouse):
    for i in range(12):
        warehouse.fact.write(make_fact_df(spark, {"A": i}), label=f"run {i}")
    assert (warehouse.fact.last_label(), read_fact_values(warehouse)) == (
        "run 11",
        {"A": 11},
    )
    history = [
        as_tuples(read_raw_parquet(path, ["value"]))
        for path in warehouse.fact.history_folders()
    ]
    assert history == [[(i,)] for i in reversed(range(11))]


def test_publish_does_not_overwrite_unmanaged_directory(spark, warehouse):
    spark.range(3).write.parquet(warehouse.path("theirs"))
    with pytest.raises(FileExistsError):
        warehouse.publish("theirs", spark.range(1))
    assert len(read_raw_parquet(warehouse.path("theirs"))) == 3


def test_replaces_only_specified_partitions_with_edge_case_values(spark, warehouse):
    warehouse.fact.write(make_fact_df(spark, {"007": 1, "7": 2, "": 3, "a/b=c %20": 4}))
    warehouse.fact.replace_partitions(
        make_fact_df(spark, {"7": 20, "007": 10}), ["7", ""]
    )
    assert read_fact_values(warehouse) == {"007": 1, "7": 20, "a/b=c %20": 4}
    warehouse.fact.replace_partitions(make_fact_df(spark, {}), ["a/b=c %20"])
    assert read_fact_values(warehouse) == {"007": 1, "7": 20}


def test_upsert_keeps_latest_change_and_retains_tombstones(spark, warehouse):
    table = upserts.UpsertTable(
        warehouse, "notes", NOTES_SCHEMA, ["key"], newest_by=["edition"]
    )
    table.seed(make_df(spark, [(key, 0, "base") for key in "abc"], NOTES_SCHEMA))
    for changes in (
        [("a", 5, None, True), ("b", 5, "newest", False)],
        [("d", 1, "inserted", False)],
        [("a", 4, "too old", False), ("b", 4, "too old", False)],
    ):
        changes_df = make_df(
            spark, changes, extend_schema(NOTES_SCHEMA, is_gone=BooleanType())
        )
        table.upsert(changes_df, removes=changes_df.is_gone)
    assert collect_by_key(table.read(), "key", "text") == {
        "b": "newest",
        "c": "base",
        "d": "inserted",
    }
    assert sorted(
        as_tuples(read_raw_parquet(table.rows.path, NOTES_SCHEMA.names))
    ) == sorted(as_tuples(table.read()))


def test_table_keeps_bucket_count_when_conf_changes(spark, warehouse):
    for version, num_buckets in enumerate(["3", "7"]):
        with session_settings(spark, {limits.TABLE_BUCKETS_KEY: num_buckets}):
            table = upserts.UpsertTable(warehouse, "notes", NOTES_SCHEMA, ["key"])
            table.upsert(
                make_df(spark, [(key, version) for key in "abcdefgh"], NOTES_SCHEMA)
            )
    assert collect_by_key(table.read(), "key", "edition") == dict.fromkeys(
        "abcdefgh", 1
    )


def test_report_line_numbers_are_consecutive_across_partitions_and_files(
    spark, warehouse
):
    numbers_df = spark.range(1, 101).repartition(4)
    with session_settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.files.maxRecordsPerFile": "3"}
    ):
        lines = as_tuples(write_sorted_report(warehouse, "numbers", numbers_df, ["id"]))
    assert sorted(lines) == [(i, i) for i in range(1, 101)]


def test_scratch_files_are_written_to_session_checkpoint_dir(spark):
    (path,) = scratch.materialise(spark.range(1, numPartitions=1), "test").inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
