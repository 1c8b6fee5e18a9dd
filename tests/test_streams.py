"""Check that streaming results are independent of batching, arrival order and restarts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from peerlens.cli import discover_jobs
from peerlens.plans import streams
from peerlens.primitives.cells import to_cells
from peerlens.schemas import CELL_KEY, FACT, SERIES_KEY
from peerlens.sources.inputs import read_table, stream_table
from peerlens.sources.upserts import UpsertTable
from peerlens.sources.warehouse import Table
from peerlens.streaming import monitoring
from peerlens.streaming.revised_fact import REVISED_CELLS, RevisedFactSink
from tests.awkward import generate_edge_case_tables
from tests.support import (
    HEADER,
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at_hour,
    collect_by_key,
    get_parquet_mtimes,
    stopping_before,
    write_tables,
)


@pytest.mark.parametrize(
    ("name", "feed", "interrupted_table"),
    [
        ("stream_file_ingest", "tsv_files", "downloaded_fact"),
        ("stream_revision_upsert", "value_revisions", "quarantined_revisions"),
        ("stream_focus_gap", "value_revisions", "focus_gap_cells"),
        ("stream_focus_gap", "value_revisions", "focus_gap"),
        ("stream_revision_activity", "value_revisions", "revision_activity"),
        ("stream_revision_alerts", "value_revisions", "revision_alerts"),
    ],
)
def test_stream_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, tmp_path, warehouse, name, feed, interrupted_table
):
    tables = generate_edge_case_tables(seed=4)
    rows, job = tables[feed], discover_jobs()[name]
    data_dir = write_tables(tmp_path / "data", **{**tables, feed: rows[0::3]})
    job(spark, data_dir, warehouse.root)

    append_table_file(data_dir, feed, rows[1::3])
    with stopping_before(interrupted_table):
        job(spark, data_dir, warehouse.root)

    append_table_file(data_dir, feed, rows[2::3])
    assert_matches_sql(job(spark, data_dir, warehouse.root), data_dir, name)

    mtimes_before = get_parquet_mtimes(warehouse.root)
    job(spark, data_dir, warehouse.root)
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


REVISION_ROW = (
    5000,
    timestamp_at_hour(24),
    timestamp_at_hour(25),
    "PL",
    2014,
    "GHG_PC",
    77,
    False,
)
DOWNLOAD_ROW = (
    5000,
    "emissions",
    timestamp_at_hour(9),
    f"{HEADER}\nA,TOTX4_MEMO,T_HAB,PL\t77",
)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_single_row_batch_reads_and_rewrites_only_affected_buckets(
    spark, tmp_path, warehouse, monkeypatch, name
):
    data_dir = write_tables(tmp_path / "data", **generate_edge_case_tables(seed=4))
    discover_jobs()[name](spark, data_dir, warehouse.root)
    append_table_file(data_dir, "value_revisions", [REVISION_ROW])
    append_table_file(data_dir, "tsv_files", [DOWNLOAD_ROW])
    # Corrupt the input fact table so that any rescan fails the batch.
    (fact_file,) = get_parquet_mtimes(f"{data_dir}/fact_indicator_value.parquet")
    fact_file.write_bytes(b"not to be read")

    mtimes_before = get_parquet_mtimes(warehouse.root)
    reads = []
    original_read = Table.read

    def read_spy(table, partitions=None):
        if table.partition_by == "bucket":
            reads.append(partitions)
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", read_spy)
    discover_jobs()[name](spark, data_dir, warehouse.root)
    # Ignore the last read, which loads the table the job returns.
    assert reads[:-1] and all(len(partitions) <= 1 for partitions in reads[:-1])
    new_files = get_parquet_mtimes(warehouse.root).keys() - mtimes_before.keys()
    rewritten_dirs = {
        path.parent for path in new_files if "_editions" not in path.parts
    }
    buckets_per_table = Counter(
        path.parent for path in rewritten_dirs if path.name.startswith("bucket=")
    )
    assert set(buckets_per_table.values()) == {1}
    assert any(
        len(list(table_dir.glob("bucket=*"))) > 2 for table_dir in buckets_per_table
    )


def test_one_batch_per_file_matches_reference_sql(spark, tmp_path, warehouse):
    rows = generate_edge_case_tables(seed=5)["value_revisions"]
    data_dir = write_tables(tmp_path / "data")
    for part in range(4):
        append_table_file(data_dir, "value_revisions", rows[part::4])
    sink = monitoring.RevisionActivitySink(warehouse)
    counts_df = sink.catch_up(
        stream_table(spark, data_dir, "value_revisions", files_per_batch=1)
    )
    assert_matches_sql(counts_df, data_dir, "stream_revision_activity")


def test_running_stream_ingests_new_files(spark, tmp_path, warehouse):
    rows = generate_edge_case_tables(seed=5)["value_revisions"]
    data_dir = write_tables(tmp_path / "data", value_revisions=rows[0::2])
    sink = monitoring.RevisionActivitySink(warehouse)
    query = sink.start(
        stream_table(spark, data_dir, "value_revisions"), every="1 second"
    )
    try:
        query.processAllAvailable()
        append_table_file(data_dir, "value_revisions", rows[1::2])
        # Wait twice: the first call can return after a listing that predates the new file.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(sink.read(), data_dir, "stream_revision_activity")


def test_late_revisions_update_then_retract_alert(spark, tmp_path, warehouse):
    cell_key = ("PL", 2020, "GHG_PC")
    data_dir = write_tables(tmp_path / "data", fact_indicator_value=[(*cell_key, 100)])

    def ingest_and_collect_alerts(revision_id, value):
        revision = (
            revision_id,
            timestamp_at_hour(revision_id),
            timestamp_at_hour(99),
            *cell_key,
            value,
            False,
        )
        append_table_file(data_dir, "value_revisions", [revision])
        alerts_df = streams.stream_revision_alerts(spark, data_dir, warehouse.root)
        return collect_by_key(alerts_df, "revision_id", "old_value", "new_value")

    assert ingest_and_collect_alerts(9, 121) == {9: (100, 121)}
    assert ingest_and_collect_alerts(1, 105) == {9: (105, 121)}
    assert ingest_and_collect_alerts(2, 110) == {}


# Synthetic data: fact rows with duplicate keys and nulls, and batches of revision edge cases.
EDGE_CASE_FACT_ROWS = [
    ("PL", 2020, "GHG_PC", 90),
    ("PL", 2020, "GHG_PC", 100),
    ("AT", 2020, "GHG_PC", 40),
    ("CZ", 2020, "GHG_PC", None),
]
EDGE_CASE_BATCHES = [
    [(1, None, 2020, 5, False), (2, "PL", None, 5, False)],
    [
        (5, "PL", 2020, 200, False),
        (5, "PL", 2020, 200, False),
        (6, "AT", 2020, 1, True),
    ],
    [],
    [
        (5, "PL", 2020, 200, False),
        (3, "AT", 2020, 10, False),
        (7, "CZ", 2020, 50, False),
    ],
    [
        (4, "PL", 2020, None, False),
        (8, "AT", 2020, 20, False),
        (9, "CZ", 2020, None, False),
    ],
]


@pytest.fixture
def after_odd_batches(spark, tmp_path, warehouse):
    """Run a job after appending each edge-case batch and yield each result."""

    def run_job(job):
        members = [(code, None, 1, 0) for code in ("PL", "AT", "CZ")]
        data_dir = write_tables(
            tmp_path / "data",
            fact_indicator_value=EDGE_CASE_FACT_ROWS,
            dim_country=members,
        )
        for batch in EDGE_CASE_BATCHES:
            rows = [
                (
                    revision_id,
                    timestamp_at_hour(revision_id),
                    timestamp_at_hour(99),
                    country,
                    year,
                    "GHG_PC",
                    *change,
                )
                for revision_id, country, year, *change in batch
            ]
            append_table_file(data_dir, "value_revisions", rows)
            yield job(spark, data_dir, warehouse.root)

    return run_job


def test_alerts_handle_null_keys_duplicates_deletes_and_null_values(after_odd_batches):
    results = after_odd_batches(streams.stream_revision_alerts)
    assert [
        collect_by_key(alerts_df, "revision_id", "old_value", "new_value")
        for alerts_df in results
    ] == [
        {},
        {5: (100, 200)},
        {5: (100, 200)},
        {5: (100, 200), 3: (40, 10)},
        {3: (40, 10)},
    ]


def test_focus_gap_handles_null_keys_duplicates_deletes_and_null_values(
    after_odd_batches,
):
    results = after_odd_batches(streams.stream_focus_gap)
    assert [
        collect_by_key(gaps_df, "year", "member_count", "peer_mean", "gap")
        for gaps_df in results
    ] == [
        {2020: (2, 70, 30)},
        {2020: (1, 200, 0)},
        {2020: (1, 200, 0)},
        {2020: (2, 125, 75)},
        {2020: (2, 110, 90)},
    ]


def test_interrupted_initial_load_rebuilds_totals_from_stored_cells(
    spark, tmp_path, awkward_dir, warehouse
):
    with stopping_before("focus_gap_totals"):
        streams.stream_focus_gap(spark, awkward_dir, warehouse.root)
    tables = {**generate_edge_case_tables(seed=1), "fact_indicator_value": []}
    empty_fact_dir = write_tables(tmp_path / "data", **tables)
    gaps_df = streams.stream_focus_gap(spark, empty_fact_dir, warehouse.root)
    assert_matches_sql(gaps_df, awkward_dir, "stream_focus_gap")


@pytest.mark.parametrize(
    ("name", "table", "schema"),
    [
        ("stream_revision_alerts", "revision_alerts_log", monitoring.KEYED_REVISIONS),
        ("stream_focus_gap", "focus_gap_cells", REVISED_CELLS),
    ],
)
def test_stream_resumes_when_revision_table_contains_initial_load(
    spark, tmp_path, awkward_dir, warehouse, name, table, schema
):
    initial_cells_df = to_cells(read_table(spark, awkward_dir, "fact_indicator_value"))
    null_revision_cols = {
        column: F.lit(None) for column in schema.names if column not in FACT.names
    }
    revision_table = UpsertTable(
        warehouse, table, schema, CELL_KEY, bucket_by=SERIES_KEY
    )
    revision_table.seed(initial_cells_df.withColumns(null_revision_cols))

    tables = generate_edge_case_tables(seed=1)
    tables["fact_indicator_value"] = [
        (*cell_key, 777) for *cell_key, _ in tables["fact_indicator_value"]
    ]
    modified_dir = write_tables(tmp_path / "data", **tables)
    assert_matches_sql(
        discover_jobs()[name](spark, modified_dir, warehouse.root), awkward_dir, name
    )


def test_revisions_with_null_keys_are_quarantined_once(
    spark, awkward_dir, empty_dir, warehouse
):
    sink = RevisedFactSink(
        warehouse, read_table(spark, empty_dir, "fact_indicator_value")
    )
    sink.catch_up(stream_table(spark, awkward_dir, "value_revisions"))
    revisions_df = read_table(spark, awkward_dir, "value_revisions").distinct()
    null_key_df = revisions_df.where(
        "country_code IS NULL OR year IS NULL OR indicator_code IS NULL"
    )
    assert_same_rows(sink.quarantine.read(), null_key_df)
