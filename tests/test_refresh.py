"""End-to-end refresh tests: idempotency, resuming after failure, TSV ingestion and the CLI."""

from __future__ import annotations

import gzip
from dataclasses import replace

import pytest

from peerlens import cli
from peerlens.operators import loading, wide
from peerlens.operators.quality import PrimaryKeyError
from peerlens.plans import ingest, refresh
from peerlens.schemas import COUNTRIES, STAGED_LINES
from peerlens.sources import tsv
from peerlens.study import RENEWABLES
from tests.awkward import INDICATORS, generate_edge_case_tables
from tests.support import (
    HEADER,
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    timestamp_at_hour,
    collect_by_key,
    get_parquet_mtimes,
    read_raw_parquet,
    session_settings,
    stopping_before,
    write_tables,
)


def test_rebuilding_star_schema_does_not_duplicate_rows(spark, awkward_dir, warehouse):
    def get_row_counts():
        table_names = [
            "stg_emissions",
            "stg_renewables",
            "dim_country",
            "dim_indicator",
        ]
        return [warehouse.table(name).read().count() for name in table_names]

    refresh.build_star_schema(spark, awkward_dir, warehouse.root)
    initial_counts = get_row_counts()
    fact = refresh.build_star_schema(spark, awkward_dir, warehouse.root)
    assert_matches_sql(fact, awkward_dir, "build_star_schema")
    assert all(initial_counts) and get_row_counts() == initial_counts


def write_dataset_version(data_dir, country: str, value: int) -> str:
    """Write input tables for a single country and value, and return the data directory."""
    key = f"A,TOTX4_MEMO,T_HAB,{country}"
    return write_tables(
        data_dir,
        tsv_files=[(1, "emissions", timestamp_at_hour(1), f"{HEADER}\n{key}\t{value}")],
        stg_emissions=[(key, str(value))],
        fact_indicator_value=[
            (country, 2013, code, value) for code in ("GHG_PC", "REN_SHARE")
        ],
        dim_country=[(country, None, 1, 0)],
        dim_indicator=INDICATORS[:2],
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("flat_mart", "flat_mart"),
        ("full_refresh", "flat_mart"),
        ("build_star_schema", "fact_indicator_value"),
        ("load_fact_by_header", "fact_indicator_value"),
        ("reload_indicator", "fact_indicator_value"),
        ("reload_mapped_indicators", "fact_indicator_value"),
    ],
)
def test_external_readers_see_only_current_rows_after_rerun(
    spark, tmp_path, warehouse, name, table
):
    initial_dir = write_dataset_version(tmp_path / "first", "PL", 1)
    updated_dir = write_dataset_version(tmp_path / "changed", "AT", 2)
    for data_dir, value in ((initial_dir, 1), (initial_dir, 1), (updated_dir, 2)):
        result = cli.discover_jobs()[name](spark, data_dir, warehouse.root)
        result = spark.table(table) if name == "full_refresh" else result
        assert_same_rows(
            read_raw_parquet(warehouse.path(table), result.columns), result
        )
        parquet_df = spark.read.parquet(warehouse.path(table))
        assert_same_rows(parquet_df.select(result.columns), result)
        assert (
            collect_by_key(result.dropna(subset="value"), "indicator_code", "value")[
                "GHG_PC"
            ]
            == value
        )


def test_latest_file_takes_precedence_for_years_in_its_header(spark, tmp_path):
    key = "A,TOTX4_MEMO,T_HAB,PL"
    downloads = [
        (
            1,
            "archive",
            timestamp_at_hour(2),
            f"key\t2014\tremark\t2004\n{key}\t1\tx\t2\n{key}\t3",
        ),
        (
            2,
            "emissions",
            timestamp_at_hour(1),
            f"key\t2014\t2015\t2016\r\n{key}\t9\t9\t9\r\n",
        ),
        (3, "emissions", timestamp_at_hour(1), f"key\t2015\n{key}\t:"),
        (4, "renewables", timestamp_at_hour(9), f"key\t2016\n{key}\t5"),
    ]
    data_dir = write_tables(
        tmp_path,
        tsv_files=downloads,
        dim_country=[("PL",)],
        dim_indicator=INDICATORS[:1],
    )
    fact = collect_by_key(
        ingest.load_fact_by_header(spark, data_dir), "year", "value", "file_id"
    )
    assert fact == {2004: (2, 1), 2014: (3, 1), 2015: (None, 3), 2016: (9, 2)}


def test_tsv_columns_are_mapped_to_years_by_header(spark, tmp_path, warehouse):
    files = {
        "emissions": ("A,TOTX4_MEMO,T_HAB", range(2004, 2025)),
        "renewables": ("A,REN,PC", range(2025, 2010, -1)),
    }
    for dataset, (series, years) in files.items():
        keys = ["\ufeffkey", *(f"{series},{country}" for country in ("AT", "BE", "PL"))]
        (tmp_path / dataset).mkdir()
        lines = ("\t".join([key, *map(str, years)]) for key in keys)
        (tmp_path / dataset / "long.tsv").write_bytes("\r\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        refresh.refresh_from_files(spark, str(tmp_path), warehouse.root)
    fact_rows = warehouse.fact.read().collect()
    assert len(fact_rows) == 3 * (21 + 15) and all(
        row.value == row.year for row in fact_rows
    )
    assert {
        row.y2013 for row in warehouse.table("stg_renewables").read().collect()
    } == {"2013"}


def test_single_indicator_loads_share_fact_table_and_are_idempotent(
    spark, awkward_dir, warehouse
):
    for load in (ingest.load_emissions, ingest.load_renewables, ingest.load_emissions):
        load(spark, awkward_dir, warehouse.root)
    fact = warehouse.fact.read()
    assert_matches_sql(
        fact.where("indicator_code = 'GHG_PC'"), awkward_dir, "load_emissions"
    )
    assert_matches_sql(
        fact.where("indicator_code != 'GHG_PC'"), awkward_dir, "load_renewables"
    )


@pytest.mark.parametrize(("freq", "values"), [(None, [1, 2]), ("A", [1])])
def test_load_series_applies_optional_frequency_filter(spark, freq, values):
    rows = [
        (1, "renewables", "A,REN,PC,PL", "1"),
        (1, "renewables", "Q,REN,PC,PL", "2"),
    ]
    staging = make_df(spark, rows, STAGED_LINES)
    countries = make_df(spark, [("PL",)], COUNTRIES)
    fact = loading.load_series(staging, [replace(RENEWABLES, freq=freq)], countries)
    assert sorted(row.value for row in fact.dropna().collect()) == values


@pytest.mark.parametrize(
    "tables", [{"dim_country": [("PL",)] * 2}, {"dim_indicator": [(None,)]}]
)
def test_primary_key_violation_aborts_build(spark, tmp_path, warehouse, tables):
    data_dir = write_tables(tmp_path / "data", **tables)
    with pytest.raises(PrimaryKeyError):
        refresh.build_star_schema(spark, data_dir, warehouse.root)
    assert not warehouse.table(*tables).exists()
    assert not warehouse.fact.exists()


@pytest.mark.parametrize(
    "stage", ["stg_renewables", "fact_indicator_value", "flat_mart"]
)
def test_resumed_refresh_skips_completed_stages(spark, awkward_dir, warehouse, stage):
    with stopping_before(stage):
        refresh.full_refresh(spark, awkward_dir, warehouse.root)
    mtimes_before = get_parquet_mtimes(warehouse.root)
    completed_stages = {
        path.relative_to(warehouse.root).parts[0] for path in mtimes_before
    }
    assert "stg_emissions" in completed_stages and stage not in completed_stages

    result = refresh.full_refresh(spark, awkward_dir, warehouse.root)
    assert_matches_sql(result, awkward_dir, "full_refresh")
    assert all(
        get_parquet_mtimes(warehouse.path(name)).items() <= mtimes_before.items()
        for name in completed_stages
    )
    mart = spark.read.parquet(warehouse.path("flat_mart"))
    assert_same_rows(mart, spark.table("flat_mart"))


def test_new_download_invalidates_completed_stages(spark, tmp_path, warehouse):
    def make_download(file_id, value):
        return (
            file_id,
            "emissions",
            timestamp_at_hour(file_id),
            f"{HEADER}\nA,TOTX4_MEMO,T_HAB,PL\t{value}",
        )

    data_dir = write_tables(
        tmp_path / "data", tsv_files=[make_download(1, 2)], dim_country=[("PL",)]
    )
    refresh.full_refresh(spark, data_dir, warehouse.root)
    append_table_file(data_dir, "tsv_files", [make_download(2, 4)])
    result = refresh.full_refresh(spark, data_dir, warehouse.root)
    assert collect_by_key(result, "year", "focus_value")[2013] == 3


def test_refresh_rebuilds_fact_table_modified_since_last_run(
    spark, awkward_dir, warehouse
):
    refresh.full_refresh(spark, awkward_dir, warehouse.root)
    ingest.load_emissions(spark, awkward_dir, warehouse.root)
    result = refresh.full_refresh(spark, awkward_dir, warehouse.root)
    assert_matches_sql(result, awkward_dir, "full_refresh")


def test_read_wide_tsv_matches_whole_file_staging(spark, tmp_path):
    (tmp_path / "emissions").mkdir()
    for file_id, _, _, content in generate_edge_case_tables(seed=3)["tsv_files"]:
        if content and not content[0].isspace():
            (tmp_path / "emissions" / f"{file_id}.tsv").write_bytes(content.encode())
    staged_df = wide.stage(tsv.read_downloads(spark, str(tmp_path))).drop(
        "downloaded_at"
    )
    assert staged_df.count() > 100
    # Spark's reader also treats a line of multiple carriage returns as blank.
    expected = staged_df.where(~staged_df.raw_key.eqNullSafe("\r"))
    assert_same_rows(tsv.read_wide_tsv(spark, str(tmp_path), "emissions"), expected)


def test_cli_ingests_tsv_files_and_runs_analyses(spark, tmp_path, capsys):
    # Synthetic downloads in the publisher's file format.
    emissions = "A,TOTX4_MEMO,T_HAB,PL\t10 \t9 e\nA,TOTX4_MEMO,T_HAB,EL\t8\t5\n"
    non_member_line = "A,TOTX4_MEMO,T_HAB,NO\t99\t99\n"
    for name, content in {
        "emissions/latest.tsv": f"{HEADER}\n{emissions}{non_member_line}".encode(),
        "renewables/latest.tsv.gz": gzip.compress(
            f"{HEADER}\nA,REN,PC,PL\t: \t12".encode()
        ),
    }.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)
    warehouse_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "gaps")

    cli.main(["refresh_from_files", "--data", str(tmp_path), "--out", warehouse_dir])
    cli.main(
        [
            "focus_gap_to_peer_mean",
            "--data",
            warehouse_dir,
            "--focus",
            "EL",
            "--save",
            output_dir,
        ]
    )
    assert collect_by_key(spark.read.parquet(output_dir).dropna(), "year", "gap") == {
        2013: -1,
        2014: -2,
    }

    query = "SELECT country_name, value FROM flat_mart WHERE value > 10"
    cli.main(["query_views", "--data", warehouse_dir, "--sql", query])
    assert "|Poland      |12.000|" in capsys.readouterr().out


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert cli.discover_jobs().keys() <= set(capsys.readouterr().out.split())
