"""Helpers for building test data and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from peerlens import Star, Study
from peerlens.plans import sql
from peerlens.schemas import COUNTRIES, FACT, INDICATORS, INPUT_TABLES
from peerlens.sources.warehouse import Table

HEADER = "freq,item,unit,geo\\PERIOD\t" + "\t".join(
    f"{year} " for year in range(2013, 2025)
)

HEADLINE_DIMENSION = [
    ("GHG_PC", "Emissions", "tonnes", "lower", "GHG", "t", "t"),
    ("REN_SHARE", "Renewables", "per cent", "higher", "Renewable", "%", "p.p."),
]


# Force large-scale query plans on small test data, and use a time zone far from UTC.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.peerlens.maxGroupRows": "0",
    "spark.peerlens.maxBroadcastRows": "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2026-01-01 00:00 UTC."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples, null-padding short rows and coercing decimal fields."""

    def coerce_value(field, value):
        needs_decimal = isinstance(field.dataType, DecimalType) and value is not None
        return Decimal(str(value)) if needs_decimal else value

    records = [
        {f.name: coerce_value(f, value) for f, value in zip(schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_table_file(
    data_dir: Path | str, table_name: str, rows: Iterable[tuple]
) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a temporary path and rename, so a running stream never reads a partial file.
    temp_path = table_dir / "_arriving"
    pq.write_table(make_arrow_table(rows, INPUT_TABLES[table_name]), temp_path)
    temp_path.rename(table_dir / f"part-{part_number:03}.parquet")


def make_fact_rows(
    series: Mapping[str, list], indicator="GHG_PC", first_year=2013
) -> list[tuple]:
    """Build fact rows from each country's yearly values. Use ``...`` to omit a year's row."""
    return [
        (country, year, indicator, value)
        for country, values in series.items()
        for year, value in enumerate(values, first_year)
        if value is not ...
    ]


def make_star_schema(
    spark: SparkSession, fact: list[tuple], non_members=("EU27_2020",), **study
) -> Star:
    """Build a star schema where every country in ``fact`` is a member, except ``non_members``."""
    codes = sorted({row[0] for row in fact})
    countries = [
        (code, None, int(code not in non_members), 0, "bloc") for code in codes
    ]
    return Star(
        make_df(spark, fact, FACT),
        make_df(spark, countries, COUNTRIES),
        make_df(spark, HEADLINE_DIMENSION, INDICATORS),
        Study(**study),
    )


def query_folder(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def run_reference_query(data_dir: Path | str, query: str) -> list[tuple]:
    """Run a query in DuckDB with the shared SQL definitions and return its rows as tuples."""
    return as_tuples(query_folder(data_dir, sql.with_definitions(query)))


def as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def as_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in as_arrow(table).columns)))


def collect_by_key(df: DataFrame, key: str | list[str], *columns: str) -> dict:
    """Collect ``columns`` into a dict by ``key``, which must be unique.

    Decimals are converted to floats so expected values can be written as numeric literals.
    """

    def extract_values(row, names):
        values = [
            float(v) if isinstance(v, Decimal) else v
            for v in (row[name] for name in names)
        ]
        return values[0] if len(values) == 1 else tuple(values)

    rows, key = df.collect(), [key] if isinstance(key, str) else key
    values_by_key = {
        extract_values(row, key): extract_values(row, columns) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for float columns only."""
    actual_counts = Counter(as_tuples(actual))
    expected_counts = Counter(as_tuples(expected))

    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr(["float" if isinstance(value, float) else value for value in row]),
            floats,
        )

    unexpected = sorted((actual_counts - expected_counts).elements(), key=sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        approx_row = [
            pytest.approx(v, rel=1e-9, abs=1e-8) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert (
            list(actual_row) == approx_row
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: Path | str, query_name: str
) -> None:
    """Assert that the result matches the named reference query in column names, types and rows."""
    actual = as_arrow(result)
    expected = query_folder(data_dir, sql.build_statement(query_name))

    def get_column_types(table):
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)


def read_raw_parquet(
    table_dir: Path | str, columns: Iterable[str] = ("*",)
) -> pa.Table:
    """Read every Parquet file under ``table_dir`` recursively, as an external tool would."""
    read_args = f"'{table_dir}/**/*.parquet', hive_partitioning = true, hive_types_autocast = false"
    with duckdb.connect() as conn:
        relation = conn.sql(
            f"SELECT {', '.join(columns)} FROM read_parquet({read_args})"
        )
        return relation.to_arrow_table()


def get_parquet_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time in nanoseconds of each Parquet file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@contextmanager
def stopping_before(table_name: str) -> Iterator[None]:
    """Simulate a crash just before a write to ``table_name`` and assert that the block fails."""
    original_save = Table._save

    def save_or_fail(table: Table, *args) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped for the test")
        original_save(table, *args)

    with patch.object(Table, "_save", save_or_fail):
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="stopped for the test"
        ):
            yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
