"""Individual ingestion steps, from downloaded files to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import loading, wide
from peerlens.plans.refresh import RefreshPipeline
from peerlens.sources.inputs import read_staging, read_table
from peerlens.sources.warehouse import FACT_TABLE, Warehouse
from peerlens.study import EMISSIONS, RENEWABLES, SeriesSpec


def stage_tsv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the downloaded lines as strings into one staging table per dataset."""
    lines = wide.stage(read_table(spark, data_dir, "tsv_files"))
    return RefreshPipeline(Warehouse(spark, out_dir)).stage(lines)


def unpivot_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot files of any year range into one typed observation and flag per line and year."""
    return wide.unpivot_by_header(read_table(spark, data_dir, "tsv_files"))


def load_emissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staged per-capita emissions into their partition of the fact table."""
    return _load_indicator(spark, data_dir, out_dir, EMISSIONS)


def load_renewables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staged renewable share into its partition of the fact table."""
    return _load_indicator(spark, data_dir, out_dir, RENEWABLES)


def load_mapped_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table from every staged series mapped in the indicator dimension."""
    rows = loading.load_mapped_series(
        read_staging(spark, data_dir),
        read_table(spark, data_dir, "dim_indicator"),
        read_table(spark, data_dir, "dim_country"),
    )
    fact = Warehouse(spark, out_dir).fact
    fact.write(rows)
    return fact.read()


def load_fact_by_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table from downloads and archives of any years, preferring newer files."""
    rows = loading.load_by_header(
        wide.parse_lines_with_header(read_table(spark, data_dir, "tsv_files")),
        read_table(spark, data_dir, "dim_indicator"),
        read_table(spark, data_dir, "dim_country"),
    )
    return Warehouse(spark, out_dir).publish(FACT_TABLE, rows)


def _load_indicator(
    spark: SparkSession, data_dir: str, out_dir: str | None, spec: SeriesSpec
) -> DataFrame:
    countries = read_table(spark, data_dir, "dim_country")
    rows = loading.load_series(read_staging(spark, data_dir), [spec], countries)
    fact = Warehouse(spark, out_dir).fact
    fact.replace_partitions(rows, [spec.indicator_code])
    stored = fact.read()
    return stored.where(stored.indicator_code == spec.indicator_code)
