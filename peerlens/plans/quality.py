"""Data quality checks for the downloads, the staging tables and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import quality, wide
from peerlens.sources.inputs import read_staging, read_star, read_table
from peerlens.sources.warehouse import Warehouse
from peerlens.study import DEFAULT_STUDY, Study


def file_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate file layouts before loading, flagging those a positional load would misread."""
    return wide.check_layout(read_table(spark, data_dir, "tsv_files"))


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged series with their sizes, to help choose which to map to indicators."""
    countries = read_table(spark, data_dir, "dim_country")
    return quality.build_series_catalog(read_staging(spark, data_dir), countries)


def cell_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the staged fields by quality category, and quarantine the invalid ones."""
    fields = quality.classify_fields(read_staging(spark, data_dir))
    invalid = fields.where(fields.quality == "invalid").drop("quality")
    Warehouse(spark, out_dir).publish("quarantined_fields", invalid)
    return quality.count_fields_by_quality(fields)


def unknown_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the country codes with no match in the dimension, with suggested corrections."""
    return quality.find_unknown_country_codes(
        read_star(spark, data_dir), read_staging(spark, data_dir)
    )


def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the fact table, and whether their values conflict."""
    return quality.find_duplicate_cells(
        read_table(spark, data_dir, "fact_indicator_value")
    )


def series_coverage(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report coverage of the study period for each member and indicator."""
    return quality.compute_series_coverage(read_star(spark, data_dir, study))


def star_integrity_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Validate the star schema's keys, grain and ranges, and quarantine the rows that fail."""
    violations = quality.find_integrity_violations(read_star(spark, data_dir, study))
    quarantined = Warehouse(spark, out_dir).publish("quarantined_star_rows", violations)
    return quality.summarise_violations(quarantined)


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outliers within each series, such as values reported in the wrong unit."""
    return quality.find_outliers(read_star(spark, data_dir).timelines)
