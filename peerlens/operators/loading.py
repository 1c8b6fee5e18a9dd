"""Load wide text staging into the typed long fact table, and denormalise the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.fields import (
    KEY_PARTS,
    field_value,
    key_length,
    extract_key_part,
)
from peerlens.operators.wide import explode_fields_by_year
from peerlens.primitives.grouping import repartition_for_write, latest_per_key
from peerlens.primitives.joins import join_dimension, auto_broadcast
from peerlens.schemas import CELL_KEY, FLAT_MART, SERIES_KEY, STAGED_YEARS
from peerlens.star import Star
from peerlens.study import ARCHIVE_DATASET, SeriesSpec


def unpivot_years(staging: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot to one row per staged line and ``year`` with raw ``field`` text, keeping nulls."""
    fields = F.array(*(f"y{year}" for year in STAGED_YEARS))
    exploded = staging.select(*keep, F.posexplode(fields).alias("position", "field"))
    return exploded.select(
        *keep, (F.col("position") + STAGED_YEARS.start).alias("year"), "field"
    )


def _filter_known_countries(lines: DataFrame, countries: DataFrame) -> DataFrame:
    with_country = lines.withColumn(
        "country_code", extract_key_part(F.col("raw_key"), "geo")
    )
    return join_dimension(with_country, countries, "country_code", "left_semi")


def _to_fact_rows(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot lines with a series key into fact rows. Apply last, as it multiplies the rows."""
    unpivoted = unpivot_years(lines, [*SERIES_KEY, *keep])
    return unpivoted.select(
        *CELL_KEY, field_value(F.col("field")).alias("value"), *keep
    )


def _matches_series(spec: SeriesSpec) -> Column:
    condition = F.col("dataset") == spec.dataset
    for part, expected in (
        ("freq", spec.freq),
        ("item", spec.item),
        ("unit", spec.unit),
    ):
        if expected is not None:
            condition &= extract_key_part(F.col("raw_key"), part) == expected
    return condition


def load_series(
    staging: DataFrame,
    specs: Sequence[SeriesSpec],
    countries: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Load fact rows of the given series for countries in the dimension, in one staging scan.

    A field that cannot be parsed as a number yields a null value, never zero. ``keep`` lists
    staging columns to pass through.
    """
    matched_indicators = F.array(
        *(F.when(_matches_series(spec), spec.indicator_code) for spec in specs)
    )
    lines = (
        staging.where(F.col("dataset").isin([spec.dataset for spec in specs]))
        .withColumn("indicator_code", F.explode(matched_indicators))
        .where(F.col("indicator_code").isNotNull())
    )
    return _to_fact_rows(_filter_known_countries(lines, countries), keep)


def _map_lines_to_indicators(
    lines: DataFrame, indicators: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return one row per line and mapped indicator, for known countries only."""
    key = F.col("raw_key")
    series_cols = {
        "series_item": extract_key_part(key, "item"),
        "series_unit": extract_key_part(key, "unit"),
    }
    lines = lines.where(key_length(key) >= len(KEY_PARTS)).withColumns(series_cols)
    datasets = F.explode(F.array_distinct(F.array("dataset", F.lit(ARCHIVE_DATASET))))
    mapping = indicators.select(
        datasets.alias("dataset"), *series_cols, "indicator_code"
    )
    return _filter_known_countries(
        lines.join(auto_broadcast(mapping), ["dataset", *series_cols]), countries
    )


def load_mapped_series(
    staging: DataFrame, indicators: DataFrame, countries: DataFrame
) -> DataFrame:
    """Load fact rows for every indicator that the indicator dimension maps to a staged series."""
    return _to_fact_rows(
        repartition_for_write(
            _map_lines_to_indicators(staging, indicators, countries), "indicator_code"
        )
    )


def load_by_header(
    headed: DataFrame, indicators: DataFrame, countries: DataFrame
) -> DataFrame:
    """Load one row per cell of every mapped indicator, taking the years from the file headers.

    Each cell takes its value, even if null, and its ``file_id`` from the latest download that
    contains it. Duplicate lines within that file resolve to the maximum value.
    """
    lines = _map_lines_to_indicators(
        headed.withColumn("raw_key", F.get("fields", 0)), indicators, countries
    )
    order_cols = ["downloaded_at", "file_id", "value"]
    observations = explode_fields_by_year(lines).withColumn(
        "value", field_value(F.col("field"))
    )
    cells = latest_per_key(
        observations.select(*CELL_KEY, *order_cols), CELL_KEY, order_cols
    )
    return repartition_for_write(
        cells.select(*CELL_KEY, "value", "file_id"), "indicator_code"
    )


def flat_mart(star: Star) -> DataFrame:
    """Join the fact table to both dimensions, dropping rows with unknown codes."""
    with_country = join_dimension(star.fact, star.countries, "country_code", "inner")
    return with_country.join(auto_broadcast(star.indicators), "indicator_code").select(
        *FLAT_MART.names
    )
