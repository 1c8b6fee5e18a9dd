"""Parse and export the wide TSV format: a header, then lines with a key and one field per year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.fields import (
    KEY_PARTS,
    NOT_AVAILABLE,
    NULL_MARKER,
    field_flag,
    field_value,
    header_year,
)
from peerlens.schemas import SERIES_KEY, STAGED_YEARS, STAGING
from peerlens.star import Star
from peerlens.study import STAGED_DATASETS

EXPORT_KEY = "indicator_code,country_code"


def parse_header_years(content_col: str = "content") -> Column:
    """Parse each header field after the key as a year; non-year fields become null."""
    header = F.split(F.substring_index(content_col, "\n", 1), "\t")
    return F.transform(F.slice(header, 2, F.array_size(header)), header_year)


def _explode_data_lines(downloads: DataFrame) -> DataFrame:
    """Explode each file into one row per ``line``, skipping the header."""
    numbered = downloads.select(
        "*", F.posexplode(F.split("content", "\n")).alias("number", "line")
    )
    return numbered.where(F.col("number") > 0).drop("content", "number")


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each ``line`` into its ``fields``, dropping blank lines."""
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    non_blank_lines = lines.where(F.btrim(text, F.lit(" \t")) != "")
    return non_blank_lines.withColumn("fields", F.split(text, "\t")).drop("line")


def stage_lines(lines: DataFrame) -> DataFrame:
    """Map the fields of each ``line`` by position to the all-string staging schema.

    Values stay as strings, so markers and padding cannot fail the load. The files are unquoted:
    quotes and backslashes are literal characters. Empty fields, the null marker and missing
    trailing fields become null, and extra fields are dropped.
    """
    return _map_fields_to_columns(with_fields(lines))


def _map_fields_to_columns(lines: DataFrame) -> DataFrame:
    columns = {}
    for position, column in enumerate(STAGING):
        text = F.get("fields", position)
        columns[column.name] = F.when(~text.isin("", NULL_MARKER), text).cast(
            column.dataType
        )
    return lines.withColumns(columns).drop("fields")


def stage(downloads: DataFrame) -> DataFrame:
    """Parse downloads into staging rows, for the datasets that have a staging table."""
    return stage_lines(
        _explode_data_lines(downloads.where(F.col("dataset").isin(STAGED_DATASETS)))
    )


def parse_lines_with_header(downloads: DataFrame) -> DataFrame:
    """Split each data line into ``fields`` and add the ``years`` from its file's header."""
    return with_fields(
        _explode_data_lines(downloads.withColumn("years", parse_header_years()))
    )


def stage_by_header(parsed_lines: DataFrame) -> DataFrame:
    """Like :func:`stage_lines`, but map fields to year columns by header instead of position."""
    positions = (F.array_position("years", year).cast("int") for year in STAGED_YEARS)
    fields = (F.when(position > 0, F.get("fields", position)) for position in positions)
    return _map_fields_to_columns(
        parsed_lines.withColumn("fields", F.array(F.get("fields", 0), *fields)).drop(
            "years"
        )
    )


def explode_fields_by_year(parsed_lines: DataFrame) -> DataFrame:
    """Explode each line into one row per header ``year`` with its ``field`` (null if missing)."""
    exploded = parsed_lines.select("*", F.posexplode("years").alias("position", "year"))
    year_rows = exploded.dropna(subset="year")
    return year_rows.withColumn("field", F.get("fields", F.col("position") + 1))


def unpivot_by_header(downloads: DataFrame) -> DataFrame:
    """Unpivot files into typed observations with status flags, using each file's header years."""
    key = F.col("key")
    lines = (
        parse_lines_with_header(downloads.select("file_id", "content"))
        .withColumn("key", F.split(F.get("fields", 0), ","))
        .where((F.array_size(key) == len(KEY_PARTS)) & (F.get(key, 0) != KEY_PARTS[0]))
    )
    return explode_fields_by_year(lines).select(
        "file_id",
        *(F.get(key, position).alias(part) for position, part in enumerate(KEY_PARTS)),
        "year",
        field_value(F.col("field")).alias("value"),
        field_flag(F.col("field")).alias("flag"),
    )


def check_layout(downloads: DataFrame) -> DataFrame:
    """Validate each file against the layout the positional load expects, without a shuffle."""
    data_lines = F.filter(
        F.split(F.coalesce("content", F.lit("")), "\n"),
        lambda line, index: (index > 0) & (F.btrim(line, F.lit(" \t\r")) != ""),
    )
    file_stats = downloads.select(
        "file_id",
        (F.coalesce("content", F.lit("")) == "").alias("is_empty"),
        parse_header_years().alias("years"),
        F.transform(
            data_lines, lambda line: F.array_size(F.split(line, "\t")) - 1
        ).alias("widths"),
    )
    expected_width = F.array_size("years")
    widths_by_metric = {
        "data_lines": F.col("widths"),
        "short_lines": F.filter("widths", lambda width: width < expected_width),
        "long_lines": F.filter("widths", lambda width: width > expected_width),
    }
    status = (
        F.when(F.col("is_empty"), "empty")
        .when(~F.col("years").eqNullSafe(F.lit(list(STAGED_YEARS))), "wrong_years")
        .when(F.col("data_lines") == 0, "no_data")
        .when(F.col("short_lines") + F.col("long_lines") > 0, "ragged")
        .otherwise("ok")
    )
    return file_stats.withColumns(
        {
            name: F.array_size(widths).cast("long")
            for name, widths in widths_by_metric.items()
        }
    ).select("file_id", status.alias("status"), *widths_by_metric)


def to_wide(star: Star) -> DataFrame:
    """Pivot to one row per series with its codes, export key and a string column per study year."""
    years = list(star.study.years)
    pivoted = (
        star.fact.where(star.in_period)
        .groupBy(*SERIES_KEY)
        .agg(
            *(
                F.max(F.when(F.col("year") == year, F.col("value"))).alias(str(year))
                for year in years
            )
        )
    )
    return pivoted.select(
        *SERIES_KEY,
        F.concat_ws(",", "indicator_code", "country_code").alias(EXPORT_KEY),
        *(
            F.coalesce(F.col(str(year)).cast("string"), F.lit(NOT_AVAILABLE)).alias(
                str(year)
            )
            for year in years
        ),
    )
