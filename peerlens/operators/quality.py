"""Data quality checks for records that the loads and views would silently drop or distort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.fields import (
    KEY_PARTS,
    NULL_MARKER,
    field_quality,
    key_length,
    extract_key_part,
)
from peerlens.functions.numbers import from_unscaled, to_unscaled, twice_median
from peerlens.functions.text import ascii_upper
from peerlens.operators.loading import unpivot_years
from peerlens.primitives.cells import to_cells
from peerlens.primitives.grouping import alias_columns
from peerlens.primitives.joins import salt_join_sides, broadcast_if_small
from peerlens.schemas import CELL_KEY, SERIES_KEY, VALUE_TYPE
from peerlens.star import Star
from peerlens.study import RENEWABLES

FIELD_QUALITIES = ["clean", "flagged", "missing", "invalid"]

INTEGRITY_RULES = [
    "unknown_country",
    "unknown_indicator",
    "year_range",
    "extra_rows",
    "share_range",
    "bad_flags",
    "too_long",
    "no_data",
]

# The declared limits of the country dimension's text columns, in characters.
MAX_CODE_LENGTH, MAX_NAME_LENGTH = 10, 60

_MASK_BITS = 63


class PrimaryKeyError(ValueError):
    """Raised when a dimension's primary key contains nulls or duplicates."""


def with_primary_key(dimension: DataFrame, key: str) -> DataFrame:
    """Return the dimension, raising :class:`PrimaryKeyError` if ``key`` has nulls or duplicates."""
    invalid_keys = (
        dimension.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
    )
    if examples := [row[key] for row in invalid_keys.take(5)]:
        raise PrimaryKeyError(f"{key} is null or repeated, for example in {examples}")
    return dimension


def has_binary_flags() -> Column:
    """Return whether both role flags of a country row are 0 or 1."""
    is_binary = F.col("is_eu27").isin(0, 1) & F.col("is_aggregate").isin(0, 1)
    return F.coalesce(is_binary, F.lit(False))


def build_series_catalog(staging: DataFrame, countries: DataFrame) -> DataFrame:
    """List staged series with line and country counts, grouping invalid keys under 'malformed'."""
    key = F.col("raw_key")
    is_well_formed = key_length(key) == len(KEY_PARTS)
    geo_counts = staging.groupBy(
        "dataset",
        F.when(is_well_formed, F.substring_index(key, ",", len(KEY_PARTS) - 1)).alias(
            "series"
        ),
        F.when(is_well_formed, extract_key_part(key, "geo")).alias("geo"),
    ).count()
    count_aggs = {
        "line_count": F.sum("count"),
        "geo_count": F.count("geo"),
        "known_geo_count": F.count("country_code"),
    }
    return (
        geo_counts.join(countries, F.col("geo") == F.col("country_code"), "left")
        .groupBy("dataset", "series")
        .agg(*alias_columns(count_aggs))
        .select(
            "dataset",
            F.coalesce("series", F.lit("malformed")).alias("series"),
            *(
                extract_key_part(F.col("series"), part).alias(part)
                for part in KEY_PARTS[:-1]
            ),
            *count_aggs,
        )
    )


def classify_fields(
    staging: DataFrame, markers: Sequence[str] = (NULL_MARKER,)
) -> DataFrame:
    """Return one row per staged field with its dataset, key, year and ``quality``."""
    fields = unpivot_years(staging, ["dataset", "raw_key"])
    return fields.withColumn("quality", field_quality(F.col("field"), markers))


def count_fields_by_quality(fields: DataFrame) -> DataFrame:
    """Count the classified fields of each quality, per dataset and year."""
    counts = fields.groupBy("dataset", "year", "quality").count()
    return counts.groupBy("dataset", "year").agg(
        *(
            F.sum(
                F.when(F.col("quality") == quality, F.col("count")).otherwise(0)
            ).alias(f"{quality}_count")
            for quality in FIELD_QUALITIES
        )
    )


def find_unknown_country_codes(star: Star, staging: DataFrame) -> DataFrame:
    """Find codes missing from the country dimension; suggest a match ignoring case and padding."""

    def normalise_code(name: str) -> Column:
        return ascii_upper(F.trim(name))

    staged_codes = staging.where(F.col("raw_key").isNotNull()).select(
        F.concat(F.lit("stg_"), "dataset").alias("source"),
        extract_key_part(F.col("raw_key"), "geo").alias("code"),
    )
    fact_codes = star.fact.select(
        F.lit("fact_indicator_value").alias("source"),
        F.col("country_code").alias("code"),
    )
    suggestions = star.countries.groupBy(
        normalise_code("country_code").alias("tidy_code")
    ).agg(F.min("country_code").alias("likely_code"))
    return (
        staged_codes.unionByName(fact_codes)
        .groupBy("source", "code")
        .agg(F.count("*").alias("row_count"))
        .join(star.countries, F.col("code") == F.col("country_code"), "left_anti")
        .join(suggestions, normalise_code("code") == F.col("tidy_code"), "left")
        .drop("tidy_code")
    )


def find_duplicate_cells(fact: DataFrame) -> DataFrame:
    """Find duplicate cells and flag conflicting values, treating null as a distinct value."""
    return (
        fact.groupBy(*CELL_KEY, "value")
        .count()
        .groupBy(*SERIES_KEY, "year")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("row_count") > 1)
        .withColumn("conflicting", F.col("variant_count") > 1)
    )


def _build_expected_series(star: Star) -> DataFrame:
    """Build the Cartesian product of members and indicators that a coverage report must list."""
    codes = star.members.select("country_code"), star.indicators.select(
        "indicator_code"
    )
    members, indicators = salt_join_sides(*codes, "country_code")
    return members.join(indicators, "salt").drop("salt")


def compute_series_coverage(star: Star) -> DataFrame:
    """Summarise the non-null, null and absent years for every member and indicator.

    Each series' years are aggregated into bitmasks, so no separate deduplication pass is needed.
    """
    years = star.study.years
    year_count = len(star.study.years)
    has_value = F.col("value").isNotNull()
    year = F.col("year")

    def build_bitmap(condition: Column) -> Column:
        """Aggregate ``condition`` into a string with a '1' or '0' per year, latest year first."""
        bit_strings = []
        for start in range(0, year_count, _MASK_BITS):
            chunk = years[start : start + _MASK_BITS]
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), year - chunk[0])
            mask = F.bit_or(
                F.when(condition & year.between(chunk[0], chunk[-1]), bit).otherwise(0)
            )
            bit_strings.insert(0, F.lpad(F.bin(mask), len(chunk), "0"))
        return F.concat(*bit_strings)

    non_null_count, reported_count = (
        F.length(F.replace(build_bitmap(c), F.lit("0")))
        for c in (has_value, F.lit(True))
    )
    coverage = (
        star.fact.where(star.in_period)
        .groupBy(*SERIES_KEY)
        .agg(
            non_null_count.alias("valued_years"),
            (reported_count - non_null_count).alias("null_years"),
            (year_count - reported_count).alias("absent_years"),
            F.min(F.when(has_value, year)).alias("first_valued"),
            F.max(F.when(has_value, year)).alias("last_valued"),
            F.length(F.array_max(F.split(build_bitmap(has_value), "1"))).alias(
                "longest_gap"
            ),
        )
    )
    defaults = {
        "valued_years": 0,
        "null_years": 0,
        "absent_years": year_count,
        "longest_gap": year_count,
    }
    return (
        _build_expected_series(star).join(coverage, SERIES_KEY, "left").fillna(defaults)
    )


def _explode_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per rule that it violates."""
    violated_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return df.withColumn("rule_name", F.explode(violated_rules)).where(
        F.col("rule_name").isNotNull()
    )


def _find_fact_violations(star: Star) -> DataFrame:
    # Unknown countries are usually far fewer than known ones; broadcasting them avoids a fact shuffle.
    fact_countries = star.fact.select("country_code").distinct()
    unknown_countries = fact_countries.join(star.countries, "country_code", "left_anti")
    unknown_countries = broadcast_if_small(
        unknown_countries.withColumn("is_stranger", F.lit(True))
    )
    is_share = F.col("indicator_code") == RENEWABLES.indicator_code
    rules = {
        "unknown_country": F.col("is_stranger"),
        "unknown_indicator": F.col("has_indicator").isNull(),
        "year_range": ~star.in_period,
        "share_range": is_share & ~F.col("value").between(0, 100),
    }
    joined = star.fact.join(unknown_countries, "country_code", "left")
    joined = star.with_indicator(joined, F.lit(True).alias("has_indicator"))
    return _explode_violations(joined, rules).select("rule_name", *CELL_KEY, "value")


def _find_country_violations(star: Star) -> DataFrame:
    fact_countries = (
        star.fact.select("country_code").distinct().withColumn("has_data", F.lit(True))
    )
    has_both_roles = (F.col("is_eu27") == 1) & (F.col("is_aggregate") == 1)
    rules = {
        "bad_flags": ~has_binary_flags() | has_both_roles,
        "too_long": (F.length("country_code") > MAX_CODE_LENGTH)
        | (F.length("country_name") > MAX_NAME_LENGTH),
        "no_data": F.col("has_data").isNull(),
    }
    joined = star.countries.join(fact_countries, "country_code", "left")
    return _explode_violations(joined, rules).drop("has_data")


def find_integrity_violations(star: Star) -> DataFrame:
    """Return rows that violate an integrity rule, with the rule name and a ``violations`` count.

    There is no way to tell which of a duplicate cell's rows are the extra ones, so the cell is
    reported once with its number of extra rows.
    """
    duplicates = (
        to_cells(star.fact, row_count="count(*)")
        .select(*CELL_KEY, (F.col("row_count") - 1).alias("violations"))
        .where(F.col("violations") > 0)
        .withColumn("rule_name", F.lit("extra_rows"))
    )
    return (
        _find_fact_violations(star)
        .unionByName(_find_country_violations(star), allowMissingColumns=True)
        .withColumn("violations", F.lit(1))
        .unionByName(duplicates, allowMissingColumns=True)
    )


def summarise_violations(violations: DataFrame) -> DataFrame:
    """Count the violations of each integrity rule, including rules that passed."""
    all_rules = violations.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(INTEGRITY_RULES)).alias("rule_name"),
        F.lit(0).alias("violations"),
    )
    return (
        violations.select("rule_name", "violations")
        .unionByName(all_rules)
        .groupBy("rule_name")
        .agg(F.sum("violations").alias("violations"))
        .withColumn("passed", F.col("violations") == 0)
    )


def find_outliers(
    values: DataFrame, mad_threshold: int = 10, min_years: int = 6
) -> DataFrame:
    """Find yearly values over ``mad_threshold`` median absolute deviations from the series median.

    Series shorter than ``min_years`` or with a MAD of zero can't be evaluated and are skipped.
    """
    history = F.collect_list(
        F.struct(to_unscaled(F.col("value")).alias("units"), "year", "value")
    )

    def compute_deviation_x2(unscaled_value: Column) -> Column:
        return F.abs(2 * unscaled_value - F.col("median_x2"))

    unscaled_values = F.col("history.units")
    return (
        values.groupBy(*SERIES_KEY)
        .agg(history.alias("history"))
        .where(F.array_size("history") >= min_years)
        .withColumn("ascending", F.sort_array(unscaled_values))
        .withColumn("median_x2", twice_median(F.col("ascending")))
        .withColumn(
            "deviations",
            F.sort_array(F.transform(unscaled_values, compute_deviation_x2)),
        )
        .withColumn("mad_x4", twice_median(F.col("deviations")))
        .select(*SERIES_KEY, "median_x2", "mad_x4", F.inline("history"))
        .where(
            2 * compute_deviation_x2(F.col("units"))
            > mad_threshold * F.nullif("mad_x4", F.lit(0))
        )
        .select(
            *CELL_KEY,
            "value",
            from_unscaled(F.col("median_x2") * 5, VALUE_TYPE.scale + 1)
            .cast("decimal(13,4)")
            .alias("series_median"),
            from_unscaled(F.col("mad_x4") * 25, VALUE_TYPE.scale + 2)
            .cast("decimal(15,5)")
            .alias("series_mad"),
        )
    )
