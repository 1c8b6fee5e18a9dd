"""Seed dimension tables, for teams that have the downloads but no dimensions of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.schemas import COUNTRIES, INDICATORS
from peerlens.study import DEFAULT_STUDY, EMISSIONS, HEADLINE_SERIES, RENEWABLES

# EU member states keyed by statistical country code, where Greece is EL.
EU_MEMBERS = {
    "AT": "Austria",
    "BE": "Belgium",
    "BG": "Bulgaria",
    "HR": "Croatia",
    "CY": "Cyprus",
    "CZ": "Czechia",
    "DK": "Denmark",
    "EE": "Estonia",
    "FI": "Finland",
    "FR": "France",
    "DE": "Germany",
    "EL": "Greece",
    "HU": "Hungary",
    "IE": "Ireland",
    "IT": "Italy",
    "LV": "Latvia",
    "LT": "Lithuania",
    "LU": "Luxembourg",
    "MT": "Malta",
    "NL": "Netherlands",
    "PL": "Poland",
    "PT": "Portugal",
    "RO": "Romania",
    "SK": "Slovakia",
    "SI": "Slovenia",
    "ES": "Spain",
    "SE": "Sweden",
}
EU_AGGREGATE_NAME = "European Union (27)"

# Report labels, units and ranking direction of the two headline indicators.
HEADLINE_ATTRIBUTES = {
    EMISSIONS: {
        "indicator_name": "Greenhouse gas emissions per capita",
        "unit": "tonnes CO2 equivalent per capita",
        "direction": "lower",
        "indicator_label": "GHG emissions per capita",
        "display_unit": "t CO₂e per capita",
        "gap_unit": "t/os.",
    },
    RENEWABLES: {
        "indicator_name": "Share of renewable energy",
        "unit": "% of gross final energy consumption",
        "direction": "higher",
        "indicator_label": "Renewable energy share",
        "display_unit": "%",
        "gap_unit": "p.p.",
    },
}


def eu_countries(spark: SparkSession) -> DataFrame:
    """Build a country dimension of the 27 member states and their published aggregate."""
    members = [(code, name, 1, 0, None) for code, name in EU_MEMBERS.items()]
    aggregate = (DEFAULT_STUDY.aggregate, EU_AGGREGATE_NAME, 0, 1, None)
    return spark.createDataFrame([*members, aggregate], COUNTRIES)


def headline_indicators(spark: SparkSession) -> DataFrame:
    """Build an indicator dimension of per-capita emissions and the renewable share."""
    rows = [
        {
            "indicator_code": spec.indicator_code,
            **HEADLINE_ATTRIBUTES[spec],
            "dataset": spec.dataset,
            "series_item": spec.item,
            "series_unit": spec.unit,
        }
        for spec in HEADLINE_SERIES
    ]
    return spark.createDataFrame(rows, INDICATORS)
