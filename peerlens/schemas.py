"""Table schemas and keys."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A series is one country's history in one indicator, a cell is one year of it, and a
# cross-section is all countries in one indicator and year.
SERIES_KEY = ["country_code", "indicator_code"]
CELL_KEY = ["country_code", "year", "indicator_code"]
CROSS_SECTION_KEY = ["indicator_code", "year"]

TEXT = StringType()
VALUE_TYPE = DecimalType(12, 3)
MEAN_TYPE = DecimalType(16, 7)

# Larger than any value, so it can serve as a sentinel that sorts nulls first or last.
VALUE_UPPER_BOUND = 10 ** (VALUE_TYPE.precision - VALUE_TYPE.scale)

# The years that the staging tables map, by position, to the fields of a line.
STAGED_YEARS = range(2013, 2025)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


DOWNLOADS = build_schema(
    file_id=LongType(), dataset=TEXT, downloaded_at=TimestampType(), content=TEXT
)

STAGING = build_schema(raw_key=TEXT, **{f"y{year}": TEXT for year in STAGED_YEARS})

STAGED_LINES = StructType(
    build_schema(file_id=LongType(), dataset=TEXT).fields + STAGING.fields
)

COUNTRIES = build_schema(
    country_code=TEXT,
    country_name=TEXT,
    is_eu27=ByteType(),
    is_aggregate=ByteType(),
    peer_group=TEXT,
)

INDICATORS = build_schema(
    indicator_code=TEXT,
    indicator_name=TEXT,
    unit=TEXT,
    direction=TEXT,
    indicator_label=TEXT,
    display_unit=TEXT,
    gap_unit=TEXT,
    dataset=TEXT,
    series_item=TEXT,
    series_unit=TEXT,
)

FACT = build_schema(
    country_code=TEXT, year=IntegerType(), indicator_code=TEXT, value=VALUE_TYPE
)

FLAT_MART = build_schema(
    country_code=TEXT,
    country_name=TEXT,
    is_eu27=ByteType(),
    is_aggregate=ByteType(),
    year=IntegerType(),
    indicator_code=TEXT,
    indicator_name=TEXT,
    unit=TEXT,
    value=VALUE_TYPE,
)

REVISIONS = build_schema(
    revision_id=LongType(),
    published_at=TimestampType(),
    received_at=TimestampType(),
    country_code=TEXT,
    year=IntegerType(),
    indicator_code=TEXT,
    value=VALUE_TYPE,
    is_delete=BooleanType(),
    note=TEXT,
)

COUNTRY_UPDATES = StructType(
    build_schema(update_id=LongType(), updated_at=TimestampType()).fields
    + COUNTRIES.fields
)

POPULATION = build_schema(country_code=TEXT, year=IntegerType(), population=LongType())

COUNTRY_ATTRIBUTES = build_schema(
    country_code=TEXT,
    fossil_share=VALUE_TYPE,
    coal_share=VALUE_TYPE,
    industry_share=VALUE_TYPE,
)

BORDERS = build_schema(country_code=TEXT, neighbour_code=TEXT)

SELECTIONS = build_schema(
    selection_id=LongType(),
    indicator_codes=ArrayType(TEXT),
    year_from=IntegerType(),
    year_to=IntegerType(),
    country_codes=ArrayType(TEXT),
)

INPUT_TABLES = {
    "tsv_files": DOWNLOADS,
    "stg_emissions": STAGING,
    "stg_renewables": STAGING,
    "dim_country": COUNTRIES,
    "dim_indicator": INDICATORS,
    "fact_indicator_value": FACT,
    "value_revisions": REVISIONS,
    "country_updates": COUNTRY_UPDATES,
    "country_population": POPULATION,
    "country_attributes": COUNTRY_ATTRIBUTES,
    "country_borders": BORDERS,
    "report_selections": SELECTIONS,
}
