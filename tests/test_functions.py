"""Tests for column expressions: field parsing, exact arithmetic and number formatting."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from peerlens.functions import fields, tallies, text
from peerlens.functions.numbers import headline_percent_change
from peerlens.schemas import MEAN_TYPE, TEXT, VALUE_TYPE, build_schema
from tests.support import make_df, collect_by_key

MAX_DECIMAL = Decimal("999999999.999")

# Synthetic fields, some deliberately malformed, mapped to the expected (value, flag, quality).
FIELD_PARSING_CASES = {
    "10.5 ": (10.5, None, "clean"),
    "9.0\r": (9.0, None, "clean"),
    "1.0005": (1.001, None, "clean"),
    "-1.0005": (-1.001, None, "clean"),
    "999999999.9994": (999999999.999, None, "clean"),
    "10.0 e": (10.0, "e", "flagged"),
    " 3  bep ": (3.0, "bep", "flagged"),
    ": ": (None, None, "missing"),
    ": c": (None, "c", "missing"),
    "": (None, None, "missing"),
    "\\N": (None, None, "missing"),
    None: (None, None, "missing"),
    "999999999.9995 p": (None, "p", "invalid"),
    "12,5": (None, None, "invalid"),
    "6.8 E": (None, None, "invalid"),
    "1e3": (None, None, "invalid"),
    "12\n": (None, None, "invalid"),
    "\N{MINUS SIGN}4": (None, None, "invalid"),
    "5\N{NO-BREAK SPACE}": (None, None, "invalid"),
}


def apply_functions(spark, inputs, data_type, *functions) -> dict:
    """Apply each column function to the inputs and return the results keyed by input value."""
    df = make_df(spark, [(value,) for value in inputs], build_schema(given=data_type))
    result_columns = {
        f"result_{n}": function(F.col("given")) for n, function in enumerate(functions)
    }
    return collect_by_key(df.withColumns(result_columns), "given", *result_columns)


def test_field_parsing_requires_full_match(spark):
    parsers = [fields.field_value, fields.field_flag, fields.field_quality]
    assert (
        apply_functions(spark, FIELD_PARSING_CASES, TEXT, *parsers)
        == FIELD_PARSING_CASES
    )


def test_missing_value_markers_are_configurable(spark):
    actual = apply_functions(
        spark, ["n/a", "\\N"], TEXT, lambda field: fields.field_quality(field, ["n/a"])
    )
    assert actual == {"n/a": "missing", "\\N": "invalid"}


def test_country_is_last_key_part_regardless_of_key_length(spark):
    expected = {
        "A,REN,PC,PL": ("PC", "PL", 4),
        "A,REN,PC,X,PL": ("PC", "PL", 5),
        "A,PL": (None, "PL", 2),
        ",,,": ("", "", 4),
        None: (None, None, None),
    }
    extractors = [
        lambda key: fields.extract_key_part(key, "unit"),
        lambda key: fields.extract_key_part(key, "geo"),
    ]
    assert (
        apply_functions(spark, expected, TEXT, *extractors, fields.key_length)
        == expected
    )


def test_formatting_rounds_half_away_from_zero_and_leaves_zero_unsigned(spark):
    expected = {
        0.125: ("0.13", "+0.13"),
        -0.125: ("-0.13", "-0.13"),
        0.004: ("0.00", "0.00"),
        -0.004: ("0.00", "0.00"),
        1234567.5: ("1234567.50", "+1234567.50"),
        None: (None, None),
    }
    assert (
        apply_functions(spark, expected, MEAN_TYPE, text.fixed, text.signed) == expected
    )


def test_ordinals(spark):
    ordinals = [
        "1st",
        "2nd",
        "3rd",
        "4th",
        "11th",
        "12th",
        "13th",
        "21st",
        "22nd",
        "101st",
        "112th",
    ]
    expected = {int(ordinal[:-2]): ordinal for ordinal in ordinals}
    assert apply_functions(spark, expected, LongType(), text.ordinal) == expected


def test_headline_percent_change_is_zero_when_undefined(spark):
    expected = {
        (8, 6): -25,
        (2000, 2001): 0.1,
        (2000, 1999): -0.1,
        (0, 5): 0,
        (4, None): 0,
    }
    df = make_df(spark, expected, build_schema(start=MEAN_TYPE, end=MEAN_TYPE))
    changes_df = df.withColumn("change", headline_percent_change(df.start, df.end))
    assert collect_by_key(changes_df, ["start", "end"], "change") == expected


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@example([(MAX_DECIMAL, 2**42), (MAX_DECIMAL - 1, 2**41 + 1)])
@example([(-MAX_DECIMAL, 2**42), (Decimal("-0.001"), 2**42 - 1)])
@example([(Decimal("-0.001"), 1), (Decimal(0), 19_999)])
@example([(Decimal("0.001"), 1), (Decimal(0), 20_000)])
@given(
    st.lists(
        st.tuples(
            st.decimals(-MAX_DECIMAL, MAX_DECIMAL, places=3), st.integers(1, 10**9)
        ),
        min_size=1,
    )
)
def test_pooled_mean_is_exact_for_any_row_count(spark, value_counts):
    df = make_df(
        spark,
        [*value_counts, (None, 5)],
        build_schema(value=VALUE_TYPE, times=LongType()),
    )
    tallies_df = df.withColumns(tallies.tally_from_value(df.value, df.times))
    with localcontext(prec=60):
        total = sum(value * count for value, count in value_counts)
        mean = total / sum(count for _, count in value_counts)
        expected = mean.quantize(Decimal("1e-7"), ROUND_HALF_UP)
    assert tallies_df.agg(tallies.pooled_mean()).first()[0] == expected


@pytest.mark.parametrize("values", [[], [(None,)]])
def test_pooled_mean_is_null_for_empty_or_all_null_input(spark, values):
    tallies_df = tallies.to_tallies(
        make_df(spark, values, build_schema(value=VALUE_TYPE))
    )
    assert tallies_df.agg(tallies.pooled_mean()).first()[0] is None
