"""Text and number formatting for the report."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, treating nulls as empty strings."""
    return F.concat_ws("", *(F.lit(part).cast("string") for part in parts))


def fixed(number: Column, decimals: int = 2) -> Column:
    """Format a number with fixed decimals, without thousands separators and never as ``-0.00``."""
    return number.cast(f"decimal(30,{decimals})").cast("string")


def signed(number: Column, decimals: int = 2) -> Column:
    """Format like :func:`fixed`, adding a plus sign if the rounded number is positive."""
    prefix = F.when(F.round(number, decimals) > 0, "+").otherwise("")
    return F.concat(prefix, fixed(number, decimals))


def ordinal(rank: Column) -> Column:
    """Format a rank as an English ordinal: 1st, 12th, 22nd."""
    suffix = (
        F.when((rank % 100).between(11, 13), "th")
        .when(rank % 10 == 1, "st")
        .when(rank % 10 == 2, "nd")
        .when(rank % 10 == 3, "rd")
        .otherwise("th")
    )
    return F.concat(rank.cast("string"), suffix)


def label_by_sign(number: Column, negative: str, zero: str, positive: str) -> Column:
    """Return the label for the sign of ``number``, or null for null input."""
    return (
        F.when(number < 0, negative).when(number == 0, zero).when(number > 0, positive)
    )


def classify_gap_signs(gap: Column) -> Column:
    """Aggregate: return 'above' if all gaps are positive, 'below' if all negative, else 'mixed'."""
    return (
        F.when(F.min(gap) > 0, "above").when(F.max(gap) < 0, "below").otherwise("mixed")
    )


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that non-ASCII letters never map to ASCII ones."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)
