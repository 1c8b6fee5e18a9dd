"""Parse series keys and observation fields from wide-format text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlens.schemas import VALUE_TYPE

KEY_PARTS = ["freq", "item", "unit", "geo"]

# The publisher's "not available" marker, and the null marker used in database text dumps.
NOT_AVAILABLE = ":"
NULL_MARKER = "\\N"

_PADDING_CHARS = " \r"
_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_FLAG_PATTERN = "[a-z]+"


def strip_padding(field: Column) -> Column:
    """Trim leading and trailing spaces and carriage returns."""
    return F.btrim(field, F.lit(_PADDING_CHARS))


def _extract(field: Column, pattern: str) -> Column:
    """Return the pattern's capture group if the entire trimmed field matches, else null."""
    anchored_pattern = rf"\A[{_PADDING_CHARS}]*{pattern}[{_PADDING_CHARS}]*\z"
    return F.nullif(F.regexp_extract(field, anchored_pattern, 1), F.lit(""))


def field_value(field: Column) -> Column:
    """Parse the number in a field like ``9.1 e``; null for markers, invalid input or overflow."""
    return _extract(field, f"({_NUMBER_PATTERN})(?: +{_FLAG_PATTERN})?").try_cast(
        VALUE_TYPE
    )


def field_flag(field: Column) -> Column:
    """Extract the status flag after a number or not-available marker; null if there is none."""
    return _extract(field, f"(?:{_NUMBER_PATTERN}|{NOT_AVAILABLE}) +({_FLAG_PATTERN})")


def field_quality(field: Column, markers: Sequence[str] = (NULL_MARKER,)) -> Column:
    """Classify a field as 'clean', 'flagged', 'missing' or 'invalid'.

    Null, empty and not-available fields count as missing, as does any string in ``markers``.
    """
    trimmed = strip_padding(field)
    not_available = trimmed.rlike(rf"\A{NOT_AVAILABLE}(?: +{_FLAG_PATTERN})?\z")
    valid_label = F.when(trimmed.contains(" "), "flagged").otherwise("clean")
    return (
        F.when(field_value(field).isNotNull(), valid_label)
        .when(trimmed.isNull() | trimmed.isin("", *markers) | not_available, "missing")
        .otherwise("invalid")
    )


def header_year(field: Column) -> Column:
    """Parse a four-digit year from a header field; null for any other header."""
    return _extract(field, "([0-9]{4})").cast("int")


def extract_key_part(key: Column, part: str) -> Column:
    """Extract one part of a ``freq,item,unit,geo`` key. ``geo`` is last for any key length."""
    if part == "geo":
        return F.substring_index(key, ",", -1)
    return F.get(F.split(key, ","), KEY_PARTS.index(part))


def key_length(key: Column) -> Column:
    """Count the comma-separated parts of a key."""
    return F.array_size(F.split(key, ","))
