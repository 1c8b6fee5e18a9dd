"""Exact arithmetic on indicator values. Ties always round away from zero (HALF_UP)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlens.schemas import VALUE_TYPE


def to_unscaled(value: Column, scale: int = VALUE_TYPE.scale) -> Column:
    """Convert a decimal to its unscaled integer: 1.234 becomes 1234."""
    return (value * 10**scale).cast("long")


def from_unscaled(unscaled: Column, scale: int = VALUE_TYPE.scale) -> Column:
    """Convert an unscaled integer to a decimal: 1234 becomes 1.234."""
    return unscaled.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-scale))


def value_in_year(year: int, value: Column) -> Column:
    """Aggregate: return the group's value for ``year``, or null if there is none."""
    return F.max(F.when(F.col("year") == year, value))


def percent_of(part: Column, total: Column, precision: int, scale: int) -> Column:
    """Return ``part`` as a percentage of ``total`` to ``scale`` decimals; null for a zero total."""
    ratio = F.round(F.try_divide(part, total), scale + 2)
    return (ratio * 100).cast(f"decimal({precision},{scale})")


def headline_percent_change(start: Column, end: Column) -> Column:
    """Return the report's percent change, rounded to one decimal, or 0.0 if it is undefined."""
    return F.coalesce(percent_of(end - start, start, 20, 1), F.lit(Decimal("0.0")))


def twice_median(sorted_arr: Column) -> Column:
    """Return twice the median of a sorted array, which stays an integer for integer input."""
    size = F.array_size(sorted_arr)
    return F.get(sorted_arr, F.shiftright(size - 1, 1)) + F.get(
        sorted_arr, F.shiftright(size, 1)
    )


def score(value: Column) -> Column:
    """Adjust a value's sign by the row's ``direction`` so that lower is always better."""
    return F.when(F.col("direction") == "lower", value).otherwise(-value)


def has_variation(value: Column) -> Column:
    """Aggregate: check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def sample_stddev(value: Column) -> Column:
    """Aggregate: return the sample standard deviation, avoiding float error for constant input."""
    return F.when(has_variation(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: return Pearson's correlation; null instead of an error if a column is constant."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variation(x) & has_variation(y), coefficient)
