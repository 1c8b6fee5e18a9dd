"""Exact means computed from mergeable partial aggregates.

Averaging group means doesn't give the overall mean, so each group stores a *tally*: a count and a
sum. Spark sums high-precision decimals as objects, which is several times slower than summing
longs, and a single long could overflow. The sum is therefore split across two longs, as
``high * 2**20 + low`` thousandths, which is exact for up to 2**43 rows of any values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.numbers import from_unscaled, to_unscaled
from peerlens.schemas import MEAN_TYPE, VALUE_TYPE

TALLY_COLUMNS = ["high", "low", "count"]

_LOW_BITS = 20


def tally_from_value(value: Column, weight: Column | int = 1) -> dict[str, Column]:
    """Build tally columns for a value that occurs ``weight`` times. Nulls are not counted."""
    return tally_from_unscaled(to_unscaled(value), weight)


def tally_from_unscaled(value: Column, weight: Column | int = 1) -> dict[str, Column]:
    """Like :func:`tally_from_value`, but for an unscaled value in thousandths."""
    parts = [
        F.shiftright(value, _LOW_BITS),
        value.bitwiseAND(2**_LOW_BITS - 1),
        value.isNotNull(),
    ]
    return {
        name: part.cast("long") * weight for name, part in zip(TALLY_COLUMNS, parts)
    }


def to_tallies(df: DataFrame) -> DataFrame:
    """Replace the ``value`` column with tally columns."""
    return df.withColumns(tally_from_value(F.col("value"))).drop("value")


def merge_tallies() -> list[Column]:
    """Return aggregate expressions that merge a group's tallies into one."""
    return [F.sum(name).alias(name) for name in TALLY_COLUMNS]


def mean_from_tally(high: Column, low: Column, count: Column) -> Column:
    """Compute a tally's mean, matching ``avg`` over its source rows; null if the count is zero.

    Truncating the quotient one digit past the mean's scale and rounding once is exact.
    """
    scale = MEAN_TYPE.scale + 1
    factor = 10 ** (scale - VALUE_TYPE.scale)
    long_sum = F.try_multiply(
        F.try_add(F.try_multiply(high, F.lit(2**_LOW_BITS)), low), F.lit(factor)
    )
    decimal_sum = (high.cast("decimal(19,0)") * 2**_LOW_BITS + low) * factor
    quotient = F.coalesce(
        *(F.call_function("div", total, count) for total in (long_sum, decimal_sum))
    )
    return F.when(count > 0, from_unscaled(quotient, scale).cast(MEAN_TYPE))


def row_tally_mean() -> Column:
    """Compute the mean from each row's tally columns."""
    return mean_from_tally(*map(F.col, TALLY_COLUMNS))


def pooled_mean(condition: Column | bool = True) -> Column:
    """Aggregate: compute the pooled mean from the tallies of rows matching ``condition``."""
    return mean_from_tally(
        *(F.sum(F.when(F.lit(condition), F.col(name))) for name in TALLY_COLUMNS)
    )
