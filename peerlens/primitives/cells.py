"""Aggregate fact rows into cells without shuffling every row.

Most cells have a single row, so grouping by cell gains nothing from map-side aggregation.
Grouping by series with one aggregate per year does: the twelve rows from one source line are
shuffled as a single *pack*. Packs have a fixed size, so a skewed series or cell is pre-aggregated
in every input task. Longer histories use one pack per twelve-year span.

Joins and shuffles on country or indicator are cheapest between :func:`pack` and :func:`unpack`.
A year filter is pushed down to the scan only if it is applied before :func:`pack`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from peerlens.functions.tallies import TALLY_COLUMNS, to_tallies
from peerlens.limits import estimate_task_count
from peerlens.schemas import CELL_KEY, SERIES_KEY, STAGED_YEARS

PACK_KEY = [*SERIES_KEY, "span_start"]

# The fact table has no primary key or load order, so duplicates are resolved by taking the
# maximum value, which is deterministic.
MAX_VALUE_AGG = {"value": "max(value)"}

_YEAR_OFFSETS = range(len(STAGED_YEARS))


def pack(
    rows: DataFrame, series_key: Sequence[str] = SERIES_KEY, /, **aggs: str
) -> DataFrame:
    """Aggregate to one row per series and year span, with an array of yearly values per aggregate.

    ``aggs`` maps output columns to SQL aggregate calls such as ``count(*)`` and defaults to the
    maximum ``value``. ``filled_slots`` is a bitmask of the years that have rows.
    """
    year = F.col("year").cast("long")
    slot = F.pmod(year - STAGED_YEARS.start, len(_YEAR_OFFSETS)).cast("int")

    def aggregate_by_slot(agg_expr: str) -> Column:
        slot_exprs = (
            f"{agg_expr} FILTER (WHERE slot = {offset})" for offset in _YEAR_OFFSETS
        )
        return F.expr(f"array({', '.join(slot_exprs)})")

    return (
        rows.withColumns({"slot": slot, "span_start": year - slot})
        .groupBy(*series_key, "span_start")
        .agg(
            F.expr("bit_or(shiftleft(1, slot))").alias("filled_slots"),
            *(
                aggregate_by_slot(expr).alias(name)
                for name, expr in (aggs or MAX_VALUE_AGG).items()
            ),
        )
    )


def pack_tallies(rows: DataFrame) -> DataFrame:
    """Pack each cell's partial aggregates for computing means over rows, including duplicates."""
    return pack(to_tallies(rows), **{name: f"sum({name})" for name in TALLY_COLUMNS})


def align_packs(packs: DataFrame, other_packs: DataFrame) -> DataFrame:
    """Full outer join two packed DataFrames, keeping cells present in either one."""
    joined_df = packs.join(
        other_packs.withColumnRenamed("filled_slots", "other_slots"), PACK_KEY, "full"
    )
    left_mask, right_mask = (
        F.coalesce(name, F.lit(0)) for name in ("filled_slots", "other_slots")
    )
    return joined_df.withColumn("filled_slots", left_mask.bitwiseOR(right_mask)).drop(
        "other_slots"
    )


def series_pack_window() -> WindowSpec:
    """Return a per-series window ordered by span; packs have 12x fewer rows to sort than cells."""
    return Window.partitionBy(*SERIES_KEY).orderBy("span_start")


def build_year_array(element_fn: Callable[[int], Column]) -> Column:
    """Build an array column by calling ``element_fn`` for each year offset from ``span_start``."""
    return F.array(*map(element_fn, _YEAR_OFFSETS))


def with_annual_deltas(packs: DataFrame) -> DataFrame:
    """Add a ``step`` array of year-over-year deltas, null if either calendar year has no value."""
    prev_span_start, prev_last_value = (
        F.lag(column).over(series_pack_window())
        for column in ("span_start", F.get("value", _YEAR_OFFSETS[-1]))
    )
    boundary_value = F.when(
        prev_span_start + len(_YEAR_OFFSETS) == F.col("span_start"), prev_last_value
    )

    def compute_delta(slot: int) -> Column:
        return F.get("value", slot) - (
            F.get("value", slot - 1) if slot else F.col("carried")
        )

    return (
        packs.withColumn("carried", boundary_value)
        .withColumn("step", build_year_array(compute_delta))
        .drop("carried")
    )


def span_sum(array_col: str) -> Column:
    """Sum a packed array column over all its years, treating nulls as zero."""
    zero = F.lit(0).cast("long")
    return F.aggregate(array_col, zero, lambda acc, x: acc + F.coalesce(x, zero))


def running_sums(array_col: str) -> Column:
    """Return the prefix sums of a packed array, starting at zero, for :func:`sum_between`."""
    values = (F.coalesce(F.get(array_col, slot), F.lit(0)) for slot in _YEAR_OFFSETS)
    return F.array(*accumulate(values, initial=F.lit(0).cast("long")))


def sum_between(
    prefix_sums_col: str, first_year_col: str, last_year_col: str
) -> Column:
    """Return a pack's sum over an inclusive year range, using its :func:`running_sums`."""

    def sum_before(year: Column) -> Column:
        offset = F.least(
            F.greatest(year - F.col("span_start"), F.lit(0)), F.lit(len(_YEAR_OFFSETS))
        )
        return F.get(prefix_sums_col, offset.cast("int"))

    return sum_before(F.col(last_year_col).cast("long") + 1) - sum_before(
        F.col(first_year_col)
    )


def unpack(packs: DataFrame) -> DataFrame:
    """Explode packs to one row per populated cell, with its array elements and scalar columns."""
    pack_cols = {*PACK_KEY, "filled_slots"}
    value_cols = [
        (
            F.get(field.name, "slot").alias(field.name)
            if isinstance(field.dataType, ArrayType)
            else field.name
        )
        for field in packs.schema
        if field.name not in pack_cols
    ]
    year = (F.col("span_start") + F.col("slot")).try_cast("int")
    return (
        packs.withColumn(
            "slot",
            F.explode(F.sequence(F.lit(_YEAR_OFFSETS[0]), F.lit(_YEAR_OFFSETS[-1]))),
        )
        .where(F.getbit("filled_slots", "slot") == 1)
        .withColumn("year", year)
        .select(*CELL_KEY, *value_cols)
    )


def to_cells(rows: DataFrame, /, **aggs: str) -> DataFrame:
    """Aggregate to one row per cell using ``aggs``, which defaults to the maximum ``value``."""
    return unpack(pack(rows, **aggs))


def semi_join_cells(cells_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Semi join ``cells_df``, which must have one row per cell, to ``other_df`` on the cell key."""
    aggs = {name: f"max({name})" for name in cells_df.columns if name not in CELL_KEY}
    masks_df = pack(other_df, rows="count(*)").select(
        *PACK_KEY, F.col("filled_slots").alias("wanted")
    )
    joined_df = pack(cells_df, **aggs).join(masks_df.hint("shuffle_hash"), PACK_KEY)
    shared_mask = F.col("filled_slots").bitwiseAND(F.col("wanted"))
    return unpack(joined_df.withColumn("filled_slots", shared_mask)).select(
        *cells_df.columns
    )


def repartition_by_series(packs: DataFrame, cell_count: int) -> DataFrame:
    """Repartition packs or cells by series into enough partitions to sort ``cell_count`` cells."""
    # With a single partition, Spark would also run all downstream steps in one task.
    return packs.repartition(
        max(estimate_task_count(packs.sparkSession, cell_count), 2), *SERIES_KEY
    )


def to_series_partitioned_cells(rows: DataFrame) -> DataFrame:
    """Like :func:`to_cells`, but partitioned so per-series windows and groups need no shuffle."""
    return unpack(repartition_by_series(pack(rows), rows.count()))
