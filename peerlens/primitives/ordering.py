"""Exact ranking and lag/lead for groups that may be too large for one task.

A plain window sends a whole group to one task, and one indicator and year may hold a third of
the fact table. These operators split each group into ordered blocks, process the blocks in
parallel, and then pass only one or two rows per block through a second window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from peerlens.functions.numbers import to_unscaled
from peerlens.functions.tallies import (
    TALLY_COLUMNS,
    mean_from_tally,
    tally_from_value,
    tally_from_unscaled,
)
from peerlens.limits import fits_window, estimate_task_count
from peerlens.schemas import VALUE_TYPE
from peerlens.sources.scratch import materialise

# A block spans 2**21 consecutive decimal values, so it holds at most that many distinct ones.
BLOCK_BITS = 21

# Many small blocks balance the tasks and sort faster than a few large ones.
_PIVOTS_PER_TASK = 64
_MAX_PIVOTS = 20_000
_UNSPLIT_GROUP_BLOCKS = 1 << 20

_RUNNING_TOTAL_COLUMNS = [*TALLY_COLUMNS, "rungs"]


def _to_units_or_zero(value: Column, decimal_type: DecimalType) -> Column:
    # The value is never null. Marking it non-nullable keeps joins from adding null filters to
    # only some of the plan branches that could reuse a shuffle.
    return F.coalesce(to_unscaled(value, decimal_type.scale), F.lit(0))


def build_frequency_table(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    decimal_type: DecimalType = VALUE_TYPE,
) -> DataFrame:
    """Build a cumulative frequency table of a non-null decimal, with one row per group and value.

    Ties are aggregated before the shuffle and blocks have a fixed width, so no window partition
    holds more than ``2**BLOCK_BITS`` rows, regardless of skew.

    Returns the group columns and:
        units: the unscaled value.
        ties: the number of rows with this value.
        rows_ahead, values_ahead: the number of strictly smaller rows and distinct values.
        group_size, group_mean: the group's row count and, for indicator values, its
            mean.
    """
    frequencies = (
        df.withColumn("units", _to_units_or_zero(value, decimal_type))
        .groupBy(*group_cols, "units")
        .agg(F.count("*").alias("ties"))
        .withColumns(
            {**tally_from_unscaled(F.col("units"), F.col("ties")), "rungs": F.lit(1)}
        )
    )
    unit_bits = (2 * 10**decimal_type.precision).bit_length()
    return _with_running_totals(frequencies, list(group_cols), unit_bits).select(
        *group_cols,
        "units",
        "ties",
        F.col("count_before").alias("rows_ahead"),
        F.col("rungs_before").alias("values_ahead"),
        F.col("count_overall").alias("group_size"),
        mean_from_tally(*(F.col(f"{name}_overall") for name in TALLY_COLUMNS)).alias(
            "group_mean"
        ),
    )


def _with_running_totals(
    df: DataFrame, group_cols: list[str], unit_bits: int
) -> DataFrame:
    """Add each measure's exclusive running total and overall total within the group."""
    if unit_bits <= BLOCK_BITS:
        window = Window.partitionBy(*group_cols)
        starts = {name: F.lit(0) for name in _RUNNING_TOTAL_COLUMNS}
        totals = {
            f"{name}_overall": F.sum(name).over(window)
            for name in _RUNNING_TOTAL_COLUMNS
        }
        df = df.withColumns(totals)
    else:
        window = Window.partitionBy("block", *group_cols)
        starts = {name: F.col(f"{name}_before") for name in _RUNNING_TOTAL_COLUMNS}
        df = df.withColumn("block", F.shiftright("units", BLOCK_BITS))
        blocks = df.groupBy(*group_cols, F.col("block").alias("units")).agg(
            *(F.sum(name).alias(name) for name in _RUNNING_TOTAL_COLUMNS)
        )
        offsets = _with_running_totals(blocks, group_cols, unit_bits - BLOCK_BITS).drop(
            *_RUNNING_TOTAL_COLUMNS
        )
        df = df.join(
            offsets.withColumnRenamed("units", "block"), ["block", *group_cols]
        )
    running_window = window.orderBy("units").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"{name}_before": start + F.sum(name).over(running_window) - F.col(name)
        for name, start in starts.items()
    }
    return df.withColumns(running_totals).drop("block")


def with_rank_stats(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    max_group_size: int,
    dense: bool = True,
    is_materialised: bool = False,
    tie_breaker: str | None = None,
    max_rows: int = 0,
) -> DataFrame:
    """Add the columns of :func:`build_frequency_table`, except ``units``, to every row.

    ``rows_ahead + 1`` is SQL's ``RANK`` and ``values_ahead + 1`` its ``DENSE_RANK``; the latter
    costs more and is omitted unless ``dense``. Groups are split into :class:`RangeBlocks`, ranked
    per block, and joined to a one-row-per-block summary that accounts for the other blocks.
    ``max_group_size`` is an upper bound on the rows per group; if it is small, nothing is split.
    Splitting scans the input several times, so it is materialised first unless ``is_materialised``.

    With ``tie_breaker``, the result is range-partitioned by the group, the value and that column,
    so sorting in this order needs no further shuffle. The partition count is derived from
    ``max_rows``, an upper bound on the total row count, which is required in that case.
    """
    # For sorted output, a task holds its rows in two sorts at once: ranking and output order.
    num_partitions = estimate_task_count(df.sparkSession, 2 * max_rows)
    if fits_window(df.sparkSession, max_group_size):
        partitioned = (
            df.repartitionByRange(num_partitions, *group_cols) if tie_breaker else df
        )
        ranked = _rank_stats_by_window(partitioned, group_cols, value)
        return ranked if dense else ranked.drop("values_ahead")
    blocks = RangeBlocks.cut(df, group_cols, value, is_materialised)
    block_summary = F.broadcast(_summarise_other_blocks(blocks.rows, value, dense))
    if tie_breaker:
        partitioned, keys = blocks.in_ranges(
            tie_breaker, max(num_partitions, blocks.tasks)
        )
    else:
        partitioned, keys = blocks.dealt(), blocks.keys
    local_ranks = _rank_stats_by_window(
        partitioned, keys, value, is_whole=F.col("block") < 0
    )
    global_stats = {
        "ties": F.col("pivot_ties"),
        "rows_ahead": F.col("rows_before") + F.col("rows_ahead"),
        **(
            {"values_ahead": F.col("values_before") + F.col("values_ahead")}
            if dense
            else {}
        ),
        "group_size": F.col("whole_size"),
        "group_mean": F.col("whole_mean"),
    }
    return local_ranks.join(block_summary, "block", "left").select(
        *df.columns,
        *(F.coalesce(global_stats[name], name).alias(name) for name in global_stats),
    )


def is_pivot() -> Column:
    """Return whether a :class:`RangeBlocks` row is in a pivot block, where all values are equal."""
    return F.col("block") % 2 == 1


@dataclass(frozen=True)
class RangeBlocks:
    """Rows whose groups are split at sampled pivots, which balance tasks without affecting results.

    ``block`` increases with the value within a group, and no two groups share one; ``first_block``
    identifies the group. Each pivot has its own odd-numbered block, so ties never span blocks.
    There are at most three blocks per pivot. Both columns are negative in a group without pivots.
    """

    rows: DataFrame
    group: Sequence[str]
    tasks: int

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        value: Column,
        is_materialised: bool = False,
    ) -> RangeBlocks:
        """Assign rows to blocks, materialising the input first unless ``is_materialised``."""
        spark = df.sparkSession
        df = df if is_materialised else materialise(df, "unranked")
        row_count = df.count()
        num_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            estimate_task_count(spark, row_count),
        )
        sample_size = min(_PIVOTS_PER_TASK * num_tasks, _MAX_PIVOTS)
        pivots, max_pivots = _compute_pivots(
            df.sample(sample_size / max(row_count, sample_size), seed=0),
            group_cols,
            value,
        )
        joined = df.join(
            F.broadcast(pivots), F.struct(*group_cols) == F.col("cut_group"), "left"
        )

        # Binary search for the number of smaller pivots. A filter on ``block`` would be pushed down
        # and double in size at every step, so ``block`` is non-nullable and never filtered on.
        joined = joined.withColumn("smaller", F.lit(0))
        pivot_index = F.col("smaller")
        joined = joined.withColumn("sought", value)
        for step in (1 << bit for bit in reversed(range(max_pivots.bit_length()))):
            exceeds_pivot = F.get("pivots", pivot_index + step - 1) < F.col("sought")
            joined = joined.withColumn(
                "smaller", pivot_index + F.when(exceeds_pivot, step).otherwise(0)
            )
        equals_pivot = F.when(
            F.get("pivots", pivot_index) == F.col("sought"), 1
        ).otherwise(0)
        # Hashing lets a sort separate most unsplit groups by ``block`` without comparing keys.
        unsplit_block = -2 - 2 * F.pmod(
            F.xxhash64(*group_cols), F.lit(_UNSPLIT_GROUP_BLOCKS)
        ).cast("int")
        first_block = F.coalesce("first_block", unsplit_block, F.lit(-2))
        block_cols = (first_block + 2 * pivot_index + equals_pivot).alias(
            "block"
        ), first_block.alias("first_block")
        return cls(joined.select(*df.columns, *block_cols), group_cols, num_tasks)

    @property
    def keys(self) -> list[str]:
        """The window partition keys for the output of :meth:`dealt`."""
        return ["block", "task", *self.group]

    def dealt(self) -> DataFrame:
        """Repartition by block. Pivot blocks may be huge, so they are salted across tasks."""
        df = self.rows.drop("first_block")
        salt = F.hash(*df.columns, F.spark_partition_id())
        round_robin = F.hash(*self.group).cast("long") + F.shiftright("block", 1)
        task_id = F.pmod(
            F.when(is_pivot(), salt).otherwise(round_robin), F.lit(self.tasks)
        )
        return df.withColumn("task", task_id.cast("int")).repartitionById(
            self.tasks, "task"
        )

    def in_ranges(
        self, tie_breaker: str, num_tasks: int
    ) -> tuple[DataFrame, list[str]]:
        """Range-partition by group and block, and return the rows and their window partition keys.

        Pivot blocks are split further by ranges of the ``tie_breaker`` column.
        """
        df = self.rows.drop("first_block").withColumn(
            "tie", F.when(is_pivot(), F.col(tie_breaker))
        )
        partitioned = df.repartitionByRange(num_tasks, *self.group, "block", "tie")
        return partitioned, ["block", *self.group, "tie"]


def _compute_pivots(
    sample: DataFrame, group_cols: Sequence[str], value: Column
) -> tuple[DataFrame, int]:
    """Return sorted ``pivots`` and ``first_block`` per ``cut_group``, and the max pivot count."""
    values = sample.select(
        F.struct(*group_cols).alias("cut_group"), value.alias("number")
    )
    pivots = values.dropna(subset="number").groupBy("cut_group")
    pivots = pivots.agg(F.sort_array(F.collect_set("number")).alias("pivots"))
    num_blocks = 2 * F.array_size("pivots") + 2
    first_block = F.sum(num_blocks).over(Window.orderBy("cut_group")) - num_blocks
    pivots = pivots.withColumn("first_block", first_block.cast("int"))
    # Collect once so that every task and every retry uses the same pivots.
    collected = pivots.toArrow()
    max_pivots = max(map(len, collected["pivots"]), default=0)
    return sample.sparkSession.createDataFrame(collected, pivots.schema), max_pivots


def _summarise_other_blocks(df: DataFrame, value: Column, dense: bool) -> DataFrame:
    """Compute rank offsets, pivot ties and group totals for each ``block`` of a split group."""
    counts = df.where(F.col("first_block") >= 0)
    counts = counts.select("block", "first_block", value.alias("number"))
    counts = (
        counts.groupBy(*counts.columns).count()
        if dense
        else counts.withColumn("count", F.lit(1))
    )
    block_totals = counts.groupBy("block").agg(
        F.min("first_block").alias("first_block"),
        F.sum("count").alias("rows"),
        F.count("*").alias("values"),
        F.array(
            *map(F.sum, tally_from_value(F.col("number"), F.col("count")).values())
        ).alias("tally"),
    )
    running_window = Window.partitionBy("first_block").orderBy("block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tally = (
        F.sum(F.col("tally")[index]).over(full_window)
        for index in range(len(TALLY_COLUMNS))
    )
    return block_totals.select(
        "block",
        F.when(is_pivot(), F.col("rows")).alias("pivot_ties"),
        (F.sum("rows").over(running_window) - F.col("rows")).alias("rows_before"),
        (F.sum("values").over(running_window) - F.col("values")).alias("values_before"),
        F.sum("rows").over(full_window).alias("whole_size"),
        mean_from_tally(*tally).alias("whole_mean"),
    )


def _rank_stats_by_window(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    is_whole: Column | bool = True,
) -> DataFrame:
    """Add rank statistics. Decimal sums are slow, so the mean is computed only if ``is_whole``."""
    window = Window.partitionBy(*group_cols).orderBy("number")
    ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_stats = {
        "ties": F.count("*").over(ties_window),
        "rows_ahead": F.rank().over(window).cast("long") - 1,
        "values_ahead": F.dense_rank().over(window).cast("long") - 1,
        "group_size": F.count("*").over(full_window),
        "group_mean": F.avg(F.when(F.lit(is_whole), F.col("number"))).over(full_window),
    }
    return df.withColumn("number", value).withColumns(rank_stats).drop("number")


def with_range_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a ``block`` ID that splits a total order into ranges of roughly equal size."""
    return df.repartitionByRange(*order_cols).withColumn(
        "block", F.spark_partition_id()
    )


def repartition_by_block(df: DataFrame) -> DataFrame:
    """Repartition stored blocks by ID, since hashing would assign several blocks to some tasks."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, "block")


def with_adjacent_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    payload_cols: Sequence[str],
) -> DataFrame:
    """Add the ``payload_cols`` of the ``previous`` and ``following`` row, as structs.

    ``order_cols`` must be unique within a group, and ``df`` needs a ``block`` column that is
    non-decreasing in that order. Only the first and last rows of a block read from other blocks.
    """
    payload = F.struct(*payload_cols)
    block_window = Window.partitionBy(*group_cols, "block").orderBy(*order_cols)
    df = df.withColumns(
        {
            "previous": F.lag(payload).over(block_window),
            "following": F.lead(payload).over(block_window),
        }
    )
    is_interior = F.col("previous").isNotNull() & F.col("following").isNotNull()
    boundary_window = Window.partitionBy(*group_cols, "interior_block").orderBy(
        *order_cols
    )
    return (
        df.withColumn("interior_block", F.when(is_interior, F.col("block")))
        .withColumns(
            {
                "previous": F.coalesce(
                    "previous", F.lag(payload).over(boundary_window)
                ),
                "following": F.coalesce(
                    "following", F.lead(payload).over(boundary_window)
                ),
            }
        )
        .drop("interior_block")
    )
