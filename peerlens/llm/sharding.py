"""Contiguous, size-balanced sharding by prefix sums of bytes, using only DataFrame functions.

Rows are range-partitioned. A row's global offset is its offset within its range plus the totals of
the preceding ranges, so no task processes more than one range or one total per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from peerlens.llm.corpus import text_or_empty
from peerlens.primitives.ordering import repartition_by_block, with_range_blocks
from peerlens.sources.scratch import materialise


def stored_size(column: str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one for its separator. Null text has size 1."""
    return F.octet_length(text_or_empty(column)).cast("long") + 1


def _exclusive_prefix_sums(window: WindowSpec) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: F.coalesce(F.sum(name).over(preceding), F.lit(0))
        for name in ("bytes", "rows")
    }


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's ``shard`` and its consecutive ``slot`` within that shard, both zero-based.

    The running total of ``size`` is split into equal intervals, and each row is assigned by its
    midpoint. Every shard is therefore a contiguous range that deviates from the target size by at
    most the largest row. Sizes that are null or below 1 count as 1. With fewer rows than shards,
    or a row larger than a shard, some shards stay empty.

    Nulls sort first. Ties are broken by a hash of the row, and duplicate rows get adjacent slots.
    Existing ``shard`` and ``slot`` columns are replaced, and all others are passed through. Empty
    input produces no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough = df.drop("shard", "slot")
    entries = df.select(
        F.struct(*order_by, F.xxhash64(F.to_json(F.struct("*"))).alias("_tie")).alias(
            "order"
        ),
        F.greatest(size.cast("long"), F.lit(1)).alias("bytes"),
        F.lit(1).alias("rows"),
        F.struct(*(f"`{name}`" for name in passthrough.columns)).alias("row"),
        # Allows a heavily duplicated row to be split across ranges.
        F.spark_partition_id().alias("origin"),
    )
    # Spark samples the range boundaries, so materialise the result to keep them stable.
    partitioned = materialise(with_range_blocks(entries, ["order", "origin"]), "ranges")

    # Both broadcast tables are small: one row per shuffle partition and per shard, respectively.
    totals = partitioned.groupBy("block").agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )
    block_offsets = _exclusive_prefix_sums(Window.orderBy("block"))
    block_starts = totals.select(
        "block",
        block_offsets["bytes"].alias("start_byte"),
        block_offsets["rows"].alias("start_row"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    local_offsets = _exclusive_prefix_sums(Window.partitionBy("block").orderBy("order"))
    doubled_midpoint = 2 * (F.col("start_byte") + local_offsets["bytes"]) + F.col(
        "bytes"
    )
    shard = F.call_function(
        "div", doubled_midpoint.cast("decimal(20)") * n_shards, 2 * F.col("all_bytes")
    )
    sharded = (
        repartition_by_block(partitioned)
        .join(F.broadcast(block_starts), "block")
        .select(
            "row",
            shard.cast("int").alias("shard"),
            (F.col("start_row") + local_offsets["rows"]).alias("position"),
        )
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("position").alias("first"))
    return sharded.join(F.broadcast(shard_starts), "shard").select(
        "row.*", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write rows as Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
