"""Sorted reports with line numbers, computed without moving all rows to one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.primitives.joins import broadcast_if_small
from peerlens.sources.warehouse import Warehouse


def write_sorted_report(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    order: Sequence[str],
    in_ranges: bool = False,
) -> DataFrame:
    """Write sorted rows and read them back with a 1-based ``line_no``.

    Spark sorts by range partition and numbers the files in that order. A line number is thus the
    row's index in its file plus the file's offset, a running sum of per-file row counts. Set
    ``in_ranges`` if the rows are already range-partitioned by ``order``, to skip the shuffle.
    """
    table = warehouse.table(name, rows.schema.toNullable())
    table.write(
        rows.sortWithinPartitions(*order) if in_ranges else rows.orderBy(*order)
    )
    written_df = warehouse.spark.read.schema(table.schema).parquet(table.path)
    lines = written_df.select("*", "_metadata.file_name", "_metadata.row_index")

    # Files are named part-<task>-<job>-c<sequence>, with numbers that can outgrow their padding.
    file_order = [
        F.regexp_extract("file_name", pattern, 1).cast("long")
        for pattern in (r"^part-([0-9]+)", r"c([0-9]+)\.")
    ]
    running_count = F.sum("count").over(Window.orderBy(*file_order))
    offsets = (
        lines.groupBy("file_name")
        .count()
        .withColumn("start", running_count - F.col("count") + 1)
    )
    return lines.join(broadcast_if_small(offsets), "file_name").select(
        (F.col("start") + F.col("row_index")).alias("line_no"), *rows.columns
    )
