"""Helpers for unions, per-group row selection and repartitioning before writes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls sort lowest.

    Uses an aggregation so that hot keys are reduced map-side before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("latest")
    )
    return latest_df.select(*key_cols, "latest.*").select(*df.columns)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``place``.

    Spark applies the limit in each input task before the shuffle, so the task that ranks a group
    receives at most ``n`` rows per input task instead of the whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def repartition_for_write(
    df: DataFrame, partition_col: str, fan_in: int = 64
) -> DataFrame:
    """Co-locate rows by ``partition_col`` so that a partitioned write produces fewer files.

    Rows are combined only within groups of ``fan_in`` input tasks, so hot keys stay distributed.
    """
    bucketed_df = df.withColumn("run", F.floor(F.spark_partition_id() / fan_in))
    return bucketed_df.hint("rebalance", partition_col, "run").drop("run")
