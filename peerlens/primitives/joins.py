"""Skew-resistant joins between large tables and tables with few rows per join key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.limits import (
    is_auto_broadcast_enabled,
    fits_broadcast,
    max_broadcast_rows,
    max_group_rows,
)

# Any key outside the top 1,000 holds under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 2_000

# Expected number of sampled rows for a key at the group size limit during hot key detection.
_SAMPLED_ROWS = 200


def semi_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose join key exists in ``right_df``.

    Spark can't split a hot key on the right side of a semi join, so that side is deduplicated.
    """
    return left_df.join(right_df.select(*join_keys).distinct(), join_keys, "left_semi")


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Rebalance so that Spark can split skewed partitions in a join adjacent to an aggregation.

    A join and an aggregation on the same keys share partitions, which adaptive query execution
    (AQE) can neither measure nor split. A shuffle between the two enables both.
    """
    return df.hint("rebalance")


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Prepare a lookup table for a join to a large table on low-cardinality keys.

    Shuffling on such keys would send large groups to single tasks, so ``df`` is broadcast if it
    is known to be small. ``max_rows`` is an upper bound on its row count. If omitted, ``df`` is
    collected up to the broadcast limit, which checks its size and avoids recomputing it. Larger
    tables fall back to a shuffle join whose skewed partitions Spark can split.
    """
    spark = df.sparkSession
    if max_rows is not None:
        return (
            F.broadcast(df) if fits_broadcast(spark, max_rows) else allow_skew_split(df)
        )
    head = df.limit(max_broadcast_rows(spark) + 1).toArrow()
    if fits_broadcast(spark, len(head)):
        return F.broadcast(spark.createDataFrame(head, df.schema))
    return allow_skew_split(df)


def auto_broadcast(df: DataFrame) -> DataFrame:
    """Rely on Spark's auto-broadcast if enabled; otherwise apply :func:`broadcast_if_small`."""
    return df if is_auto_broadcast_enabled(df.sparkSession) else broadcast_if_small(df)


def salted_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Run an inner, left or semi join, salting hot keys to spread them across tasks.

    Matching rows of ``right_df`` are replicated for each salt. Sampling is only used to detect
    hot keys; the result equals a plain join regardless of which keys are salted.
    """
    key_schema = left_df.select(*join_keys).schema.toNullable()
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    hot_hashes = _find_hot_key_hashes(left_df, key_hash)
    if not hot_hashes:
        return left_df.join(right_df, join_keys, how)
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(
        key_hash.isin(hot_hashes), min(4 * num_partitions, MAX_SALTS)
    ).otherwise(1)
    # The partition ID spreads out duplicate rows and, unlike a random number, is stable on retry.
    salted_df = left_df.withColumn(
        "salt", F.pmod(F.hash("*", F.spark_partition_id()), num_salts)
    )
    replicated_df = right_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def _find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    threshold = max_group_rows(df.sparkSession)
    fraction = _SAMPLED_ROWS / max(threshold, _SAMPLED_ROWS)
    counts_df = (
        df.sample(fraction, seed=0).groupBy(key_hash.alias("fingerprint")).count()
    )
    hot_keys_df = counts_df.where(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    return [row.fingerprint for row in hot_keys_df.take(MAX_HOT_KEYS)]


def join_dimension(
    df: DataFrame, dim_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join rows that can't be pre-aggregated to a dimension that grows with the data."""
    if fits_broadcast(df.sparkSession, dim_df.count()):
        return df.join(F.broadcast(dim_df), join_key, how)
    # A shuffle hash join with the dimension as the build side avoids sorting the larger table.
    return salted_join(df, dim_df.hint("shuffle_hash"), [join_key], how)


def salt_join_sides(
    left_df: DataFrame, right_df: DataFrame, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides of a join in which every key is hot.

    ``left_df`` is salted by the non-key column ``hash_col``; ``right_df`` is replicated per salt.
    """
    num_salts = min(
        int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    replicated_df = right_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return (
        left_df.withColumn("salt", F.pmod(F.hash(hash_col), F.lit(num_salts))),
        replicated_df,
    )
