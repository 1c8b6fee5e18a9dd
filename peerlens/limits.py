"""Size thresholds for safely using cheaper plans. Above them, operators use a scalable fallback.

All thresholds are configurable through the Spark session and do not affect results.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.peerlens.maxGroupRows"
MAX_BROADCAST_ROWS_KEY = "spark.peerlens.maxBroadcastRows"
TABLE_BUCKETS_KEY = "spark.peerlens.tableBuckets"
TASK_ROWS_KEY = "spark.peerlens.taskRows"

# Minimum fraction of the target rows per task that justifies an extra task on an idle core.
_MIN_TASK_FRACTION = 0.05


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a window or join may send to a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "250000"))


def fits_window(spark: SparkSession, row_count: int) -> bool:
    """Check whether a group of ``row_count`` rows is small enough to sort in a single task."""
    return row_count <= max_group_rows(spark)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to sort or group ``row_count`` rows with bounded memory per task.

    Spark sizes tasks by input bytes, which is a poor estimate when they then explode rows.
    """
    full_tasks = row_count / int(spark.conf.get(TASK_ROWS_KEY, "1000000"))
    usable_cores = min(
        ceil(full_tasks / _MIN_TASK_FRACTION), spark.sparkContext.defaultParallelism
    )
    return max(ceil(full_tasks), usable_cores, 1)


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a broadcast table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS_KEY, "100000"))


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Check whether a table of ``row_count`` rows is small enough to broadcast."""
    return row_count <= max_broadcast_rows(spark)


def table_buckets(spark: SparkSession) -> int:
    """Return the bucket count for a new keyed table, defaulting to the shuffle partition count."""
    return int(
        spark.conf.get(
            TABLE_BUCKETS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
        )
    )


def is_auto_broadcast_enabled(spark: SparkSession) -> bool:
    """Check whether Spark's automatic broadcast joins are enabled."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
