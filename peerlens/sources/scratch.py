"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Freeing a finished shuffle takes two garbage collections, with a pause for cleanup in between.
_CLEANER_SECONDS = 0.3


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="peerlens-")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/peerlens/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block.

    Like shuffle output, it is stored on executor disks, not in memory, and is recomputed if lost.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def settle(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialise`, but also trigger immediate cleanup of finished shuffles.

    Spark keeps shuffle files until the driver JVM runs garbage collection, which an idle driver
    may delay for half an hour.
    """
    materialised_df = materialise(rows, prefix)
    collect_garbage = rows.sparkSession.sparkContext._jvm.System.gc
    collect_garbage()
    time.sleep(_CLEANER_SECONDS)
    collect_garbage()
    return materialised_df
