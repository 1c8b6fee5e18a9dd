"""Merging inserts, updates and deletes into a stored table, bucket by bucket."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peerlens.limits import fits_window, table_buckets, estimate_task_count
from peerlens.primitives.grouping import latest_per_key, union_all
from peerlens.schemas import TEXT, extend_schema
from peerlens.sources.warehouse import Table, Warehouse


class UpsertTable:
    """A table that stores the current row for each key, partitioned by a hash of ``bucket_by``.

    A batch of changes reads and rewrites only the affected buckets. The number of buckets is
    fixed when the table is first written, and a row's key must determine its ``bucket_by``. A large
    bucket is rewritten by several tasks. Rows with the same ``spread_by``, a high-cardinality
    subset of the key, are colocated in one task, where they compress well.

    For each key, the row with the greatest ``newest_by`` is kept; ties go to the later write. With
    ``newest_by``, deletes are stored as tombstones in a second table, so a late-arriving older
    change can't restore a deleted row. Upserts are idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        spread_by: Sequence[str] = (),
    ) -> None:
        self.schema = schema
        self.key = list(key)
        self.newest_by = list(newest_by)
        bucketed_schema = extend_schema(schema, bucket=TEXT)
        self.rows = warehouse.table(name, bucketed_schema, "bucket")
        self.deleted = warehouse.table(f"{name}_deleted", bucketed_schema, "bucket")
        # Every write is labelled with the number of buckets.
        self._buckets = self.rows.last_label() or self.deleted.last_label()
        self._buckets = self._buckets or str(table_buckets(warehouse.spark))
        self._bucket_by = [
            F.col(name).cast(schema[name].dataType) for name in bucket_by or key
        ]
        self._spread_by = list(spread_by or key)

    @property
    def _bucket(self) -> Column:
        bucket_id = F.pmod(F.xxhash64(*self._bucket_by), F.lit(int(self._buckets)))
        return bucket_id.cast(TEXT).alias("bucket")

    def seed(self, df: DataFrame) -> None:
        """Initialise the table from ``df``, one row per key, unless the table already exists."""
        if not self.rows.exists():
            bucketed = df.select("*", self._bucket).hint("rebalance", "bucket")
            self.rows.write(bucketed, self._buckets)

    def seed_folded(
        self,
        packed_df: DataFrame,
        unpack: Callable[[DataFrame], DataFrame],
        get_max_rows: Callable[[], int],
    ) -> None:
        """Like :meth:`seed`, but unpack into at most ``get_max_rows()`` rows after the shuffle.

        ``packed_df`` must contain the ``bucket_by`` and ``spread_by`` columns.
        """
        if not self.rows.exists():
            num_buckets = int(self._buckets)
            bucket_counts = dict.fromkeys(
                map(str, range(num_buckets)), ceil(get_max_rows() / num_buckets)
            )
            partitioned = self._dealt(
                packed_df.select("*", self._bucket), bucket_counts
            ).select(*packed_df.columns)
            self.rows.write(
                unpack(partitioned).select("*", self._bucket), self._buckets
            )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the buckets that rows of ``near`` hash to."""
        if near is None:
            return self.rows.read().drop("bucket")
        return read_matching_buckets(near, self)[0]

    def upsert(
        self, df: DataFrame, removes: Column | bool = False, few_repeats: bool = False
    ) -> None:
        """Insert or update rows by key; rows matching ``removes`` delete their key instead.

        Set ``few_repeats`` when duplicate keys are rare to skip the deduplication shuffle before
        the merge. It still runs if a bucket receives enough rows to contain a hot key.
        """
        flags = [F.lit(removes).alias("is_removed"), F.lit(True).alias("is_new")]
        changes = df.select(*self.schema.names, self._bucket, *flags)
        if not df.is_cached:
            changes.persist()
        try:
            counts = (
                changes.groupBy("bucket")
                .agg(F.count("*"), F.count_if("is_removed"))
                .collect()
            )
            change_counts = Counter({bucket: count for bucket, count, _ in counts})
            # Write tombstones first, so a retry still finds them if the job fails here.
            if self.newest_by:
                deletes = changes.where("is_removed").withColumn(
                    "is_removed", F.lit(False)
                )
                delete_counts = Counter(
                    {bucket: count for bucket, _, count in counts if count}
                )
                self._merge(self.deleted, deletes, delete_counts)
            tombstones = self._stored(
                self.deleted, list(change_counts), is_removed=True
            )
            incoming = union_all([changes, tombstones])
            self._merge(
                self.rows,
                incoming,
                change_counts + _count_rows_per_bucket(tombstones),
                few_repeats,
            )
        finally:
            changes.unpersist()

    @staticmethod
    def _stored(
        table: Table, buckets: list[str], is_removed: bool = False
    ) -> DataFrame:
        flags = {"is_removed": F.lit(is_removed), "is_new": F.lit(False)}
        return table.read(buckets).withColumns(flags)

    def _dealt(self, df: DataFrame, bucket_counts: dict[str, int]) -> DataFrame:
        """Repartition consecutive buckets into equal-sized tasks, keeping each key in one task."""
        sizes = [
            bucket_counts.get(str(bucket_id), 0)
            for bucket_id in range(int(self._buckets))
        ]
        num_tasks = estimate_task_count(df.sparkSession, sum(sizes))
        bucket_id = F.col("bucket").cast("int")
        size, end = (
            F.get(F.lit(list(values)), bucket_id)
            for values in (sizes, accumulate(sizes))
        )
        offset = (
            end.cast("long")
            - 1
            - F.pmod(F.hash(*self._spread_by), F.greatest(size, F.lit(1)))
        )
        task_id = (offset * num_tasks / max(sum(sizes), 1)).cast("int")
        return df.withColumn("task", task_id).repartitionById(num_tasks, "task")

    def _merge(
        self,
        table: Table,
        incoming: DataFrame,
        bucket_counts: Counter[str],
        few_repeats: bool = False,
    ) -> None:
        """Merge rows into their buckets, shuffling existing rows once for both merge and write."""
        if buckets := list(bucket_counts):
            existing = self._stored(table, buckets)
            order_cols = [*self.newest_by, "is_new"]
            if not (
                few_repeats and fits_window(table.spark, max(bucket_counts.values()))
            ):
                incoming = latest_per_key(incoming, self.key, order_cols)
            partitioned = self._dealt(
                incoming.unionByName(existing),
                bucket_counts + _count_rows_per_bucket(existing),
            )
            latest = latest_per_key(
                partitioned, ["bucket", *self.key, "task"], order_cols
            )
            table.replace_partitions(
                latest.where(~F.col("is_removed")), buckets, self._buckets
            )


def read_matching_buckets(near: DataFrame, *tables: UpsertTable) -> list[DataFrame]:
    """Read each table's buckets that the rows of ``near`` hash to, scanning ``near`` only once."""
    buckets_per_table = near.agg(
        *(F.collect_set(table._bucket) for table in tables)
    ).first()
    return [
        table.rows.read(buckets).drop("bucket")
        for table, buckets in zip(tables, buckets_per_table)
    ]


def _count_rows_per_bucket(df: DataFrame) -> Counter[str]:
    return Counter(dict(df.groupBy("bucket").count().collect()))
