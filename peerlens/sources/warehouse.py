"""Output tables stored as plain Parquet directories that contain only their current rows.

Overwriting a directory deletes the old rows before the new ones are in place, so a failure in
between loses the table. Instead, Spark writes to a numbered version directory under ``_editions``,
outside the table. The old and new directories are then swapped, and the old rows are archived in
that version as the table's history. Nothing is deleted. If the swap is interrupted, the next job
to open the table for writing completes it.

Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peerlens.primitives.grouping import repartition_for_write
from peerlens.schemas import INPUT_TABLES
from peerlens.sources.folders import HadoopFolder
from peerlens.sources.scratch import new_scratch_path

FACT_TABLE = "fact_indicator_value"

# Metadata files in each version: the write plan and a completion marker for each of the three steps.
_PLAN = "plan.json"
_WRITTEN = "written"
_SET_ASIDE = "set-aside"
_INSTALLED = "installed"

# Spark's partition name for a null or empty value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, optionally partitioned by a non-null string column."""

    spark: SparkSession
    root: str
    name: str
    schema: StructType
    partition_by: str | None = None

    @property
    def path(self) -> str:
        """The table's data directory, which contains only its current rows."""
        return f"{self.root}/{self.name}"

    def write(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._save(df, label, None)

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless an earlier run has already written to it."""
        if not self.exists():
            self.write(
                repartition_for_write(df, self.partition_by)
                if self.partition_by
                else df
            )

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[str] | None = None, label: str = ""
    ) -> None:
        """Overwrite selected partitions with ``df``, leaving all other files untouched.

        By default, overwrites the partitions present in ``df``. If ``partitions`` is given,
        overwrites exactly those, and any with no rows in ``df`` end up empty.
        """
        if partitions is not None:
            df = df.where(F.col(self.partition_by).isin(*partitions))
        self._save(df, label, list(partitions or []))

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. The result is valid until they are next written."""
        if self._unfinished_edition():
            raise RuntimeError(
                f"{self.path} is being replaced; wait, or run the stopped job again"
            )
        if partitions is None:
            paths = [self.path] if self._folder.has(self.name) else []
        else:
            paths = [
                f"{self.path}/{name}"
                for name in self._partitions(self.name, partitions)
            ]
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if self.partition_by:
            # Empty strings are read back from partition paths as null, but the column is never null.
            df = df.fillna({self.partition_by: ""})
        return df.select(*self.schema.names)

    def exists(self) -> bool:
        """Return whether Spark has completed at least one write to the table."""
        return self._last_edition() is not None

    def last_label(self) -> str | None:
        """Return the label of the latest write, which identifies its run or batch."""
        version = self._last_edition()
        return version and self._plan(version)["label"]

    def history_folders(self) -> list[str]:
        """Return the Parquet directories of overwritten rows, newest first."""
        archive_dirs = (f"{version}/replaced" for version in self._editions())
        return [
            f"{self.root}/{name}" for name in archive_dirs if self._folder.has(name)
        ]

    def recover(self) -> None:
        """Complete a write that was interrupted during the directory swap."""
        if version := self._unfinished_edition():
            self._install(version, self._plan(version)["partitions"])

    @cached_property
    def _folder(self) -> HadoopFolder:
        return HadoopFolder(self.spark, self.root)

    def _editions(self) -> Iterator[str]:
        versions_dir = f"_editions/{self.name}"
        return (
            f"{versions_dir}/{name}"
            for name in self._folder.names(versions_dir)
            if name.isdigit()
        )

    def _last_edition(self) -> str | None:
        return next(
            (v for v in self._editions() if self._folder.has(f"{v}/{_WRITTEN}")), None
        )

    def _unfinished_edition(self) -> str | None:
        version = self._last_edition()
        return (
            version
            if version and not self._folder.has(f"{version}/{_INSTALLED}")
            else None
        )

    def _plan(self, version: str) -> dict:
        return json.loads(self._folder.read_note(f"{version}/{_PLAN}"))

    def _partitions(
        self, parent_dir: str, values: Sequence[str] | None = None
    ) -> list[str]:
        """List the partition directory names in ``parent_dir``, optionally filtered by value."""
        prefix = f"{self.partition_by}="
        names = [
            name for name in self._folder.names(parent_dir) if name.startswith(prefix)
        ]
        requested = {prefix + (value or _EMPTY_PARTITION) for value in values or []}
        return [name for name in names if values is None or unquote(name) in requested]

    def _save(self, df: DataFrame, label: str, partitions: list[str] | None) -> None:
        if self.exists():
            self.recover()
        elif self._folder.has(self.name):
            raise FileExistsError(
                f"{self.path} exists and is not a table of this warehouse"
            )
        version_number = int(next(self._editions(), "0").rpartition("/")[2]) + 1
        version = f"_editions/{self.name}/{version_number:010d}"
        plan = json.dumps({"label": label, "partitions": partitions})
        self._folder.write_note(f"{version}/{_PLAN}", plan)
        writer = df.select(*self.schema.names).to(self.schema).write
        writer.parquet(f"{self.root}/{version}/incoming", partitionBy=self.partition_by)
        self._folder.write_note(f"{version}/{_WRITTEN}")
        self._install(version, partitions)

    def _install(self, version: str, partitions: list[str] | None) -> None:
        """Swap the staged directories into the table. Safe to retry after a failure at any step."""
        folder = self._folder
        staging_dir = f"{version}/incoming"
        if partitions is None:
            staged, to_archive = (
                [""] * folder.has(name) for name in (staging_dir, self.name)
            )
        else:
            staged = self._partitions(staging_dir)
            overlap = set(staged).intersection(self._partitions(self.name))
            to_archive = overlap.union(self._partitions(self.name, partitions))
        if not folder.has(f"{version}/{_SET_ASIDE}"):
            for name in to_archive:
                folder.move(f"{self.name}/{name}", f"{version}/replaced/{name}")
            folder.write_note(f"{version}/{_SET_ASIDE}")
        for name in staged:
            folder.move(f"{staging_dir}/{name}", f"{self.name}/{name}")
        folder.write_note(f"{version}/{_INSTALLED}")
        self.spark.catalog.refreshByPath(self.path)


class Warehouse:
    """A job's output directory: ``root`` if given, otherwise a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        """Return the directory of a table, report or streaming checkpoint."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
        read_only: bool = False,
    ) -> Table:
        """Open a table by name. ``schema`` is optional for staging, dimension and fact tables."""
        partition_by = "indicator_code" if name == FACT_TABLE else partition_by
        table = Table(
            self.spark, self.root, name, schema or INPUT_TABLES[name], partition_by
        )
        if not read_only:
            table.recover()
        return table

    @property
    def fact(self) -> Table:
        """The fact table, partitioned so each indicator can be read or overwritten independently."""
        return self.table(FACT_TABLE)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name, df.schema.toNullable())
        table.write(df)
        return table.read()
