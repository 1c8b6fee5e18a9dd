"""Readers for the input tables.

A data folder stores each table as ``<table>.parquet``, either one file or a folder of files. A
warehouse can be used as a data folder, so that one job's output is the next one's input.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.primitives.grouping import union_with_label
from peerlens.schemas import INPUT_TABLES
from peerlens.sources.warehouse import Warehouse
from peerlens.star import Star
from peerlens.study import DEFAULT_STUDY, STAGED_DATASETS, Study


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    warehouse_table = Warehouse(spark, data_dir).table(table, read_only=True)
    if warehouse_table.exists():
        return warehouse_table.read()
    return spark.read.schema(INPUT_TABLES[table]).parquet(table_path(data_dir, table))


def read_star(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> Star:
    """Read the fact table and both dimension tables."""
    return Star(
        fact=read_table(spark, data_dir, "fact_indicator_value"),
        countries=read_table(spark, data_dir, "dim_country"),
        indicators=read_table(spark, data_dir, "dim_indicator"),
        study=study,
    )


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the staging tables. A filter on ``dataset`` prunes the other tables."""
    tables = {
        name: read_table(spark, data_dir, f"stg_{name}") for name in STAGED_DATASETS
    }
    return union_with_label(tables, "dataset")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read an input table as a file stream."""
    # A file stream rejects a single file's path, but accepts a glob that matches only that file.
    pattern = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(INPUT_TABLES[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def fingerprint_tables(spark: SparkSession, *tables: DataFrame) -> str:
    """Return a short hash that changes when an input file is added, removed or rewritten."""
    paths = [unquote(path) for table in tables for path in table.inputFiles()]
    if not paths:
        return "empty"
    # Without the content column this source only lists the files.
    files = spark.read.format("binaryFile").load(paths)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(digest)).first()[0]
