"""Reading and writing wide-format TSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.operators.wide import parse_header_years, stage_lines, with_fields
from peerlens.primitives.joins import broadcast_if_small

_FILE_GLOB = "*.{tsv,tsv.gz,tsv.bz2}"

# The files have a header line and no quoting, and whitespace is significant.
_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<dataset>/*.tsv`` into the ``tsv_files`` schema, one row per file."""
    files = spark.read.format("binaryFile").load(f"{folder}/*/*.tsv")
    return files.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.split_part("path", F.lit("/"), F.lit(-2)).alias("dataset"),
        F.col("modificationTime").alias("downloaded_at"),
        F.col("content").cast("string").alias("content"),
    )


def read_wide_tsv(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read ``<folder>/<dataset>/*.tsv``, optionally compressed, directly into the staging schema.

    Spark splits the files among tasks, so this suits files too large to be held in one row.
    """
    # The reader only skips the headers; the lines are parsed the same way as stored downloads.
    read_options = {**_TSV_OPTIONS, "sep": "\n", "pathGlobFilter": _FILE_GLOB}
    lines = (
        spark.read.schema("line string")
        .options(**read_options)
        .csv(f"{folder}/{dataset}")
    )
    source_cols = {
        "file_id": F.xxhash64("_metadata.file_path"),
        "dataset": F.lit(dataset),
    }
    return stage_lines(lines.withColumns(source_cols))


def read_lines_with_header(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read a dataset's TSV lines as ``fields``, with the ``years`` from each file's header.

    Headers are extracted from the first split of each file and joined to the lines of all splits.
    """
    raw_df = spark.read.text(
        f"{folder}/{dataset}", lineSep="\n", pathGlobFilter=_FILE_GLOB
    )
    lines = raw_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(dataset).alias("dataset"),
        F.col("_metadata.file_modification_time").alias("downloaded_at"),
        F.col("_metadata.file_block_start").alias("piece_start"),
        F.col("value").alias("line"),
    )
    first_splits = lines.where("piece_start = 0").withColumn(
        "place", F.monotonically_increasing_id()
    )
    headers = first_splits.groupBy("file_id").agg(
        F.min_by("line", "place").alias("header")
    )
    joined = lines.join(
        broadcast_if_small(headers.withColumn("years", parse_header_years("header"))),
        "file_id",
    )
    return with_fields(joined.where("line != header").drop("piece_start", "header"))


def write_wide_tsv(df: DataFrame, folder: str) -> None:
    """Write string columns to a new folder as TSV files, each with a header line."""
    df.write.csv(folder, escapeQuotes=False, **_TSV_OPTIONS)
