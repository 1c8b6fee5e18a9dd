"""Corpus table schemas, the word pattern, and helpers to filter documents by operator verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.sources.inputs import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

# Words are delimited by ASCII whitespace only: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def text_hash() -> Column:
    """Hash the text so that rows with a duplicate or null ``doc_id`` get separate verdicts."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in an operator's ``verdicts``, unchanged.

    Rows with the same ID and text are kept or dropped together. Set ``once`` to deduplicate them.
    """
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash())
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    kept_keys = (
        verdicts.where("kept")
        .select(F.struct("doc_id", "text_hash").alias("key"))
        .distinct()
    )
    if once:
        keyed_docs = keyed_docs.dropDuplicates(["key"])
    return keyed_docs.join(kept_keys.hint("rebalance"), "key", "left_semi").select(
        "row.*"
    )
