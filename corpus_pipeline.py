"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last are filters that preserve the input schema. Null and empty texts fail the quality rules;
an empty DataFrame passes through every stage and produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.corpus import filter_by_verdicts, read_corpus
from peerlens.llm.exact_dedup import find_copies
from peerlens.llm.jobs import classify_documents, pack_documents
from peerlens.llm.quality_rules import judge_by_rules
from peerlens.llm.simhash import find_near_copies
from peerlens.sources.scratch import materialise


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Duplicate rows get the same verdict."""
    return filter_by_verdicts(docs, judge_by_rules(docs))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. Duplicate rows get the same verdict.

    Trains on the labelled documents in ``sf_dir``, since the rules leave few negative examples.
    """
    return filter_by_verdicts(docs, classify_documents(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by lowest id."""
    return filter_by_verdicts(docs, find_copies(docs), once=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id from each cluster."""
    return filter_by_verdicts(docs, find_near_copies(docs), once=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every document, returning segments with token ids and a checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, materialising intermediate results as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
