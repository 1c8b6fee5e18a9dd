"""Jobs that run each corpus operator on a full table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm import bpe
from peerlens.llm.bulk_encoding import build_bulk_encoder
from peerlens.llm.corpus import read_corpus, text_or_empty
from peerlens.llm.exact_dedup import find_copies
from peerlens.llm.html_extraction import extract_articles
from peerlens.llm.language_model import score_texts, train_model
from peerlens.llm.licences import scan_licences
from peerlens.llm.packing import pack
from peerlens.llm.quality_classifier import apply_classifier, train_classifier
from peerlens.llm.quality_rules import judge_by_rules
from peerlens.llm.sharding import assign_shards, stored_size
from peerlens.llm.simhash import find_near_copies

WORD_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SHARDS = 8

# Documents have no URL, so source stands in for the host and lang for a site's per-language path.
SITE_LEVELS = ("source", "lang")

FOLDS, HELD_OUT_FOLD = 7, 2


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of its ids and text."""
    tokenizer_path = bpe.resolve_tokenizer_path(WORD_TOKENIZER)
    decoded = bpe.decode(
        bpe.encode(read_corpus(spark, data_dir), tokenizer_path), tokenizer_path
    )
    return decoded.select(
        "doc_id",
        (F.length("ids") / bpe.ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document of its near-duplicate cluster."""
    clustered = find_near_copies(read_corpus(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return clustered.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents, each with an end token, into training sequences and return the segments."""
    encoder = build_bulk_encoder(docs, bpe.resolve_tokenizer_path(TRAINING_TOKENIZER))
    return pack(docs, END_OF_DOCUMENT_ID, encoder=encoder)


def with_checksums(segments: DataFrame) -> DataFrame:
    """Replace the token ids of each packed segment with their CRC32 checksum."""
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each segment."""
    return with_checksums(pack_documents(read_corpus(spark, data_dir)))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    return find_copies(read_corpus(spark, data_dir)).drop("text_hash")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence notices found in each document and the most restrictive of them."""
    return scan_licences(read_corpus(spark, data_dir))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents, ordered by id, into shards of roughly equal size in bytes."""
    sizes = read_corpus(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(sizes, SHARDS, F.col("size")).select(
        *sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Only key-based sharding can predict a row's assignment after a shard is added.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles = extract_articles(read_corpus(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def classify_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Classify ``docs`` with a model trained on the labelled documents in ``data_dir``."""
    corpus, labels = (
        read_corpus(docs.sparkSession, data_dir, t) for t in ("documents", "labels")
    )
    return apply_classifier(docs, train_classifier(corpus, labels), SITE_LEVELS)


def classifier_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using its text and other documents with the same source and language."""
    return classify_documents(read_corpus(spark, data_dir), data_dir).drop("text_hash")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a suffix tree model trained on all but the held-out fold."""
    docs = read_corpus(spark, data_dir)
    model = train_model(docs.where(~_is_held_out()))
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and the result of the weighted quality rules."""
    return judge_by_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
        F.array_join("objections", ",").alias("objections"),
    )
