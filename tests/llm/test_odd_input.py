"""Tests that every operator returns one result per row on edge-case and empty input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm import bpe, jobs
from peerlens.llm.exact_dedup import find_copies
from peerlens.llm.html_extraction import extract_articles
from peerlens.llm.language_model import score_texts, train_model
from peerlens.llm.licences import scan_licences
from peerlens.llm.quality_classifier import apply_classifier, train_classifier
from peerlens.llm.quality_rules import judge_by_rules
from peerlens.llm.sharding import assign_shards, stored_size
from peerlens.llm.simhash import find_near_copies
from tests.llm.support import EDGE_CASE_ROWS, create_table_df, with_clashing_columns


def classify(docs: DataFrame) -> DataFrame:
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    return apply_classifier(docs, train_classifier(docs, labels), jobs.SITE_LEVELS)


def extract(docs: DataFrame) -> DataFrame:
    url = F.concat(F.lit("//"), "source")
    pages = docs.withColumns(
        {"page_id": F.col("doc_id"), "url": url, "html": F.col("text")}
    )
    return extract_articles(pages).withColumnRenamed("page_id", "doc_id")


OPERATORS = {
    "encode": lambda docs: bpe.encode(
        docs, bpe.resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    ),
    "near copies": find_near_copies,
    "pack": lambda docs: jobs.pack_documents(docs).where("start = 0"),
    "exact copies": find_copies,
    "licences": scan_licences,
    "shards": lambda docs: assign_shards(docs, 3, stored_size()),
    "articles": extract,
    "classifier": classify,
    "language model": lambda docs: score_texts(docs, train_model(docs)),
    "rules": judge_by_rules,
}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_input_row(spark, name, rows):
    result = OPERATORS[name](
        with_clashing_columns(create_table_df(spark, rows)).coalesce(2)
    )
    assert len(set(result.columns)) == len(result.columns)
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        row[0] for row in rows
    )


@pytest.mark.parametrize("name", ["shards", "rules"])
def test_native_operators_use_no_python_udfs(spark, monkeypatch, capsys, name):
    docs = create_table_df(spark, EDGE_CASE_ROWS[:5])
    original_write = type(docs).write
    monkeypatch.setattr(
        type(docs),
        "write",
        property(lambda df: df.explain() or original_write.fget(df)),
    )
    OPERATORS[name](docs).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not any(node in plans for node in ("Python", "Pandas", "Arrow"))
