"""Tests that each pipeline stage removes exactly the bad documents seeded for it."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from peerlens.llm.corpus import read_corpus
from tests.llm.support import (
    EDGE_CASE_ROWS,
    junk,
    prose,
    create_table_df,
    with_clashing_columns,
    write_corpus,
)
from tests.support import as_tuples

FILTERS = dict(corpus_pipeline.STAGES[:-1])
CLEAN_DOC_IDS = range(60)


def make_spam_text(seed: int) -> str:
    """Generate spam that passes the quality rules and is only caught by the trained classifier."""
    return (
        prose(seed)
        .replace(" the ", " the jackpot ")
        .replace(" of ", " of casino bonus ")
    )


BAD_DOCS_BY_STAGE = {
    "quality_rules": {
        **{100 + n: junk(n) for n in range(8)},
        110: "Too short.",
        111: None,
    },
    "quality_classifier": {200 + n: make_spam_text(200 + n) for n in range(12)},
    "exact_dedup": {300: prose(1), 301: prose(2).replace("\n", " ")},
    "simhash_near_dedup": {400: prose(0, 4000) + " The end."},
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    texts = {doc_id: prose(doc_id) for doc_id in CLEAN_DOC_IDS} | {0: prose(0, 4000)}
    for bad_docs in BAD_DOCS_BY_STAGE.values():
        texts |= bad_docs
    documents = [
        (doc_id, text, "en", f"site{doc_id % 3}") for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1) for doc_id in range(10, 50)] + [
        (200 + n, 0) for n in range(10)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), 2, documents=documents, labels=labels
    )


def test_each_stage_removes_only_its_bad_documents(spark, planted_dir):
    docs = read_corpus(spark, planted_dir)
    for name, stage in FILTERS.items():
        input_rows, result = (
            set(as_tuples(docs)),
            stage(spark, docs, planted_dir).toArrow(),
        )
        assert result.column_names == docs.columns
        assert set(as_tuples(result)) == {
            row for row in input_rows if row[0] not in BAD_DOCS_BY_STAGE[name]
        }
        docs = spark.createDataFrame(result)


def test_pipeline_packs_clean_documents_end_to_end(spark, planted_dir):
    totals_df = (
        corpus_pipeline.run(spark, planted_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    totals = as_tuples(totals_df)
    assert sorted(doc_id for doc_id, _, _ in totals) == list(CLEAN_DOC_IDS)
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in totals)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("name", FILTERS)
def test_edge_case_rows_and_extra_columns_pass_through_unchanged(
    spark, planted_dir, name
):
    docs = with_clashing_columns(create_table_df(spark, EDGE_CASE_ROWS)).coalesce(2)
    result = FILTERS[name](spark, docs, planted_dir)
    row_counts = Counter(as_tuples(result))
    assert result.columns == docs.columns and row_counts <= Counter(as_tuples(docs))
    doc_counts = Counter(row[:2] for row in row_counts.elements())
    assert doc_counts[50, prose(50)] == (1 if "dedup" in name else 3)
    assert doc_counts[50, prose(51)] == doc_counts[None, prose(52)] == 1
