"""Tests for quality rule metrics and unsupervised estimation of rule accuracies."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from peerlens.llm import jobs
from peerlens.llm.quality_rules import (
    fit_label_model,
    judge_by_rules,
    compute_text_metrics,
)
from tests.llm.support import junk, prose, create_table_df, split_words
from tests.support import collect_by_key


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_rule_verdicts_match_python_reference(spark, mixed_dir, mixed_texts):
    rows = jobs.rule_verdicts(spark, mixed_dir).collect()
    assert {row.doc_id: row[1:7] for row in rows} == dict(
        enumerate(map(plain_counts, mixed_texts))
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_text_metrics_match_hand_computed_values(spark):
    row = compute_text_metrics(
        create_table_df(spark, [(1, "The END of É-1. \r\n\n| -- the x|")])
    ).first()
    assert (row.n_lines, row.n_ended_lines, row.n_stop_words) == (2, 1, 2)
    assert (row.n_capitals, row.n_non_letters, row.n_bare_marks) == (5, 7, 2)


def test_base_rule_thresholds_are_inclusive(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words,
        unique_words[1:],
        ["a"] * 25 + unique_words[:25],
        ["a"] * 26 + unique_words[:25],
    ]
    verdicts_df = judge_by_rules(
        create_table_df(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_by_key(verdicts_df, "doc_id", "base_failed") == {
        0: False,
        1: True,
        2: False,
        3: True,
    }


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.99, 0.9, 0.95, 0.7, 0.6]
    accuracy_on_bad = [0.8, 0.9, 0.5, 0.7, 0.45]
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), 5, 0.0
    )
    assert model.parameters == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.03
    )


def test_rejects_junk_but_tolerates_single_rule_violation(spark):
    unpunctuated = prose(500).replace(".", "")
    texts = [*map(prose, range(160)), unpunctuated, *map(junk, range(40))]
    verdicts_df = judge_by_rules(create_table_df(spark, enumerate(texts)))
    assert collect_by_key(verdicts_df, "doc_id", "kept") == {
        doc_id: doc_id <= 160 for doc_id in range(201)
    }
    assert verdicts_df.where("doc_id = 160").first().objections == ["sentence_ends"]


@pytest.mark.parametrize(("make", "kept"), [(prose, True), (junk, False)])
def test_homogeneous_corpus_gets_uniform_verdict(spark, make, kept):
    verdicts_df = judge_by_rules(
        create_table_df(spark, enumerate(map(make, range(100))))
    )
    assert {row.kept for row in verdicts_df.collect()} == {kept}
