"""Tests for quality classifier generalisation and hierarchical shrinkage of site priors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlens.llm import jobs
from peerlens.llm.corpus import read_corpus
from peerlens.llm.quality_classifier import (
    combine_with_sites,
    apply_classifier,
    train_classifier,
)
from tests.llm.support import junk, prose, create_table_df
from tests.support import CLUSTER_LIKE_CONF, collect_by_key, session_settings

CONFIDENT_SCORE = 9.0


def make_site_docs(
    host: int, path: int, num_good: int, num_bad: int, probe_name: str | None = None
) -> list[tuple]:
    """Build confidently scored rows for a site, plus an optional named probe with zero log-odds."""
    rows = [
        (None, [host, path], log_odds)
        for log_odds in [CONFIDENT_SCORE] * num_good + [-CONFIDENT_SCORE] * num_bad
    ]
    return rows + [(probe_name, [host, path], 0.0)] * bool(probe_name)


def get_combined_probe_scores(spark, rows):
    scored_df = spark.createDataFrame(
        rows, "name string, sites array<long>, text_log_odds double"
    )
    return combine_with_sites(scored_df, 2, 0.5).dropna(subset="name")


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    docs, labels = (
        read_corpus(spark, sample_dir, table) for table in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    classifier = train_classifier(docs, labels.where(~is_held_out))
    predictions = apply_classifier(docs, classifier, jobs.SITE_LEVELS)
    by_label = predictions.join(labels.where(is_held_out), "doc_id").groupBy("quality")
    keep_rates = collect_by_key(
        by_label.agg(F.avg(F.col("kept").cast("int")).alias("kept")), "quality", "kept"
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


@pytest.mark.parametrize("settings", [{}, CLUSTER_LIKE_CONF])
def test_sparse_site_priors_shrink_towards_parent_level(spark, settings):
    rows = [
        *make_site_docs(1, 1, 190, 10, "large good host"),
        *make_site_docs(1, 2, 30, 70, "bad path of a good host"),
        *make_site_docs(1, 3, 180, 20),
        *make_site_docs(1, 4, 0, 0, "new path of a good host"),
        *make_site_docs(2, 1, 10, 190, "large bad host"),
        *make_site_docs(2, 2, 20, 180),
        *make_site_docs(3, 1, 0, 1, "small bad host"),
        *make_site_docs(4, 1, 0, 0, "new host"),
        ("clear text on a bad host", [2, 1], CONFIDENT_SCORE),
    ]
    with session_settings(spark, settings):
        scores = collect_by_key(get_combined_probe_scores(spark, rows), "name", "score")
    assert (
        scores["large bad host"] < 0.1 < scores["small bad host"] < scores["new host"]
    )
    assert scores["new host"] == pytest.approx(431 / 902, abs=0.01)
    assert (
        scores["new host"]
        < scores["new path of a good host"]
        < 0.9
        < scores["large good host"]
    )
    assert scores["bad path of a good host"] < 0.5 < scores["clear text on a bad host"]


def test_site_priors_are_pooled_when_differences_are_sampling_noise(spark):
    good_counts = np.random.default_rng(0).binomial(20, 0.7, 100).tolist()
    sites = (
        make_site_docs(host, 1, num_good, 20 - num_good, f"{host}")
        for host, num_good in enumerate(good_counts)
    )
    rows = [row for site_rows in sites for row in site_rows]
    priors = list(
        collect_by_key(
            get_combined_probe_scores(spark, rows), "name", "site_prior"
        ).values()
    )
    assert np.std(priors) < np.std(good_counts) / 20 / 3


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = create_table_df(
        spark, [(n, junk(n // 2) if n % 2 else prose(n)) for n in range(60)]
    )
    labels = create_table_df(spark, [(n, 1 - n % 2) for n in range(90)], "labels")
    first, second = (
        train_classifier(docs.repartition(n), labels, max_rows=7) for n in (1, 5)
    )
    assert first.good_share * 7 == pytest.approx(round(first.good_share * 7))
    assert first.weights.any() and (first.weights == second.weights).all()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None), (None, 1), (99, 1)]])
def test_keeps_all_documents_when_training_data_lacks_a_class(spark, labels):
    docs = create_table_df(spark, enumerate([junk(0), prose(1), None]))
    classifier = train_classifier(docs, create_table_df(spark, labels, "labels"))
    predictions = apply_classifier(docs, classifier, jobs.SITE_LEVELS)
    assert collect_by_key(predictions, "doc_id", "score", "kept") == dict.fromkeys(
        range(3), (0.5, True)
    )
