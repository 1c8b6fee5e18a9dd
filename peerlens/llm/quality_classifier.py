"""Document quality classifier with site-level priors, estimated by hierarchical empirical Bayes.

A logistic regression scores each text. The prior is the mean probability of the site's *other*
documents, shrunk towards the parent level: a path towards its host, and a host towards the corpus.
The shrinkage at each level is estimated from the variance between its sites.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.llm.batches import map_partition_rows
from peerlens.llm.corpus import text_hash, texts
from peerlens.primitives.joins import join_dimension
from peerlens.sources.scratch import materialise

MAX_TRAINING_ROWS = 10_000

# Clamp the site prior so that strong text evidence can always override it.
PRIOR_RANGE = (0.05, 0.95)

# Character classes. All other bytes, mostly from non-ASCII letters, form one additional class.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
]
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_TRIGRAM_BITS = 9

_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 25

# Pseudo-count bounds for shrinking the corpus to the training set, and a site to its parent.
_MIN_PRIOR_STRENGTH = 2.0
_MAX_PRIOR_STRENGTH = 1e15


def extract_text_features(text: bytes) -> np.ndarray:
    """Return an intercept, log word count, lexical diversity and sqrt byte n-gram frequencies."""
    words = text.split()
    distinct_counts = [len(set(words)), len(set(zip(words, words[1:]))) + 1]
    summary = [
        1,
        np.log1p(len(words)) / 10,
        *np.divide(distinct_counts, len(words) or 1),
    ]
    classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    class_bigrams = np.bincount(
        classes[:-1] * _CHAR_CLASS_COUNT + classes[1:], minlength=_CHAR_CLASS_COUNT**2
    )
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    hashes = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(0x9E3779B1)
    trigrams = np.bincount(hashes >> (32 - _TRIGRAM_BITS), minlength=1 << _TRIGRAM_BITS)
    frequencies = np.concatenate([class_bigrams, trigrams]) / (len(text) or 1)
    return np.concatenate([summary, np.sqrt(frequencies)], dtype=np.float32)


@dataclass(frozen=True)
class Classifier:
    """Weights for :func:`extract_text_features`, and the positive rate of the training set."""

    weights: np.ndarray
    good_share: float


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights.astype(np.float32) / 2)
        gradient = features.T @ (probabilities - labels) + _RIDGE_PENALTY * weights
        scaled = features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step
        if np.abs(step).max() < 1e-2:
            break
    return weights


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Classifier:
    """Train on at most ``max_rows`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and a ``quality`` of 1 or 0. Null labels and labels for unknown
    documents are ignored, and conflicting labels resolve to the minimum. Without examples of both
    classes, all weights are zero and every document scores 0.5.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").cast("int").alias("quality"))
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    examples = (
        texts(docs)
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("text").cast("binary").alias("text"))
    )

    def featurise_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, quality, extract_text_features(text).tobytes())
            for doc_id, quality, text in rows
        )

    schema = "doc_id long, quality int, features binary"
    table = (
        map_partition_rows(examples, featurise_rows, schema).toArrow().sort_by("doc_id")
    )
    quality = table["quality"].to_numpy().astype(np.float32)
    if len(np.unique(quality)) < 2:
        return Classifier(np.zeros_like(extract_text_features(b"")), 0.5)
    features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32)
    weights = _fit_logistic_regression(features.reshape(len(table), -1), quality)
    return Classifier(weights, float(quality.mean()))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _aggregate_site_totals(scored: DataFrame, depth: int) -> list[DataFrame]:
    """Roll up probability counts, sums and sums of squares for the corpus and each site level."""
    probability = F.col("text_probability")
    totals = scored.select(
        "sites",
        F.lit(1.0).alias("n"),
        probability.alias("sum"),
        (probability**2).alias("squares"),
    )
    level_totals = []
    for level in range(depth, -1, -1):
        totals = totals.groupBy(F.slice("sites", 1, level).alias("sites")).agg(
            F.sum(F.col("n") ** 2).alias("squared_sizes"),
            F.sum(F.col("sum") ** 2 / F.col("n")).alias("explained"),
            F.count("*").alias("parts"),
            *(F.sum(name).alias(name) for name in ("n", "sum", "squares")),
        )
        level_totals.append(totals := materialise(totals, "site-totals"))
    return level_totals[::-1]


def _estimate_prior_strength(parents: DataFrame) -> float:
    """Estimate the pseudo-count, in documents, that weights a parent's mean for its child sites.

    This is the ratio of within-site to between-site variance, by the method of moments.
    """
    ss_within, ss_between, n_docs, n_sites, n_parents, size_factor = parents.agg(
        F.sum(F.col("squares") - F.col("explained")),
        F.sum(F.col("explained") - F.col("sum") ** 2 / F.col("n")),
        F.sum("n"),
        F.sum("parts"),
        F.count("*"),
        F.sum(F.col("n") - F.col("squared_sizes") / F.col("n")),
    ).first()
    if not n_parents or n_sites in (n_docs, n_parents):
        return _MAX_PRIOR_STRENGTH
    var_within = ss_within / (n_docs - n_sites)
    var_between = (ss_between - (n_sites - n_parents) * var_within) / size_factor
    return (
        max(var_within / var_between, _MIN_PRIOR_STRENGTH)
        if var_between > 1e-12
        else _MAX_PRIOR_STRENGTH
    )


def combine_with_sites(scored: DataFrame, depth: int, good_share: float) -> DataFrame:
    """Add ``site_prior`` and ``score`` to rows with ``text_log_odds`` and an array of ``sites``.

    ``sites`` holds a key for each of ``depth`` levels, and ``good_share`` is the prior under which
    the log odds were computed.
    """
    scored = scored.withColumn("text_probability", _sigmoid(F.col("text_log_odds")))
    level_totals = _aggregate_site_totals(scored, depth)
    strengths = [_MIN_PRIOR_STRENGTH, *map(_estimate_prior_strength, level_totals[:-1])]
    df = scored.withColumn("site_prior", F.lit(good_share))
    for level, (totals, strength) in enumerate(zip(level_totals, strengths)):
        site_totals = totals.select(F.xxhash64("sites").alias("site"), "n", "sum")
        df = df.withColumn("site", F.xxhash64(F.slice("sites", 1, level)))
        smoothed_sum = (
            F.col("sum") - F.col("text_probability") + strength * F.col("site_prior")
        )
        df = join_dimension(df, site_totals, "site", "inner").select(
            *scored.columns,
            (smoothed_sum / (F.col("n") - 1 + strength)).alias("site_prior"),
        )
    prior = F.greatest(
        F.lit(PRIOR_RANGE[0]), F.least("site_prior", F.lit(PRIOR_RANGE[1]))
    )
    log_likelihood_ratio = F.col("text_log_odds") - log(good_share / (1 - good_share))
    return df.withColumn(
        "score", F.round(_sigmoid(log_likelihood_ratio + _logit(prior)), 9)
    )


def apply_classifier(
    docs: DataFrame,
    classifier: Classifier,
    levels: Sequence[Column | str],
    min_score: float = 0.5,
) -> DataFrame:
    """Score each document's full text, and mark it ``kept`` if it scores at least ``min_score``.

    ``levels`` defines the site hierarchy from coarsest to finest, such as the host and the first
    path segment; null is treated as a regular site key. The result also has ``doc_id``,
    ``text_probability``, ``site_prior`` and ``text_hash``. Only numeric values are shuffled.

    Null text is scored as empty. Duplicate rows each count towards their site and get the same
    score. Other input columns are ignored, and empty input produces no rows.
    """
    site_cols = [
        (F.col(level) if isinstance(level, str) else level).cast("string")
        for level in levels
    ]
    sites = F.array(*map(F.xxhash64, site_cols)).cast("array<long>").alias("sites")
    inputs = texts(docs, sites).select(
        "doc_id", text_hash(), "sites", F.col("text").cast("binary")
    )

    def score_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*keys, float(extract_text_features(text) @ classifier.weights))
            for *keys, text in rows
        )

    schema = "doc_id long, text_hash long, sites array<long>, text_log_odds double"
    scored = materialise(
        map_partition_rows(inputs, score_rows, schema), "text-evidence"
    )
    return combine_with_sites(scored, len(levels), classifier.good_share).select(
        "doc_id",
        "score",
        (F.col("score") >= min_score).alias("kept"),
        "text_probability",
        "site_prior",
        "text_hash",
    )
