"""Tests that SimHash fingerprints and components match brute force across search plans."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from peerlens.llm import hamming, jobs, simhash
from tests.llm.support import prose, create_table_df, split_words
from tests.support import CLUSTER_LIKE_CONF, collect_by_key, session_settings, as_tuples


def plain_fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: list[int], distance: int) -> list[int]:
    """Compare all pairs and label each fingerprint with the lowest index in its component."""
    array = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(array[:, None] ^ array) <= distance
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def make_clustered_fingerprints(distance: int) -> list[int]:
    """Generate chains with steps at and just above the Hamming threshold, plus a dense cluster."""
    rng, fingerprints = random.Random(distance), []
    for _ in range(30):
        fingerprint = rng.getrandbits(64)
        for _ in range(20):
            bits_to_flip = rng.sample(
                range(64), rng.choice([0, distance, distance, distance + 1])
            )
            fingerprints.append(
                fingerprint := fingerprint ^ sum(1 << bit for bit in bits_to_flip)
            )
    return fingerprints + [fingerprints[0] ^ rng.getrandbits(20) for _ in range(400)]


def make_fingerprint_df(spark, fingerprints: list[int]):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    rows = [(doc_id, 0, fingerprint) for doc_id, fingerprint in enumerate(signed)]
    return spark.createDataFrame(rows, "doc_id long, text_hash long, fingerprint long")


def test_near_copies_job_matches_brute_force(spark, mixed_dir, mixed_texts):
    fingerprints = list(map(plain_fingerprint, mixed_texts))
    expected = zip(
        (f"{fingerprint:016x}" for fingerprint in fingerprints),
        brute_force_components(fingerprints, 4),
    )
    result = jobs.near_copies(spark, mixed_dir)
    assert collect_by_key(result, "doc_id", "fingerprint", "component_id") == dict(
        enumerate(expected)
    )


def test_multi_chunk_text_fingerprint_matches_reference():
    text = prose(0, 70_000)
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "search"),
    [(4, {"tile_rows": 16}), (3, {"groups": 2}), (7, {"tile_rows": 50})],
)
def test_connected_components_match_brute_force(spark, distance, search):
    fingerprints = make_clustered_fingerprints(distance)
    small_batch_conf = {
        **CLUSTER_LIKE_CONF,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with session_settings(spark, small_batch_conf):
        components_df = simhash.group_fingerprints(
            make_fingerprint_df(spark, fingerprints), distance, **search
        )
        actual = collect_by_key(components_df, "doc_id", "component_id")
    assert actual == dict(enumerate(brute_force_components(fingerprints, distance)))


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 50, 6)).cumsum(axis=2)
    valid_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for row, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda u: costs[range(3), row, u].sum()
        )


def test_correlated_bits_share_a_group():
    rng = np.random.default_rng(0)
    latent_bits = rng.integers(2, size=(2000, 4))
    noise = rng.random((2000, 64)) < 0.1
    matrix = latent_bits[:, np.arange(64) % 4] ^ noise
    groups = hamming.group_bits(matrix.T @ matrix, len(matrix), 4)
    assert all(len(set(bits % 4)) == 1 for bits in groups)


def test_search_skips_constant_bit_group(spark):
    fingerprints = [random.Random(seed).getrandbits(42) for seed in range(5000)]
    plan = hamming.plan_search(make_fingerprint_df(spark, fingerprints), 4)
    assert sorted(np.concatenate(plan.pieces[0])) == list(range(42, 64))
    large_corpus_plan = hamming.SearchPlan(4, 10**6, plan.pieces, plan.shares)
    thresholds = large_corpus_plan.thresholds(np.array(fingerprints, np.uint64))
    assert (thresholds[0] == -1).all() and ((thresholds + 1).sum(axis=0) == 5).all()


def test_larger_corpora_use_fewer_bit_groups():
    assert [
        hamming.choose_group_count(size, 4) for size in (10, 10**7, 10**10)
    ] == [3, 3, 2]


def test_keeps_one_document_per_component_with_null_or_duplicate_ids(spark):
    text_a, text_b = prose(1, 3000), prose(2, 3000)
    rows = [
        (None, text_a),
        (8, f"{text_a} end"),
        (5, text_b),
        (5, f"{text_b} end"),
        (None, "alone"),
    ]
    components_df = simhash.find_near_copies(create_table_df(spark, rows))
    assert set(as_tuples(components_df.select("doc_id", "component_id", "kept"))) == {
        (None, 8, False),
        (8, 8, True),
        (5, 5, True),
        (5, 5, False),
        (None, None, True),
    }
