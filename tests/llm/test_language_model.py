"""Tests that the distributed suffix tree matches a dictionary-based reference implementation."""

from __future__ import annotations

import random
import time
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from math import log2, log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles

from peerlens.llm import batches, jobs, language_model, packets, suffix_tree
from peerlens.llm.language_model import score_texts, train_model
from tests.llm.support import EDGE_CASE_TEXTS, create_table_df, split_words
from tests.support import CLUSTER_LIKE_CONF, collect_by_key, session_settings

END_TOKEN = ""


def iter_token_contexts(text: str | None, depth: int):
    """Yield each token with its preceding contexts of up to ``depth`` tokens, shortest first."""
    tokens = [END_TOKEN, *split_words(text, lower=True), END_TOKEN]
    for pos in range(1, len(tokens)):
        yield tokens[pos], [
            tuple(tokens[pos - size : pos]) for size in range(min(depth, pos) + 1)
        ]


class ReferenceContextTree:
    def __init__(self, texts, max_depth, min_count, min_divergence):
        self.depth = max_depth
        self.counts = defaultdict(Counter)
        for text in texts:
            for token, contexts in iter_token_contexts(text, max_depth):
                for context in contexts:
                    self.counts[context][token] += 1
        frequent = [
            context
            for context, token_counts in self.counts.items()
            if token_counts.total() >= min_count
        ]
        divergent = [c for c in frequent if c and self.divergence(c) >= min_divergence]
        self.retained = {
            (),
            *(
                context[start:]
                for context in divergent
                for start in range(len(context))
            ),
        }

    def probability(self, token, context, leave_out=0):
        token_counts = self.counts[context]
        count = token_counts[token] - leave_out
        total = token_counts.total() - leave_out
        if not context:
            return (count + 1) / (total + len(token_counts) + 1)
        count_of_counts = Counter(token_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 1.25
        )
        discounted_mass = discount * (len(token_counts) - (leave_out and not count))
        backoff_mass = discounted_mass * self.probability(token, context[1:], leave_out)
        return (max(count - discount, 0) + backoff_mass) / total

    def divergence(self, context):
        token_counts = self.counts[context]
        ratios = {
            token: self.probability(token, context, 1)
            / self.probability(token, context[1:], 1)
            for token in token_counts
        }
        return (
            sum(count * log2(ratios[token]) for token, count in token_counts.items())
            / token_counts.total()
        )

    def score(self, text):
        return sum(
            log10(
                self.probability(
                    token, max(self.retained.intersection(contexts), key=len)
                )
            )
            for token, contexts in iter_token_contexts(text, self.depth)
        )


def patterned_text(seed: int) -> str:
    """Generate text with one very frequent word and phrases whose last word depends on the first."""
    rng = random.Random(seed)
    phrases = [
        "The",
        "the",
        "the",
        "red fox runs",
        "old fox sleeps",
        "a b c d",
        "x b c y",
    ]
    parts = (
        rng.choice([*phrases, f"w{rng.randrange(400)}"])
        for _ in range(rng.randrange(60))
    )
    return " ".join(parts)


@pytest.mark.parametrize("block_bytes", [700, language_model.BLOCK_BYTES])
def test_model_matches_reference_across_block_sizes(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "_MERGED_PARTS", 4)
    texts = [*map(patterned_text, range(200)), *EDGE_CASE_TEXTS]
    eval_texts = [
        *texts[::5],
        *map(patterned_text, range(200, 230)),
        "never seen before",
        *EDGE_CASE_TEXTS,
    ]
    options = {"max_depth": 3, "min_count": 8, "min_divergence": 0.01}
    reference = ReferenceContextTree(texts, **options)
    with session_settings(spark, CLUSTER_LIKE_CONF):
        docs = create_table_df(spark, enumerate(texts)).repartition(3)
        model = train_model(docs, trunk_share=0.002, block_bytes=block_bytes, **options)
        scores = score_texts(
            create_table_df(spark, enumerate(eval_texts)), model, block_bytes
        )
        actual = collect_by_key(scores, "doc_id", "score")
    assert {("red", "fox"), ("a", "b", "c")} <= reference.retained
    assert ("the", "red", "fox") not in reference.retained
    assert model.count_contexts() == len(reference.retained)
    assert max(model.sharding.parts.values()) > 4
    assert actual == pytest.approx(
        dict(enumerate(map(reference.score, eval_texts))), abs=1e-6
    )


@pytest.mark.parametrize("trunk_share", [0.02, 0.1, 1])
def test_model_is_independent_of_trunk_share(spark, trunk_share):
    texts = [*map(patterned_text, range(200)), *EDGE_CASE_TEXTS]
    eval_texts = [
        *texts[::5],
        *map(patterned_text, range(200, 230)),
        "red fox unseen",
        *EDGE_CASE_TEXTS,
    ]
    reference = ReferenceContextTree(
        texts, max_depth=4, min_count=8, min_divergence=0.01
    )
    model = train_model(
        create_table_df(spark, enumerate(texts)), trunk_share=trunk_share
    )
    scores = score_texts(
        create_table_df(spark, enumerate(eval_texts)), model, block_bytes=3000
    )
    assert (
        model.count_contexts()
        == len(reference.retained)
        > len(set(model.tree.retained))
    )
    expected = dict(enumerate(map(reference.score, eval_texts)))
    assert collect_by_key(scores, "doc_id", "score") == pytest.approx(
        expected, abs=1e-6
    )


def test_rare_context_is_retained_in_large_corpus(spark):
    phrases = ["red big old fox runs", "shy big old fox sleeps"]
    texts = [*phrases * 8, *["filler " * 10_000] * 100]
    reference = ReferenceContextTree(
        texts, max_depth=4, min_count=8, min_divergence=0.01
    )
    model = train_model(create_table_df(spark, enumerate(texts)))
    actual = collect_by_key(
        score_texts(create_table_df(spark, enumerate(phrases)), model),
        "doc_id",
        "score",
    )
    assert ("red", "big", "old", "fox") in reference.retained
    assert actual == pytest.approx(
        dict(enumerate(map(reference.score, phrases))), abs=1e-6
    )


def test_job_computes_exact_token_counts_and_unigram_scores(
    spark, mixed_dir, mixed_texts
):
    tokens = [[*split_words(text, lower=True), END_TOKEN] for text in mixed_texts]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(tokens))
    ]
    counts = Counter(
        token
        for doc, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc
    )
    total = counts.total()
    rows = jobs.language_model_scores(spark, mixed_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(tokens)))
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            held_out[row.doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        unigram_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_unseen_text_scores_higher_than_shuffled_text(spark):
    model = train_model(
        create_table_df(spark, enumerate(map(patterned_text, range(200))))
    )
    words = " ".join(map(patterned_text, range(200, 205))).split()
    eval_texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    scores = collect_by_key(
        score_texts(create_table_df(spark, enumerate(eval_texts)), model),
        "doc_id",
        "score",
    )
    assert scores[0] > scores[1] + 50


def test_block_requests_are_deduplicated_regardless_of_shard_count(spark):
    texts = list(map(patterned_text, range(200)))
    model = train_model(create_table_df(spark, enumerate(texts)))

    def build_requests(texts, num_shards):
        block = pa.table({"doc_id": range(len(texts)), "text": texts})
        partitioner = language_model.WordPartitioner(num_shards, {})
        batch = next(
            language_model._build_block_requests(
                0, block, model.tree, partitioner, model.branching
            )
        )
        return list(zip(*packets.unpack(batch, "word", "state")[1:]))

    requests = build_requests(texts, 4)
    assert len(set(requests)) == len(requests)
    assert build_requests(texts * 20, 10**7) == requests


def test_block_requests_skip_contexts_rejected_by_prefilter(spark):
    model = train_model(
        create_table_df(spark, enumerate(map(patterned_text, range(200)))),
        trunk_share=1,
    )
    block = pa.table(
        {"doc_id": [0], "text": [" ".join(f"new{n}" for n in range(5000))]}
    )

    def count_branch_request_bytes(tree):
        _, *branch_requests = language_model._build_block_requests(
            0, block, tree, model.sharding, model.branching
        )
        return sum(batch.nbytes for batch in branch_requests)

    assert (
        count_branch_request_bytes(model.tree)
        < count_branch_request_bytes(replace(model.tree, sieve=None)) / 4
    )


def test_training_and_scoring_clean_up_shuffle_files(spark):
    def list_shuffle_files():
        local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
        return set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))

    def list_new_large_files():
        return [
            path
            for path in list_shuffle_files() - initial_files
            if get_file_size(path) > 4000
        ]

    def get_file_size(path):
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    initial_files = list_shuffle_files()
    docs = create_table_df(spark, enumerate(map(patterned_text, range(200))))
    scores = score_texts(docs, train_model(docs))
    assert len(scores.collect()) == 200
    deadline = time.monotonic() + 10
    while list_new_large_files() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_new_large_files()


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scores = score_texts(
        create_table_df(spark, [(1, "some words")]),
        train_model(create_table_df(spark, [])),
    )
    assert tuple(scores.first()) == (1, 3, 0, 0.0, 0.0)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(0, 2**64 - 1), st.integers(0, 2**63 - 1)
        ),
        min_size=1,
    )
)
def test_packet_records_round_trip(records):
    routes, words, values = np.array(sorted(records), np.uint64).T
    addresses, columns = packets.pack(routes, word=words, value=values)
    for offset in range(len(addresses)):
        row_indices, *fields = packets.unpack(
            pa.record_batch(columns)[offset:], "word", "value"
        )
        actual = zip(
            addresses[offset:][row_indices].tolist(),
            *(field.tolist() for field in fields),
        )
        assert list(actual) == sorted(
            record for record in records if record[0] >= addresses[offset]
        )


def test_only_long_words_are_hashed_individually(monkeypatch):
    # Synthetic words of each length, differing only in their last character.
    words = [
        "x" * size + suffix
        for size in range(42)
        for suffix in ("a", "A", "b", "\0", "\x1f", "é")
    ]
    texts = [" ".join(words), "", " \t\r\n", "\x0b\x0c".join(reversed(words)) + " "]
    hashed_lengths = []
    original_digest = suffix_tree.xxh64_intdigest

    def digest_spy(word):
        hashed_lengths.append(len(word))
        return original_digest(word)

    monkeypatch.setattr(suffix_tree, "xxh64_intdigest", digest_spy)
    tokens = suffix_tree.Tokens(pa.chunked_array([texts[:1], texts[1:]]))
    assert min(hashed_lengths) > 32
    tokenized_docs = [[*split_words(text, lower=True), END_TOKEN] for text in texts]
    expected_tokens = [token for doc in tokenized_docs for token in doc]
    token_hash_pairs = set(zip(expected_tokens, tokens.hashes.tolist(), strict=True))
    assert (
        len(token_hash_pairs)
        == len(set(expected_tokens))
        == len(set(tokens.hashes.tolist()))
    )
    assert tokens.places.tolist() == [
        pos for doc in tokenized_docs for pos in range(len(doc))
    ]


def test_column_encoding_round_trips_at_width_boundaries():
    boundaries = [1, 128, 80 << 8, 16 << 16, 31 << 32, 1 << 63, 2**64 - 2]
    values = np.array(
        [boundary + delta for boundary in boundaries for delta in (-1, 0, 1)], np.uint64
    )
    decoded, offsets = packets.decode_column(
        packets.encode_column(values, np.array([0, 4, 11]))
    )
    assert decoded.tolist() == values.tolist()
    assert offsets.tolist() == [0, 4, 11, len(values)]


@pytest.mark.parametrize("large", [9, 2**62])
def test_factorizes_keys_with_or_without_spare_index_bits(large):
    uniques, codes = batches.factorize_keys(np.array([large, 0, 5, large, 0]))
    assert (uniques.tolist(), codes.tolist()) == ([0, 5, large], [2, 0, 1, 2, 0])
