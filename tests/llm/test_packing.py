"""Tests that sequence packing preserves all tokens, fills sequences and uses best-fit placement."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from peerlens.llm import bpe, jobs, packing


def make_encoded_docs(spark, lengths, partitions=1):
    rows = [
        (doc_id, bpe.pack_token_ids(*[doc_id] * length))
        for doc_id, length in enumerate(lengths)
    ]
    encoded = spark.createDataFrame(rows, "doc_id long, ids binary")
    return (
        encoded.coalesce(1)
        if partitions == 1
        else encoded.repartition(partitions, "doc_id")
    )


def check_contiguous_and_sum_lengths(pieces, key_col: str, offset_col: str) -> dict:
    """Assert that each key's pieces are contiguous from offset 0 and return the total length per key."""
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == totals[piece[key_col]] and piece.length > 0
        totals[piece[key_col]] += piece.length
    return totals


def collect_sequence_contents(pieces) -> list[list[tuple]]:
    sequences = defaultdict(list)
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        sequences[piece.sequence_id].append((piece.doc_id, piece.length))
    return list(sequences.values())


def test_every_token_is_packed_exactly_once(spark, mixed_dir, mixed_texts):
    reference = Tokenizer.from_file(bpe.resolve_tokenizer_path(jobs.TRAINING_TOKENIZER))
    ids = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        for text in mixed_texts
    ]
    pieces = jobs.packing_layout(spark, mixed_dir).collect()
    assert check_contiguous_and_sum_lengths(pieces, "doc_id", "start") == dict(
        enumerate(map(len, ids))
    )
    for piece in pieces:
        expected_ids = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(bpe.pack_token_ids(*expected_ids))
        assert piece.doc_tokens == len(ids[piece.doc_id])
    _, *seq_lengths = sorted(
        check_contiguous_and_sum_lengths(pieces, "sequence_id", "offset").values()
    )
    assert 2048 - 16 <= seq_lengths[0] <= seq_lengths[-1] <= 2048


def test_assigns_document_to_best_fit_window(spark):
    pieces = packing.pack(
        make_encoded_docs(spark, [5, 7, 3, 5]), None, 10, 2, max_padding=10
    )
    assert collect_sequence_contents(pieces) == [[(1, 7), (2, 3)], [(0, 5), (3, 5)]]


def test_emits_fullest_window_when_document_does_not_fit(spark):
    pieces = packing.pack(
        make_encoded_docs(spark, [6, 8, 5, 2]), None, 10, 2, max_padding=10
    )
    assert collect_sequence_contents(pieces) == [[(1, 8)], [(0, 6), (3, 2)], [(2, 5)]]


def test_splits_document_to_avoid_exceeding_max_padding(spark):
    pieces = packing.pack(
        make_encoded_docs(spark, [6, 8, 5]), None, 10, 2, max_padding=1
    )
    assert collect_sequence_contents(pieces) == [[(1, 8), (2, 2)], [(0, 6), (2, 3)]]


@pytest.mark.parametrize("open_windows", [1, 8])
def test_merges_partial_sequences_across_partitions(spark, open_windows):
    lengths = random.Random(0).choices([0, 1, 15, 16, 17, 31, 32, 33, 64, 200], k=300)
    encoded = make_encoded_docs(spark, lengths, partitions=7)
    pieces = packing.pack(encoded, 1, 32, open_windows, max_padding=0).collect()
    assert check_contiguous_and_sum_lengths(pieces, "doc_id", "start") == {
        n: k + 1 for n, k in enumerate(lengths)
    }
    _, *seq_lengths = sorted(
        check_contiguous_and_sum_lengths(pieces, "sequence_id", "offset").values()
    )
    assert set(seq_lengths) == {32}


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces = packing.pack(
        make_encoded_docs(spark, [0, 0, 5, 4, 1]), None, 8, 1, max_padding=8
    )
    sequences = (
        packing.assemble_sequences(pieces, pad_id=9, capacity=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [(row.offsets, row.ids) for row in sequences] == [
        ([0], bpe.pack_token_ids(2, 2, 2, 2, 2, 9, 9, 9)),
        ([0, 4], bpe.pack_token_ids(3, 3, 3, 3, 4, 9, 9, 9)),
    ]
    unpadded = packing.assemble_sequences(
        packing.pack(make_encoded_docs(spark, [3]), 1, 8), 9, 8
    ).first()
    assert unpadded.ids == bpe.pack_token_ids(0, 0, 0, 1)
