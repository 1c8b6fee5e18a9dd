"""Tests that BPE encoding and decoding match the tokenizers library."""

from __future__ import annotations

import json
from functools import cache
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from peerlens.llm import bpe, jobs
from peerlens.llm.bulk_encoding import BlockEncoder
from tests.llm.support import EDGE_CASE_TEXTS, create_table_df
from tests.support import collect_by_key

both_tokenizers = pytest.mark.parametrize(
    "name", [jobs.WORD_TOKENIZER, jobs.TRAINING_TOKENIZER]
)


@cache
def coders(name: str) -> tuple[Tokenizer, bpe.TextEncoder, bpe.TextDecoder]:
    tokenizer_json = Path(bpe.resolve_tokenizer_path(name)).read_text("utf-8")
    return (
        Tokenizer.from_str(tokenizer_json),
        bpe.TextEncoder(tokenizer_json),
        bpe.TextDecoder(tokenizer_json),
    )


def assert_matches_reference_tokenizer(name: str, text: str) -> None:
    reference, encoder, decoder = coders(name)
    ids = reference.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == bpe.pack_token_ids(*ids)
    assert decoder.decode(bpe.pack_token_ids(*ids)) == reference.decode(
        ids, skip_special_tokens=False
    )


@both_tokenizers
@settings(max_examples=400, deadline=None, database=None)
@given(text=st.text() | st.text("aabé !.-\n's0", max_size=60))
def test_arbitrary_text_matches_reference(name, text):
    assert_matches_reference_tokenizer(name, text)


@both_tokenizers
def test_fast_path_characters_match_reference(name):
    for char in bpe.LATIN:
        assert_matches_reference_tokenizer(name, f"a{char}b {char} 1{char}{char}!")


@both_tokenizers
@pytest.mark.parametrize(
    "unit", ["a", "ab", "=", "é", " ", "<|endoftext|><|startoftext|>"]
)
def test_very_long_word_matches_reference(name, unit):
    assert_matches_reference_tokenizer(name, unit * 10_001)


def test_unreachable_token_is_never_emitted():
    # 'abc' needs 'bc', but 'ab' always merges first.
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc", "aa"])
    }
    merges = [("a", "b"), ("b", "c"), ("a", "bc"), ("a", "a")]
    encoder = bpe.WordEncoder({"type": "BPE", "vocab": vocab, "merges": merges})
    for word in map("".join, product("abc", repeat=5)):
        ids = [token.id for token in models.BPE(vocab, merges).tokenize(word)]
        assert encoder.encode(word) == bpe.pack_token_ids(*ids)


def test_unsupported_model_config_raises():
    config = json.loads(coders(jobs.WORD_TOKENIZER)[0].to_str())
    with pytest.raises(ValueError, match="dropout"):
        bpe.WordEncoder(config["model"] | {"dropout": 0.1})


@both_tokenizers
def test_decoding_unknown_ids_and_invalid_utf8_matches_reference(name):
    reference, _, decoder = coders(name)
    ids = [127, 99_999, 64, 171]
    assert decoder.decode(bpe.pack_token_ids(*ids)) == reference.decode(
        ids, skip_special_tokens=False
    )


@cache
def block_encoder() -> BlockEncoder:
    return BlockEncoder(coders(jobs.TRAINING_TOKENIZER)[0].to_str())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"   ab\n\t'sé1.中\xa0\x85\x1c\u2003", "<|endoftext|>"])
        )
    )
)
def test_block_encoding_matches_per_text_encoding(parts):
    texts = ["skipped ", *map("".join, parts), "x" * 2000 + " end"]
    expected = list(map(coders(jobs.TRAINING_TOKENIZER)[1].encode, texts[1:]))
    assert block_encoder().encode(pa.array(texts)[1:]).to_pylist() == expected


def test_byte_level_encoding_round_trips(spark):
    path = bpe.resolve_tokenizer_path(jobs.TRAINING_TOKENIZER)
    encoded = bpe.encode(
        create_table_df(spark, enumerate(EDGE_CASE_TEXTS)).coalesce(1), path
    )
    decoded = collect_by_key(bpe.decode(encoded, path), "doc_id", "text")
    assert decoded == {
        doc_id: text or "" for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_round_trip_job_digests_match_reference(spark, mixed_dir, mixed_texts):
    reference = coders(jobs.WORD_TOKENIZER)[0]
    expected = {}
    for doc_id, text in enumerate(mixed_texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            bpe.pack_token_ids(*ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[doc_id] = (
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        )
    result = jobs.token_round_trip(spark, mixed_dir)
    assert (
        collect_by_key(result, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
