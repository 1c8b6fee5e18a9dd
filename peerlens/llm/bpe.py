"""Byte-pair encoding (BPE) via dynamic programming over prefixes, plus decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. Each prefix of a word therefore has exactly one valid last token: the token ending
there that is compatible with the last token of the preceding prefix. An Aho-Corasick automaton
finds the tokens that are suffixes of each prefix, and backtracking through the last tokens
recovers the ids in time linear in the word length.

Token ids are stored as little-endian uint32 binary, the format that training data loaders read.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from peerlens.llm.batches import BoundedCache, map_partition_rows
from peerlens.llm.corpus import texts

ID_BYTES = 4

# Byte-level vocabularies map printable bytes to themselves and the rest, in order, from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte))
    for byte in range(0x100)
)

# Default byte-level pre-tokenizer pattern, used when the tokenizer file doesn't define one.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# All Unicode versions agree on Latin letters and common punctuation, but can differ elsewhere.
LATIN = "".join(map(chr, [*range(0x250), *range(0x2010, 0x2028)]))
_NON_LATIN_PATTERN = re.compile(f"[^{re.escape(LATIN)}]")
_CHARACTER_CLASS = re.compile(r"\[(?:\\.|[^\]])+\]|\\[pP]\{\w+\}|\\[sSwWdD]")

# Code point offset for a word's last symbol when the vocabulary uses an end-of-word suffix.
_WORD_END = 0x200

_WORD_CACHE_SIZE = 500_000
_PAIR_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 40


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer JSON file in ``directory`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(*ids: int) -> bytes:
    """Serialise token ids as little-endian uint32 bytes."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Dynamic programming encoder for a single word in the alphabet of a BPE ``model``."""

    def __init__(self, model: dict) -> None:
        unsupported = [
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        ]
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError(
                f"the tokenizer must be a BPE model without {', '.join(unsupported)}"
            )
        vocab = model["vocab"]
        self.suffix = model.get("end_of_word_suffix")
        self.size = max(vocab.values()) + 1
        self.rank_of_pair: dict[int, int] = {}
        self.merges = [(-1, token_id, token_id) for token_id in range(self.size)]
        self.compatible = BoundedCache(self._stays_apart, _PAIR_CACHE_SIZE)
        self.lengths = [0] * self.size
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_id in vocab.items():
            if len(self._symbols(token)) == 1:
                self._add_token(token, token_id)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left] * self.size + vocab[right]
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                self.lengths[vocab[left]]
                and self.lengths[vocab[right]]
                and self._stays_apart(pair)
            ):
                self.rank_of_pair[pair] = rank
                self.merges[vocab[left + right]] = (rank, vocab[left], vocab[right])
                self._add_token(left + right, vocab[left + right])
        self.automaton.make_automaton()

    def _symbols(self, token: str) -> str:
        stem = token.removesuffix(self.suffix or "")
        return token if stem == token else stem[:-1] + chr(ord(stem[-1]) + _WORD_END)

    def _add_token(self, token: str, token_id: int) -> None:
        symbols = self._symbols(token)
        self.lengths[token_id] = len(symbols)
        self.automaton.add_word(symbols, token_id)

    def _stays_apart(self, pair: int) -> bool:
        """Check whether the concatenated text of two tokens encodes back to the same pair.

        Undoes their merges in reverse rank order. At each step, the two tokens at the boundary must
        have no merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        left, right = divmod(pair, self.size)
        rank_limit = float("inf")
        while self.rank_of_pair.get(left * self.size + right, rank_limit) >= rank_limit:
            left_rank, _, left_tail = self.merges[left]
            right_rank, right_head, _ = self.merges[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def encode(self, word: str) -> bytes:
        """Encode a word as packed token ids."""
        if self.suffix:
            word = self._symbols(word + self.suffix)
        lengths = self.lengths
        compatible = self.compatible
        vocab_size = self.size
        last_token_ids, resolved_end = [], -1
        for end, token_id in self.automaton.iter(word):
            if end > resolved_end:
                prev_end = end - lengths[token_id]
                if (
                    prev_end < 0
                    or compatible[last_token_ids[prev_end] * vocab_size + token_id]
                ):
                    last_token_ids.append(token_id)
                    resolved_end = end
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(token_id := last_token_ids[end])
            end -= lengths[token_id]
        return pack_token_ids(*reversed(ids))


def _get_section_steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile a pattern with Unicode classes expanded to Latin sets, which match much faster."""

    def expand_class(match: re.Match) -> str:
        chars = "".join(regex.findall(match[0], LATIN))
        return f"[{re.escape(chars)}]" if chars else r"[^\s\S]"

    return re.compile(_CHARACTER_CLASS.sub(expand_class, pattern))


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD"}:
            return partial(unicodedata.normalize, step["type"])
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": pattern}}:
            return partial(
                _compile_latin_pattern(pattern).sub,
                step["content"].replace("\\", r"\\"),
            )
    raise ValueError(f"unsupported normalizer: {step}")


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


class TextEncoder:
    """Splits text into special tokens and words using the tokenizer config, then encodes them."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self.words = WordEncoder(config["model"])
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.around_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self.normalisers = list(
            map(
                _build_normaliser,
                _get_section_steps(config["normalizer"], "normalizers"),
            )
        )
        pattern = _get_word_pattern(
            _get_section_steps(config["pre_tokenizer"], "pretokenizers")
        )
        self.find_words = _compile_latin_pattern(pattern).findall
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.rules = Tokenizer.from_str(json.dumps(config | empty_model))
        self.ids_of = BoundedCache(
            self._encode_word,
            _WORD_CACHE_SIZE,
            lambda word: len(word) > _MAX_CACHED_WORD_LENGTH,
        )

    def _encode_word(self, word: str) -> bytes:
        return self.words.encode(
            codecs.charmap_decode(word.encode(), "strict", ALPHABET)[0]
        )

    def _cut_words(self, text: str) -> list[str]:
        if not _NON_LATIN_PATTERN.search(text):
            normalised = reduce(
                lambda acc, normalise: normalise(acc), self.normalisers, text
            )
            if normalised is text or not _NON_LATIN_PATTERN.search(normalised):
                return self.find_words(normalised)
        # Fall back to tokenizers: slower, but uses the Unicode tables the vocabulary was built for.
        if self.rules.normalizer is not None:
            text = self.rules.normalizer.normalize_str(text)
        words = self.rules.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in words]

    def encode(self, text: str) -> bytes:
        """Encode the full text as packed token ids."""
        ids = []
        for part in self.around_special(text):
            if part in self.special:
                ids.append(pack_token_ids(self.special[part]))
            else:
                ids += map(self.ids_of.__getitem__, self._cut_words(part))
        return b"".join(ids)


class TextDecoder:
    """Decodes token ids to text. If no decoder is configured, tokens are joined with spaces."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self.byte_level = config["decoder"] is not None
        if self.byte_level and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder: {config['decoder']}")
        byte_map = {ord(symbol): byte for byte, symbol in enumerate(ALPHABET)}
        id_to_bytes = {
            token_id: (
                token.translate(byte_map).encode("latin-1")
                if self.byte_level
                else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.separator = b"" if self.byte_level else b" "
        self.unknown = max(id_to_bytes) + 1
        lookup = {
            token_id: token + self.separator for token_id, token in id_to_bytes.items()
        }
        self.spellings = pa.array(
            [lookup.get(token_id, b"") for token_id in range(self.unknown + 1)]
        )

    def decode(self, ids: bytes) -> str:
        """Decode packed token ids, skipping out-of-vocabulary ids."""
        tokens = self.spellings.take(
            np.minimum(np.frombuffer(ids, "<u4"), self.unknown)
        )
        text_bytes = (
            tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            if ids
            else b""
        )
        return text_bytes.removesuffix(self.separator).decode(errors="replace")


def broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast[str]:
    """Broadcast the tokenizer JSON to executors; its size is independent of the corpus."""
    return df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each full document into ``doc_id`` and binary ``ids``, without a shuffle.

    The ids match the tokenizers library for the same byte-level BPE file. Special tokens are not
    added, but are recognised when present in the text. Null or empty text produces no ids, and
    word length is unlimited. Duplicate rows are each encoded, extra columns are ignored, and empty
    input produces no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs, tokenizer_path)

    def encode_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = None
        for doc_id, text in rows:
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            yield doc_id, encoder.encode(text)

    return map_partition_rows(texts(docs), encode_rows, "doc_id long, ids binary")


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null ids decode to an empty string, and invalid UTF-8 to the replacement character.
    """
    tokenizer_broadcast = broadcast_tokenizer(encoded_df, tokenizer_path)

    def decode_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        decoder = None
        for doc_id, ids in rows:
            decoder = decoder or TextDecoder(tokenizer_broadcast.value)
            yield doc_id, ids, decoder.decode(ids or b"")

    ids_df = encoded_df.select(encoded_df["doc_id"].cast("long"), "ids")
    return map_partition_rows(
        ids_df, decode_rows, "doc_id long, ids binary, text string"
    )
