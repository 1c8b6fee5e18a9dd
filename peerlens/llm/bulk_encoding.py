"""Fast bulk encoding to :mod:`.bpe` token IDs, for jobs that tokenize as a preprocessing step.

A plain byte-level tokenizer always starts a new word at a space followed by non-whitespace. Each
block of texts is split into chunks at these boundaries, and tiktoken encodes each distinct chunk
once. The few chunks where tiktoken might differ or be slow fall back to the general encoder.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from peerlens.llm.batches import Batches, iter_text_blocks
from peerlens.llm.bpe import (
    ALPHABET,
    BYTE_LEVEL_WORD_PATTERN,
    ID_BYTES,
    LATIN,
    TextEncoder,
    broadcast_tokenizer,
)

_BLOCK_BYTES = 4 << 20
_MAX_PLAIN_CHUNK_LENGTH = 1000

# This special token never occurs in a plain chunk, so it can delimit many chunks in one call.
_SEPARATOR, _SEPARATOR_ID = "\uffff", 2**32 - 1

# Lookup table by UTF-8 lead byte: True if the byte cannot start a whitespace character.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [b > 0x20 and b not in b"\xc2\xe1\xe2\xe3" for b in range(256)]
)


class BlockEncoder:
    """Encodes arrays of texts for a byte-level tokenizer without a normalizer."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        config = json.loads(definition)
        required_options = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }
        special_tokens = [token["content"] for token in config["added_tokens"]]
        is_plain = (
            required_options.items() <= config["pre_tokenizer"].items()
            and not config["normalizer"]
        )
        if not is_plain or any(" " in token for token in special_tokens):
            raise ValueError("only a plain byte-level tokenizer can be applied in bulk")
        byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(ALPHABET)}
        vocab = config["model"]["vocab"].items()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocab
        }
        self.compiled = tiktoken.Encoding(
            "bulk",
            pat_str=BYTE_LEVEL_WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: _SEPARATOR_ID},
        )
        latin_chars = "".join(rf"\x{{{ord(char):x}}}" for char in LATIN)
        self.unusual = "|".join([f"[^{latin_chars}]", *map(re.escape, special_tokens)])

    @cached_property
    def general(self) -> TextEncoder:
        return TextEncoder(self.definition)

    def _encode_plain(self, chunks: pa.Array) -> pa.Array:
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(chunks)], chunks), _SEPARATOR
        )
        ids = self.compiled.encode_to_numpy(
            joined[0].as_py() + _SEPARATOR, allowed_special="all"
        )
        ends = np.flatnonzero(ids == _SEPARATOR_ID) - np.arange(len(chunks))
        buffers = (
            (np.append(0, ends) * ID_BYTES).astype(np.int32),
            ids[ids != _SEPARATOR_ID],
        )
        return pa.Array.from_buffers(
            pa.binary(), len(chunks), [None, *map(pa.py_buffer, buffers)]
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_long = pc.greater(pc.binary_length(chunks), _MAX_PLAIN_CHUNK_LENGTH)
        needs_fallback = pc.or_(is_long, pc.match_substring_regex(chunks, self.unusual))
        ids = self._encode_plain(pc.if_else(needs_fallback, "", chunks))
        fallback_ids = [
            self.general.encode(chunk)
            for chunk in chunks.filter(needs_fallback).to_pylist()
        ]
        return (
            pc.replace_with_mask(ids, needs_fallback, pa.array(fallback_ids))
            if fallback_ids
            else ids
        )

    def encode(self, block: pa.Array) -> pa.Array:
        """Return the token IDs of each text in ``block``, which must not contain nulls."""
        _, offsets, data = block.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(block) + 1, 4 * block.offset)
        text_bytes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        spaces = np.flatnonzero(text_bytes[:-1] == 0x20).astype(np.int32)
        splits = offsets[0] + spaces[_IS_NON_SPACE_LEAD_BYTE[text_bytes[spaces + 1]]]
        bounds = np.sort(
            np.append(offsets, splits[~np.isin(splits + 1, offsets, kind="table")])
        )
        chunks = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), data
        )
        chunks = chunks.dictionary_encode()
        ids = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(bounds, offsets), ids), b""
        )


def build_bulk_encoder(
    docs: DataFrame, tokenizer_path: str
) -> Callable[[Batches], Batches]:
    """Return a batch transform that replaces the non-null ``text`` column with token ``ids``.

    The output matches :func:`peerlens.llm.bpe.encode` provided token IDs increase in merge order.
    """
    definition = broadcast_tokenizer(docs, tokenizer_path)

    def encode_blocks(batches: Batches) -> Batches:
        encoder = None
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            encoder = encoder or BlockEncoder(definition.value)
            ids = encoder.encode(block["text"].combine_chunks())
            yield from block.set_column(
                block.column_names.index("text"), "ids", ids
            ).to_batches()

    return encode_blocks
