"""Near-duplicate detection: cluster documents by the Hamming distance of SimHash fingerprints.

Only fingerprints are shuffled, and they are deduplicated before the similarity search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from peerlens.llm.batches import map_partition_rows
from peerlens.llm.corpus import text_hash, texts
from peerlens.llm.hamming import FINGERPRINT_BITS, find_connecting_edges
from peerlens.primitives.components import symmetrise_edges, connected_components
from peerlens.primitives.joins import salted_join, allow_skew_split
from peerlens.sources.scratch import materialise

SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit ``fingerprint`` of each document's full text.

    ASCII letters are lowercased, and repeated shingles count each time. Text shorter than a
    shingle is treated as a single shingle; null or blank text has fingerprint 0.
    """

    def hash_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, digest, fingerprint(text, shingle_words))
            for doc_id, digest, text in rows
        )

    inputs = texts(docs).select("doc_id", text_hash(), F.col("text").cast("binary"))
    return map_partition_rows(
        inputs, hash_rows, "doc_id long, text_hash long, fingerprint long"
    )


def _find_component_min_ids(distinct: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each fingerprint with an edge, return the minimum ``first`` in its component."""
    endpoints = (F.col(name).cast("string") for name in pairs.columns)
    edges = pairs.select(F.lit("").alias("graph"), *endpoints)
    edges = materialise(symmetrise_edges(edges, "node", "neighbour"), "links")
    labels = connected_components(edges).select(
        F.col("node").cast("long").alias("fingerprint"), "component"
    )
    members = materialise(labels.join(distinct, "fingerprint"), "components")
    min_ids = members.groupBy("component").agg(F.min("first").alias("linked_first"))
    joined = salted_join(members, allow_skew_split(min_ids), ["component"], "inner")
    return joined.select("fingerprint", "linked_first")


def group_fingerprints(
    hashed: DataFrame, max_distance: int = 4, **search_options: int
) -> DataFrame:
    """Add ``component_id`` and ``kept`` to the result of :func:`fingerprints`.

    ``search_options`` are passed to :func:`~peerlens.llm.hamming.find_connecting_edges`. They
    affect performance but not the result.
    """
    hashed = materialise(hashed, "fingerprints")
    doc_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash"
    )
    distinct = hashed.groupBy("fingerprint").agg(F.min(doc_key).alias("first"))
    distinct = materialise(distinct, "distinct-fingerprints")
    min_ids = _find_component_min_ids(
        distinct, find_connecting_edges(distinct, max_distance, **search_options)
    )
    groups = distinct.join(min_ids, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_first", "first").alias("first")
    )
    return salted_join(
        hashed, allow_skew_split(groups), ["fingerprint"], "inner"
    ).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (doc_key == F.col("first")).alias("kept"),
        "text_hash",
    )


def find_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicates by transitively linking fingerprints within ``max_distance`` bits.

    Every row gets its ``fingerprint`` and a ``component_id``: the smallest ``doc_id`` in its group,
    null only if no member has one. That document is marked ``kept``. Ties on ``doc_id`` are broken
    by ``text_hash``, and exact duplicate rows get the same result. All blank and null texts fall
    into one group. Other input columns are ignored, and empty input produces no rows.
    """
    return group_fingerprints(fingerprints(docs, shingle_words), max_distance)
