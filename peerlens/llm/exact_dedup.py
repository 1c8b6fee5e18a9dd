"""Exact deduplication using a sharded cuckoo-filter index.

1. Each input partition collapses its duplicates of a text into one representative row, the
   *leader*, so a text is shuffled only once per partition. The other duplicates are shuffled
   without their content.
2. Leaders are hash-partitioned into shards by digest. Each task applies them as inserts and deletes
   to a :class:`~peerlens.llm.cuckoo.TextIndex`, which compares content on a digest match. A full
   index is flushed at the next shard boundary, so memory use is independent of partition size.
3. Each leader's result is propagated to the duplicates it represents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.llm.batches import map_partition_rows
from peerlens.llm.corpus import WHITESPACE_CHARS, text_hash, texts
from peerlens.llm.cuckoo import TextIndex

# A task must hold at least one whole shard in memory: about 6 MB for a 100 TB corpus.
SHARDS = 1 << 24

# The index flush threshold, and the approximate overhead per entry excluding its text.
INDEX_BYTES = 16 << 20
_ENTRY_BYTES = 600

# Index actions, in the order they are applied within a shard.
_LIVE, _WITHDRAWN, _NEW = range(3)

_VERDICTS_SCHEMA = (
    "leader long, doc_id long, text_hash long, digest binary, "
    "kept boolean, keep_id long, group_size long"
)


class _Row(NamedTuple):
    digest: bytes
    action: int
    n_chars: int
    doc_id: int | None
    text_hash: int
    content: bytes | None
    leader: int
    copies: int

    def precedence(self) -> tuple:
        """Return the sort key for ranking duplicates. The row with the smallest key is kept."""
        tie_breakers = (
            self.doc_id is None,
            self.doc_id or 0,
            self.text_hash,
            self.leader,
        )
        return self.action, -self.n_chars, *tie_breakers

    def verdict(self, kept: bool, keep_id: int | None, group_size: int | None) -> tuple:
        return (
            self.leader,
            self.doc_id,
            self.text_hash,
            self.digest,
            kept,
            keep_id,
            group_size,
        )


def _build_index_rows(docs: DataFrame, action: int) -> DataFrame:
    content = F.regexp_replace("text", f"[{WHITESPACE_CHARS}]+", "").cast("binary")
    return texts(docs).select(
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.lit(action).alias("action"),
        F.length("text").alias("n_chars"),
        "doc_id",
        text_hash(),
        content.alias("content"),
        F.lit(None).cast("long").alias("leader"),
        F.lit(1).cast("long").alias("copies"),
    )


def _collapse_duplicates(rows: Iterator[tuple]) -> Iterator[_Row]:
    """Make the first row of each duplicate run its leader. Runs must be sorted by precedence."""
    leader_id = TaskContext.get().partitionId() << 32
    for _, group in groupby(
        map(_Row._make, rows), attrgetter("digest", "action", "content")
    ):
        leader_row, group_size = next(group), 1
        for group_size, duplicate in enumerate(group, 2):
            if duplicate.action == _NEW:
                yield duplicate._replace(content=None, leader=leader_id)
        yield leader_row._replace(leader=leader_id, copies=group_size)
        leader_id += 1


def _emit_verdicts(index: TextIndex) -> Iterator[tuple]:
    for entry in index:
        canonical = min(entry.holders, key=_Row.precedence)
        group_size = sum(row.copies for row in entry.holders)
        for row in entry.holders:
            if row.action == _NEW:
                yield row.verdict(row is canonical, canonical.doc_id, group_size)


def _deduplicate_shards(rows: Iterator[tuple], index_bytes: int) -> Iterator[tuple]:
    index, used_bytes = TextIndex(), 0
    for _, shard_rows in groupby(rows, itemgetter(-1)):
        for row in (_Row._make(fields[:-1]) for fields in shard_rows):
            if row.content is None:
                yield row.verdict(False, None, None)
                continue
            entry = index.find(row.digest, row.content)
            if row.action != _WITHDRAWN:
                entry = entry or index.insert(row.digest, row.content)
                entry.holders.append(row._replace(content=None))
                used_bytes += len(row.content) + _ENTRY_BYTES
            elif entry:
                index.delete(entry)
        if used_bytes >= index_bytes:
            yield from _emit_verdicts(index)
            index, used_bytes = TextIndex(), 0
    yield from _emit_verdicts(index)


def find_copies(
    docs: DataFrame,
    live: DataFrame | None = None,
    withdrawn: DataFrame | None = None,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Find exact duplicates and flag the row to keep in each group.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts are all equal.
    The row with the most code points is kept, with ties broken by the smallest ``doc_id``, nulls
    last. Among identical rows, exactly one is marked ``kept``. The other output columns are
    ``doc_id``, ``keep_id``, ``group_size``, ``text_sha256`` and ``text_hash``. Texts are compared
    in full regardless of length, other input columns are ignored, and empty input returns no rows.

    For incremental deduplication, pass previously accepted documents as ``live``. They count toward
    group sizes and take precedence over new duplicates. Texts in ``withdrawn`` are first removed
    from ``live``, so they can be accepted again. Results are returned only for rows of ``docs``.
    ``index_bytes`` bounds memory use per task and does not affect the result.
    """
    rows = _build_index_rows(docs, _NEW)
    for prior_docs, action in ((live, _LIVE), (withdrawn, _WITHDRAWN)):
        if prior_docs is not None:
            rows = rows.unionByName(_build_index_rows(prior_docs, action))
    sort_keys = [
        "digest",
        "action",
        F.desc("n_chars"),
        F.asc_nulls_last("doc_id"),
        "text_hash",
    ]
    collapsed = map_partition_rows(
        rows.sortWithinPartitions(*sort_keys), _collapse_duplicates, rows.schema
    )

    # Non-leader rows bypass the index, so salt their key to avoid skew from frequent texts.
    shard_hash = F.xxhash64(
        "digest", F.when(F.col("content").isNull(), F.col("leader"))
    )
    sharded = collapsed.withColumn("shard", F.pmod(shard_hash, F.lit(SHARDS)))
    sharded = sharded.repartition("shard").sortWithinPartitions("shard", "action")
    verdicts = map_partition_rows(
        sharded, partial(_deduplicate_shards, index_bytes=index_bytes), _VERDICTS_SCHEMA
    )

    leader_window = Window.partitionBy("leader")
    return verdicts.select(
        "doc_id",
        F.max("keep_id").over(leader_window).alias("keep_id"),
        F.max("group_size").over(leader_window).alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )
