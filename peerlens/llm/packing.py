"""Online, bounded-space packing of encoded documents into training sequences.

Each partition keeps a fixed number of windows open. A document goes into the fullest window that
has room for it; if none has, the fullest window is emitted and a new one opened. The windows left
open at the end of the partitions are then merged. Only these leftovers are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.batches import (
    Batches,
    map_batches_to_rows,
    map_partition_rows,
    iter_rows,
)
from peerlens.llm.bpe import ID_BYTES, pack_token_ids
from peerlens.llm.corpus import texts
from peerlens.sources.scratch import materialise

# Partitions whose leftovers are merged in one task, leaving at most one underfilled sequence.
MERGED_PARTITIONS = 64

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, is_leftover boolean"
)
_SEQUENCE_BITS = 32
_FREE_SPACE_KEY = attrgetter("room")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def take(self, piece: _Piece) -> _Piece:
        """Add as much of a piece as fits, and return the remainder."""
        n_tokens = min(self.room, piece.length)
        self.room -= n_tokens
        self.pieces.append(piece._replace(ids=piece.ids[: n_tokens * ID_BYTES]))
        return piece._replace(
            start=piece.start + n_tokens, ids=piece.ids[n_tokens * ID_BYTES :]
        )


@dataclass
class _OpenWindows:
    """Best-fit packer holding at most ``limit`` partially filled windows, sorted fullest first."""

    capacity: int
    limit: int
    max_padding: int
    windows: list[_Window] = field(default_factory=list)

    def place(self, piece: _Piece) -> Iterator[_Window]:
        """Place a piece by best fit, and yield any windows closed as a result."""
        while piece.length:
            best_index = bisect_left(self.windows, piece.length, key=_FREE_SPACE_KEY)
            if best_index < len(self.windows):
                window = self.windows.pop(best_index)
            elif len(self.windows) < self.limit or piece.length >= self.capacity:
                window = _Window(self.capacity)
            else:
                window = self.windows.pop(0)
                if window.room <= self.max_padding:
                    yield window
                    continue
            piece = window.take(piece)
            if window.room:
                insort(self.windows, window, key=_FREE_SPACE_KEY)
            else:
                yield window

    def merge(self) -> Iterator[_Window]:
        """Redistribute the emptiest window's pieces until at most one window is underfilled."""
        while len(self.windows) > 1 and self.windows[-1].room > self.max_padding:
            emptiest = self.windows.pop()
            self.limit = len(self.windows)
            for piece in emptiest.pieces:
                yield from self.place(piece)


def _pack_streams(
    rows: Iterator[tuple], settings: tuple[int, int, int], is_merge: bool
) -> Iterator[tuple]:
    """Pack each stream (a partition or group of leftovers), encoding its id in the sequence ids."""
    for stream_id, pieces in groupby(rows, itemgetter(-1)):
        first_id = (2 * stream_id + is_merge) << _SEQUENCE_BITS
        yield from _pack_stream(pieces, _OpenWindows(*settings), first_id, is_merge)


def _pack_stream(
    rows: Iterator[tuple], packer: _OpenWindows, first_id: int, is_merge: bool
) -> Iterator[tuple]:
    def iter_windows() -> Iterator[_Window]:
        for doc_id, start, doc_tokens, ids, _ in rows:
            yield from packer.place(_Piece(doc_id, start, doc_tokens, memoryview(ids)))
        if is_merge:
            yield from packer.merge()
        yield from packer.windows

    for sequence_id, window in enumerate(iter_windows(), first_id):
        is_leftover = not is_merge and window.room > packer.max_padding
        offset = 0
        for piece in window.pieces:
            content = (piece.length, bytes(piece.ids), piece.doc_tokens)
            yield piece.doc_id, piece.start, *content, sequence_id, offset, is_leftover
            offset += piece.length


def pack(
    docs: DataFrame,
    end_id: int | None,
    capacity: int = 2048,
    open_windows: int = 128,
    max_padding: int = 16,
    encoder: Callable[[Batches], Batches] | None = None,
) -> DataFrame:
    """Split each document's binary token ``ids`` into pieces, and pack them into sequences.

    ``end_id``, if given, is appended to every document. Each token belongs to exactly one piece.
    A piece has a ``doc_id``, its ``start`` in that document, its ``length`` and ``ids``, the
    document's token count ``doc_tokens``, a ``sequence_id`` and its ``offset`` in that sequence.

    A document is split only if it is longer than ``capacity``, or to fill a window that would
    otherwise be emitted with more than ``max_padding`` free. Null ids are treated as empty, and an
    empty document yields a piece containing only ``end_id``. Duplicate rows are each packed. Which
    documents share a sequence depends on the partitioning; sequence ids are unique but not
    consecutive. Other input columns are ignored, and empty input produces no pieces.

    If ``encoder`` is given, the input needs ``text`` instead of ``ids``. The encoder runs in the
    packing task's Python worker, which halves the number of workers per executor.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive and max_padding not negative"
        )
    pack_rows = partial(_pack_streams, settings=(capacity, open_windows, max_padding))
    suffix = b"" if end_id is None else pack_token_ids(end_id)

    def pack_batches(batches: Batches) -> Iterator[tuple]:
        rows = iter_rows(encoder(batches) if encoder else batches)
        suffixed = (
            (doc_id, (ids or b"") + suffix, stream) for doc_id, ids, stream in rows
        )
        pieces = (
            (doc_id, 0, len(ids) // ID_BYTES, ids, stream)
            for doc_id, ids, stream in suffixed
        )
        return pack_rows(pieces, is_merge=False)

    inputs = (
        texts(docs) if encoder else docs.select(F.col("doc_id").cast("long"), "ids")
    )
    streams = inputs.withColumn("stream", F.spark_partition_id())
    packed = materialise(
        map_batches_to_rows(streams, pack_batches, _PIECES_SCHEMA), "packed"
    )

    partition_id = F.shiftright("sequence_id", _SEQUENCE_BITS + 1)
    leftovers = (
        packed.where("is_leftover")
        .withColumn("stream", F.floor(partition_id / MERGED_PARTITIONS))
        .repartition("stream")
        .sortWithinPartitions("stream", "sequence_id", "offset")
        .select("doc_id", "start", "doc_tokens", "ids", "stream")
    )
    merged = map_partition_rows(
        leftovers, partial(pack_rows, is_merge=True), _PIECES_SCHEMA
    )
    return packed.where(~F.col("is_leftover")).unionByName(merged).drop("is_leftover")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        parts["offset"].alias("offsets"),
        F.aggregate(
            parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )
    padded_ids = F.rpad(
        "ids", F.lit(capacity * ID_BYTES), F.lit(pack_token_ids(pad_id))
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )
