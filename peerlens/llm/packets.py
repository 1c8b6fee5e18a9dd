"""Compact binary encoding for shuffling small integer records.

One Spark row per token would be many times larger than the text. Records with the same route are
therefore packed into one row, a *packet*, with each field as a binary column of variable-length
integers. Encoding and decoding are vectorised per batch, so small packets cost no more per record.

Each integer is a *prefix* byte and a *tail* of 0, 1, 2, 4 or 8 bytes. A field stores all prefixes
first, then the tails grouped by width, so each of these *sections* can be read as a flat array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peerlens.llm.batches import Batches, get_bytes_and_offsets, find_run_starts

_CHUNK_BYTES = 1 << 19

# Tail dtypes and their prefix ranges. A prefix's offset within its range encodes the high bits.
_TAILS = [
    (np.dtype("<u1"), range(128, 208)),
    (np.dtype("<u2"), range(208, 224)),
    (np.dtype("<u4"), range(224, 255)),
    (np.dtype("<u8"), range(255, 256)),
]
# Each field starts with a header that holds the size of every section except the last.
_SIZE = np.dtype("<i4")
_HEADER_BYTES = len(_TAILS) * _SIZE.itemsize


def _split_to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View an array's bytes as a binary column, with one row per pair of adjacent ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def encode_column(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Encode unsigned integers as a binary column, with a new row at each index in ``starts``."""
    bounds = np.append(starts, len(values))
    prefixes = values.astype(np.uint8)
    sections = [(prefixes, bounds)]
    is_pending = values >= _TAILS[0][1].start
    for dtype, prefix_range in _TAILS:
        tail_bits = 8 * dtype.itemsize
        overflows = values > (len(prefix_range) << tail_bits) - 1
        indices = np.flatnonzero(is_pending ^ overflows)
        is_pending = overflows
        selected = values.take(indices)
        prefixes[indices] = (selected >> tail_bits).astype(
            np.uint8
        ) + prefix_range.start
        sections.append(
            (selected.astype(dtype, copy=False), np.searchsorted(indices, bounds))
        )
    sizes = np.column_stack(
        [np.diff(offsets) * data.itemsize for data, offsets in sections[:-1]]
    )
    header = sizes.astype(_SIZE).ravel(), np.arange(len(bounds)) * len(_TAILS)
    return pc.binary_join_element_wise(
        *(_split_to_binary_column(*section) for section in (header, *sections)), b""
    )


def decode_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into integers and row offsets, including the final end offset."""
    data, offsets = get_bytes_and_offsets(column)
    starts = offsets[:-1, None]
    sizes = data[starts + np.arange(_HEADER_BYTES)].view(_SIZE)
    section_offsets = np.hstack(
        [starts, np.full_like(starts, _HEADER_BYTES), sizes]
    ).cumsum(axis=1)
    sections = _split_to_binary_column(data, np.append(section_offsets, len(data)))
    stride = section_offsets.shape[1]
    prefixes, *tails = (
        get_bytes_and_offsets(
            sections.take(np.arange(section, section_offsets.size, stride))
        )[0]
        for section in range(1, stride)
    )
    values = prefixes.astype(np.uint64)
    for (dtype, prefix_range), tail in zip(_TAILS, tails):
        if len(tail):
            high_bits = prefixes - np.uint8(prefix_range.start)
            indices = np.flatnonzero(high_bits < len(prefix_range))
            decoded = tail.view(dtype)
            if len(prefix_range) > 1:
                decoded = (
                    high_bits.take(indices).astype(np.uint64) << 8 * dtype.itemsize
                    | decoded
                )
            values[indices] = decoded
    return values, np.append(0, np.cumsum(sizes[:, 0]))


def pack(
    routes: np.ndarray, **fields: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Pack records sorted by route, returning each packet's route and the encoded columns.

    Fields must be unsigned integers. The first is delta-encoded, so it should be ascending.
    """
    starts = find_run_starts(routes)
    first_field, *other_fields = (
        values.astype(np.uint64, copy=False) for values in fields.values()
    )
    deltas = np.diff(first_field, prepend=first_field[:1])
    deltas[starts] = first_field[starts]
    columns = (encode_column(values, starts) for values in (deltas, *other_fields))
    return routes[starts], dict(zip(fields, columns))


def unpack(packets: pa.RecordBatch, *fields: str) -> list[np.ndarray]:
    """Return each record's packet row index, first field (unsigned) and other fields (signed)."""
    deltas, bounds = decode_column(packets[fields[0]])
    row_indices = np.arange(len(packets)).repeat(np.diff(bounds))
    cumulative = np.cumsum(deltas)
    starts = bounds[:-1]
    first_field = cumulative - (cumulative[starts] - deltas[starts]).repeat(
        np.diff(bounds)
    )
    return [
        row_indices,
        first_field,
        *(decode_column(packets[name])[0].view(np.int64) for name in fields[1:]),
    ]


def iter_groups(
    batches: Batches, key: str, size_field: str
) -> Iterator[tuple[int, Batches]]:
    """Group packets already sorted by ``key``, chunking each group by ``size_field`` byte size."""

    def iter_chunks() -> Batches:
        for batch in batches:
            sizes = pc.binary_length(batch[size_field]).fill_null(0).to_numpy()
            chunk_ids = np.cumsum(sizes) // _CHUNK_BYTES
            chunk_starts = np.union1d(
                find_run_starts(batch[key].to_numpy()), find_run_starts(chunk_ids)
            )
            yield from (
                batch[start:end] for start, end in pairwise([*chunk_starts, len(batch)])
            )

    return groupby(iter_chunks(), lambda chunk: chunk[key][0].as_py())
