"""Helpers for processing partitions on executors with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_SLICE_ROWS = 256
_OUTPUT_ROWS = 2048
_OUTPUT_BYTES = 1 << 20


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples, converting only a small slice to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            columns = batch.slice(start, _SLICE_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns))


def _rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if len(buffer) >= _OUTPUT_ROWS or buffer_size >= _OUTPUT_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches; it must yield batches of ``schema``."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches; it must yield tuples of ``schema``."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)
    return map_batches(
        df, lambda batches: _rows_to_batches(func(batches), arrow_schema), schema
    )


def map_partition_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's tuple iterator; it must yield tuples of ``schema``."""
    return map_batches_to_rows(df, lambda batches: func(iter_rows(batches)), schema)


def iter_text_blocks(batches: Batches, block_bytes: int) -> Iterator[pa.Table]:
    """Yield blocks of about ``block_bytes`` of text, merging a small remainder into the last."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer):
            end_offsets = np.cumsum(pc.binary_length(buffer["text"]).to_numpy() + 1)
            if end_offsets[-1] < 1.5 * block_bytes:
                break
            split_index = np.searchsorted(end_offsets, block_bytes) + 1
            yield buffer.slice(0, split_index)
            buffer = buffer.slice(split_index)
    if buffer is not None and len(buffer):
        yield buffer


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a non-empty array."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's bytes and row offsets, including the final end offset."""
    _, offsets, data = column.buffers()
    dtype = np.dtype(
        np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets, dtype, len(column) + 1, dtype.itemsize * column.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sort_pairs_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integer pairs by key, bit-packing them for speed if they fit an int64."""
    value_bits = int(values.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits
    packed |= values
    packed.sort()
    return packed >> value_bits, packed & (1 << value_bits) - 1


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of non-negative integer keys."""
    sorted_keys, order = sort_pairs_by_key(keys, np.arange(len(keys)))
    is_first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys.compress(is_first), inverse


class BoundedCache(dict):
    """Memoization cache holding at most ``capacity`` entries.

    When it is full, the newest half is evicted, since frequent keys tend to be inserted first.
    Keys matching the ``should_skip`` predicate are never cached.
    """

    def __init__(
        self,
        compute: Callable[[Any], Any],
        capacity: int,
        should_skip: Callable[[Any], bool] | None = None,
    ) -> None:
        self.compute = compute
        self.capacity = capacity
        self.skips = should_skip

    def __missing__(self, key: Hashable) -> Any:
        result = self.compute(key)
        if not (self.skips and self.skips(key)):
            if len(self) >= self.capacity:
                for evicted_key in list(islice(self, self.capacity // 2, None)):
                    del self[evicted_key]
            self[key] = result
        return result
