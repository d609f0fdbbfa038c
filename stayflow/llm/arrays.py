"""Helpers for converting between Arrow batches and flat NumPy arrays inside a task."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = re.compile(rb"\s")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with up to ``max_bytes`` of ``column``. An oversized row gets its own batch."""
    pending: list[pa.RecordBatch] = []
    remaining_bytes = max_bytes
    for batch in batches:
        # Add one byte per row so that empty values also count towards the limit.
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 1)
        start = 0
        while start < len(batch):
            end = (
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes, "right"))
                - 1
            )
            end = max(end, start if pending else start + 1)
            pending.append(batch.slice(start, end - start))
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if start < len(batch):
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)


def word_slices(data: bytes | np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, end)`` ranges that cover ``data``.

    Each range ends at the first whitespace after ``size`` bytes, or at the end of the data.
    """
    start = 0
    while match := _SPACE.search(data, start + size):
        yield start, match.start()
        start = match.start()
    yield start, len(data)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
