"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window's anchor, or minimizer, is the minimum hash over its n-grams, where n is a quarter of the
window length (Schleimer et al., "Winnowing", 2003). It depends only on the window's bytes, and
adjacent windows usually share it. A segment is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

import numpy as np

from stayflow.llm.arrays import run_start_mask

# Process windows in chunks that fit in the CPU cache. A segment's windows all come from one chunk.
CHUNK_WINDOWS = 1 << 15
MAX_WINDOW = 1 << 15

_POSITION_MASK = np.uint64(CHUNK_WINDOWS + MAX_WINDOW - 1)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return a ``(5, num_segments)`` array of text index, start, end, anchor and occurrence count.

    The occurrence count is the number of positions in the segment that a window selects as its
    anchor. Every window of every text belongs to exactly one segment.
    """
    chunk_starts = range(0, len(data) - window + 1, CHUNK_WINDOWS)
    chunks = (
        _segment_chunk(data, offsets, window, chunk_start)
        for chunk_start in chunk_starts
    )
    return np.hstack([np.empty((5, 0), np.int64), *chunks])


def _segment_chunk(
    data: np.ndarray, offsets: np.ndarray, window: int, chunk_start: int
) -> np.ndarray:
    ngram_size = max(window // 4, 1)
    hashes = _rolling_hashes(
        data[chunk_start : chunk_start + CHUNK_WINDOWS + window - 1], ngram_size
    )
    indexed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(indexed_hashes, window - ngram_size + 1)

    is_run_start = run_start_mask(minimizers)
    boundaries = np.concatenate((offsets, offsets - window + 1)) - chunk_start
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )
    starts = np.flatnonzero(is_run_start)
    anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
    starts += chunk_start
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    within_text = starts + window <= offsets[text_ids + 1]

    first_runs = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(text_ids) | run_start_mask(within_text)
    )
    ends = np.append(starts[first_runs[1:]], chunk_start + len(minimizers)) + window - 1
    text_starts = offsets[text_ids[first_runs]]
    occurrences = np.diff(first_runs, append=len(starts))
    segments = [
        text_ids[first_runs],
        starts[first_runs] - text_starts,
        ends - text_starts,
        anchors[first_runs],
        occurrences,
    ]
    return np.array(segments)[:, within_text[first_runs]]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for shift in _doubling_shifts(length):
        hashes = (
            hashes[:-shift] * np.uint64(pow(_HASH_MULTIPLIER, shift, 2**64))
            + hashes[shift:]
        )
    return hashes * np.uint64(_HASH_MULTIPLIER)


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    for shift in _doubling_shifts(length):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def _doubling_shifts(length: int) -> list[int]:
    """Return the shifts that grow a one-element span to ``length`` by repeated doubling."""
    return [
        min(1 << level, length - (1 << level))
        for level in range((length - 1).bit_length())
    ]
