"""Build per-shard suffix and longest common prefix (LCP) arrays, and merge sorted runs."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np

from stayflow.llm.arrays import run_start_mask

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_FIELD_BITS = 21
MAX_BYTES = (1 << _FIELD_BITS) - 1
_INITIAL_DEPTH = 5
_STRIP = 32


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the positions of all suffixes in sorted order, using Larsson-Sadakane prefix doubling.

    Suffixes with the same first ``depth`` bytes form a group, ranked by its position in the array.
    Each pass sorts only the groups with more than one member, by the rank ``depth`` bytes ahead,
    which doubles the depth.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard may hold at most {MAX_BYTES} bytes")
    suffix_array = np.empty(size, np.int32)
    rank = np.zeros(size + 1, np.int32)
    indices = suffixes = np.arange(size)
    # Include the length to distinguish a short suffix from a longer one that continues with zeros.
    prefixes = (_uint64_windows(data, ">") >> np.uint64(64 - 8 * _INITIAL_DEPTH)).view(
        np.int64
    )
    keys = prefixes << 3 | np.minimum(size - suffixes, _INITIAL_DEPTH)
    depth = _INITIAL_DEPTH
    while len(indices):
        packed = np.sort((keys << _FIELD_BITS | suffixes).view(np.uint64)).view(
            np.int64
        )
        suffix_array[indices] = suffixes = packed & MAX_BYTES
        is_group_start = run_start_mask(packed >> _FIELD_BITS)
        rank[suffixes] = group_ranks = (
            np.maximum.accumulate(indices * is_group_start) + 1
        )

        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << _FIELD_BITS | rank.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``max_lcp`` bytes.

    As in Kasai's algorithm, the LCP at text position ``i`` is at least the LCP at ``i - 1`` minus
    one, so comparison resumes there. The text is split into blocks that are processed in lockstep.
    """
    size = len(data)
    words = _uint64_windows(data, "<")
    predecessor = np.empty(size, np.int32)
    lcp = np.empty(size, np.int32)
    predecessor[suffix_array] = np.append(size, suffix_array)[:-1]
    match_len = np.zeros(size // _STRIP + 1, np.int64)
    for step in range(_STRIP):
        positions = np.arange(step, size, _STRIP)
        prev_positions = predecessor[step::_STRIP]
        limit = np.minimum(size - np.maximum(positions, prev_positions), max_lcp)
        match_len = np.maximum(match_len[: len(positions)] - 1, 0)
        active = np.flatnonzero(match_len < limit)
        while len(active):
            offset = match_len[active]
            diff = (
                words[positions[active] + offset]
                ^ words[prev_positions[active] + offset]
            )
            match_len[active] = offset = (
                offset + np.bitwise_count(~diff & diff - np.uint64(1)) // 8
            )
            active = active[(diff == 0) & (offset < limit[active])]
        lcp[step::_STRIP] = match_len = np.minimum(match_len, limit)
    return lcp[suffix_array]


def merge_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge arrays sorted on their first column, pairwise, using binary search."""
    queue = deque(runs)
    while len(queue) > 1:
        shorter, longer = sorted((queue.popleft(), queue.popleft()), key=len)
        queue.append(
            np.insert(
                longer, np.searchsorted(longer[:, 0], shorter[:, 0]), shorter, axis=0
            )
        )
    return queue.pop()


def _uint64_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))
