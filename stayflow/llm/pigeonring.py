"""The pigeonring principle for 64-bit fingerprints (Qin and Xiao, 2018).

Split the bits into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``k``
bits, there is a segment from which *every* chain of ``n`` consecutive segments differs in at most
``n * k / m`` bits. The first thresholds are 0 or 1, so they can be turned into equality keys; the
later ones prune the candidates that share a key.
"""

from __future__ import annotations

from itertools import accumulate, count

import numpy as np

_BITS = 64


class Ring:
    """Segment masks and chain thresholds for a given maximum Hamming distance."""

    def __init__(self, distance: int) -> None:
        if not 0 <= distance < _BITS // 2:
            raise ValueError(f"distance must be between 0 and {_BITS // 2 - 1}")
        self.distance = distance
        num_segments = 2 * (distance + 1)
        segments = _partition_bit_masks(list(range(_BITS)), num_segments)
        self._turns = [
            segments[start:] + segments[:start] for start in range(num_segments)
        ]
        self._budgets = [
            length * distance // num_segments for length in range(1, num_segments)
        ]
        self._chains = np.array(
            [list(accumulate(rotation)) for rotation in self._turns], np.uint64
        ).T

    def keys(self) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` blocking keys.

        A pair within the chain thresholds from ``start`` matches on at least one of its masks.
        """
        num_exact = self._budgets.count(0)
        num_one_bit = self._budgets.count(1)
        return [
            (
                start,
                _to_signed_int64(
                    sum(rotation[: num_exact + num_one_bit]) - excluded_segment
                ),
            )
            for start, rotation in enumerate(self._turns)
            for excluded_segment in rotation[num_exact : num_exact + num_one_bit] or [0]
        ]

    def finer_masks(self, mask: int) -> list[int]:
        """Return longer masks such that any near-duplicate pair matching ``mask`` matches one."""
        unmasked_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
        return [
            _to_signed_int64(mask | part)
            for part in _partition_bit_masks(unmasked_bits, self.distance + 1)
        ]

    def close(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return indices of XORed pairs within every chain threshold and the maximum distance."""
        candidates = np.arange(len(differences))
        for chain, threshold in zip(self._chains, self._budgets):
            # Chains with a zero threshold are part of the key, so they already match.
            if threshold:
                candidates = candidates[
                    np.bitwise_count(
                        differences[candidates] & chain[starts[candidates]]
                    )
                    <= threshold
                ]
        return candidates[np.bitwise_count(differences[candidates]) <= self.distance]


def find_spanning_edges(
    ring: Ring, buckets: np.ndarray, starts: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges spanning the connected components of near-duplicates that share a bucket.

    Each fingerprint gets at most one edge, which points to its component's root.
    """
    order = np.argsort(buckets)
    buckets = buckets[order]
    starts = starts[order]
    bits = fingerprints[order].view(np.uint64)
    nodes, node_ids = np.unique(fingerprints[order], return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(buckets))
    for offset in count(1):
        left = left[left + offset < len(buckets)]
        left = left[buckets[left] == buckets[left + offset]]
        if not len(left):
            break
        matched = left[ring.close(bits[left] ^ bits[left + offset], starts[left])]
        _union_pairs(roots, node_ids[matched], node_ids[matched + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each pair in place, with full path compression."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _partition_bit_masks(bits: list[int], num_parts: int) -> list[int]:
    bounds = [len(bits) * part // num_parts for part in range(num_parts + 1)]
    return [
        sum(1 << bit for bit in bits[low:high]) for low, high in zip(bounds, bounds[1:])
    ]


def _to_signed_int64(mask: int) -> int:
    return (mask + 2 ** (_BITS - 1)) % 2**_BITS - 2 ** (_BITS - 1)
