"""Apply the merge rules of a BPE vocabulary exactly, and validate candidate tokenisations.

A tokenisation is stored *in place*: an array with one entry per byte, holding each token id at its
start offset and ``INSIDE`` elsewhere. This lets a word be re-encoded without shifting the others.
"""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from stayflow.llm.arrays import lengths_to_offsets

INSIDE = -1
_NO_MERGE_RANK = 2**31 - 1


class MergeTable:
    """BPE merge rules as rows of ``(left, right, merged)`` token ids, ordered by rank."""

    def __init__(self, rules: np.ndarray, tokens: int) -> None:
        self._left, self._right, self._merged = rules.T.copy()
        self._pairs = pd.Index(self._left << 32 | self._right)
        ranks = np.arange(len(rules))
        self._made_by = np.full(tokens, -1)
        self._made_by[self._merged] = ranks
        max_part_rank = np.maximum(
            self._made_by[self._left], self._made_by[self._right]
        )
        if (self._made_by[self._merged] != ranks).any() or (
            max_part_rank >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, later than those of its parts"
            )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_MERGE_RANK`` if no rule matches."""
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE would encode the bytes of each pair as exactly that pair.

        A token sequence is the BPE encoding of its bytes if and only if all adjacent pairs are
        compatible. The check undoes each pair's merges in reverse rank order, and fails if the two
        boundary tokens at any step would have merged before the merge that consumed one of them.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pair_idx):
            crosses_boundary = self.rank(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            max_rank = np.maximum(self._made_by[left], self._made_by[right])
            active = ~crosses_boundary & (max_rank >= 0)
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            max_rank = max_rank[active]
            # Equal ranks merge left to right, so a boundary merge only wins ties against the right.
            undo_right = self._made_by[right] == max_rank
            rank_limit = max_rank + undo_right
            left = np.where(undo_right, left, self._right[max_rank])
            right = np.where(undo_right, self._left[max_rank], right)
        return is_compatible

    def merge_words(
        self, tokens: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge a batch of short words in place, applying one merge per word in each pass.

        ``positions`` lists their byte offsets, at which ``tokens`` must hold one token per byte.
        """
        ranks = np.append(
            self.rank(tokens[positions[:-1]], tokens[positions[1:]]), _NO_MERGE_RANK
        )
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE_RANK
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            active = best >> 32 != _NO_MERGE_RANK
            merge_idx = best[active] & 0xFFFFFFFF
            rule = best[active] >> 32
            tokens[positions[merge_idx]], tokens[positions[merge_idx + 1]] = (
                self._merged[rule],
                INSIDE,
            )

            ranks[merge_idx] = _NO_MERGE_RANK
            inner = merge_idx[merge_idx + 2 < offsets[1:][active]]
            ranks[inner] = self.rank(
                tokens[positions[inner]], tokens[positions[inner + 2]]
            )
            inner = merge_idx[merge_idx > offsets[:-1][active]]
            ranks[inner - 1] = self.rank(
                tokens[positions[inner - 1]], tokens[positions[inner]]
            )

            remaining = np.repeat(active, lengths)
            remaining[merge_idx + 1] = False
            positions = positions[remaining]
            ranks = ranks[remaining]
            lengths = lengths[active] - 1

    def merge_long_word(self, tokens: list[int]) -> list[int]:
        """Merge one word using a heap, since one pass per merge would take quadratic time."""
        rules, size = self._rule_of_pair, len(tokens)
        tokens = [*tokens, INSIDE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap: list[tuple[int, int]] = []

        def get_rule(pos: int) -> tuple[int, int] | None:
            return rules.get((tokens[pos], tokens[next_pos[pos]])) if pos >= 0 else None

        def enqueue_merge(pos: int) -> None:
            if rule := get_rule(pos):
                heapq.heappush(heap, (rule[0], pos))

        for pos in range(size):
            enqueue_merge(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if (rule := get_rule(pos)) and rule[0] == rank:
                tokens[pos], tokens[next_pos[pos]] = rule[1], INSIDE
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                enqueue_merge(prev_pos[pos])
                enqueue_merge(pos)
        return tokens[:size]

    @cached_property
    def _rule_of_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = zip(self._left.tolist(), self._right.tolist())
        return dict(zip(pairs, enumerate(self._merged.tolist())))
