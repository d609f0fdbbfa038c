"""Batched byte-level BPE using speculative tokenization and verification.

Each distinct word in the batch is tokenized by greedy longest match. All adjacent pairs of candidate
tokens are then verified in one vectorized pass, and only words with an incompatible pair fall back
to exact merging.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stayflow.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from stayflow.llm.bpe_merges import INSIDE, MergeTable
from stayflow.llm.bpe_words import PreTokenizer

# Speculation nearly always fails for longer words, so they go straight to exact merging.
_LONG_WORD_BYTES = 128
# Exact merging uses about 200 bytes of memory per input byte, so long words are merged in chunks.
_STRETCH_BYTES = 1 << 12


class Codec:
    """Encoder and decoder built from a parsed byte-level ``tokenizer.json``."""

    def __init__(self, spec: Mapping[str, Any]) -> None:
        _validate_byte_level_spec(spec)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self._reserved = {
            t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])
        }
        char_to_byte = _unicode_to_byte_map()
        id_to_bytes = {token_id: text for text, token_id in self._reserved.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(char_to_byte[char] for char in token)
        vocab_size = max(id_to_bytes) + 1

        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        rules = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        )
        self.merges = MergeTable(rules.reshape(-1, 3), vocab_size)
        self._splitter = PreTokenizer(self._reserved)
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(vocab_size)], pa.large_binary()
        )
        self._byte_tokens = np.array(
            [vocab[c] for c in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self._lengths = pc.binary_length(self._spellings).to_numpy()
        self._build_trie()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null, valid UTF-8."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self._splitter.word_offsets(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        tokens = self._encode_words(words.dictionary).take(words.indices)
        first_words = np.searchsorted(word_offsets, text_offsets)
        return to_list_array(tokens.values, tokens.offsets.to_numpy()[first_words])

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._spellings))
        data, token_offsets = flatten_bytes(self._spellings.take(ids[in_vocab]))
        row_offsets = lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        row_offsets -= np.searchsorted(np.flatnonzero(~in_vocab), row_offsets)
        texts = to_binary_array(data, token_offsets[row_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        is_long = np.diff(offsets) > _LONG_WORD_BYTES
        tokens = self._speculate(data, offsets[:-1][~is_long], offsets[1:][~is_long])
        self._merge_exactly(
            tokens, data, offsets, is_long | self._refuted(tokens, offsets)
        )
        for text, token_id in self._reserved.items():
            if (word_idx := words.index(text).as_py()) >= 0:
                tokens[offsets[word_idx] : offsets[word_idx + 1]] = [token_id] + [
                    INSIDE
                ] * (len(text) - 1)
        positions = np.flatnonzero(tokens != INSIDE)
        return to_list_array(
            tokens[positions].astype(np.int32), np.searchsorted(positions, offsets)
        )

    def _speculate(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        tokens = np.full(len(data), INSIDE)
        while len(starts):
            tokens[starts] = longest = self._longest_match(data, starts, ends)
            starts = starts + self._lengths[longest]
            starts, ends = starts[starts < ends], ends[starts < ends]
        return tokens

    def _longest_match(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Find the longest matching token at each position with a vectorized trie traversal."""
        longest = self._byte_tokens[data[positions]]
        active = np.arange(len(positions))
        nodes = np.zeros(len(positions), np.int64)
        while len(active):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions]) + 1
            tokens = self._node_tokens[nodes]
            longest[active[tokens != INSIDE]] = tokens[tokens != INSIDE]
            remaining = np.flatnonzero((nodes > 0) & (positions + 1 < ends))
            active = active[remaining]
            nodes = nodes[remaining]
            positions = positions[remaining] + 1
            ends = ends[remaining]
        return longest

    def _refuted(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words with an adjacent token pair that BPE would not produce."""
        positions = np.flatnonzero(tokens != INSIDE)
        candidates = tokens[positions]
        word_ids = offsets_to_segment_ids(np.searchsorted(positions, offsets))
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        pair_ids, pairs = pd.factorize(
            candidates[pair_starts] << 32 | candidates[pair_starts + 1]
        )
        is_compatible = self.merges.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[
            pair_ids
        ]
        return (
            np.bincount(
                word_ids[pair_starts[~is_compatible]], minlength=len(offsets) - 1
            )
            > 0
        )

    def _merge_exactly(
        self,
        tokens: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
        word_mask: np.ndarray,
    ) -> None:
        lengths = np.diff(offsets)
        short_mask = word_mask & (lengths <= _LONG_WORD_BYTES)
        positions = np.flatnonzero(np.repeat(short_mask, lengths))
        tokens[positions] = self._byte_tokens[data[positions]]
        self.merges.merge_words(tokens, positions, lengths[short_mask])
        for word_idx in np.flatnonzero(word_mask & ~short_mask):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            self._merge_in_stretches(tokens[span], data[span])

    def _merge_in_stretches(self, tokens: np.ndarray, word: np.ndarray) -> None:
        """Encode a long word chunk by chunk, re-merging the trailing tokens with each new chunk.

        The boundary moves back until the token pair across it is compatible, which guarantees an
        exact result.
        """

        @lru_cache(64)
        def merge_chunk(chunk: bytes) -> np.ndarray:
            byte_tokens = self._byte_tokens[np.frombuffer(chunk, np.uint8)]
            return np.array(self.merges.merge_long_word(byte_tokens.tolist()))

        def find_token_start(position: int) -> int:
            while position > 0 and tokens[position] == INSIDE:
                position -= 1
            return max(position, 0)

        for start in range(0, len(word), _STRETCH_BYTES):
            boundary = start
            end = start + _STRETCH_BYTES
            lookback = _STRETCH_BYTES // 64 + 1
            while True:
                boundary = find_token_start(boundary - lookback)
                lookback = 2 * lookback
                tokens[boundary:end] = merge_chunk(word[boundary:end].tobytes())
                left = tokens[[find_token_start(boundary - 1)]]
                right = tokens[[boundary]]
                if boundary == 0 or self.merges.compatible(left, right)[0]:
                    break

    def _build_trie(self) -> None:
        """Build the trie of candidate tokens for longest-match lookup.

        Only tokens whose bytes encode back to the same token are included; pair checks rely on this.
        """
        data, offsets = flatten_bytes(self._spellings)
        merged = np.full(len(data) + 1, INSIDE)
        self._merge_exactly(merged, data, offsets, self._lengths > 0)
        reachable = np.flatnonzero(
            merged[offsets[:-1]] == np.arange(len(self._spellings))
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for token_bytes in self._spellings.take(reachable).to_pylist():
            node = 0
            for byte in token_bytes:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(children))
        self._node_tokens = np.full(len(children) + 1, INSIDE)
        self._node_tokens[terminal_nodes] = reachable


def _unicode_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to the bytes they represent.

    Visible Latin-1 bytes are stored as themselves; the rest use code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _validate_byte_level_spec(spec: Mapping[str, Any]) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in spec.get("added_tokens", [])
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or affixes is supported"
        )
