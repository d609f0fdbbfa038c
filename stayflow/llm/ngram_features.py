"""Hashed n-gram indicator features for whole texts, computed in batches.

A token is a run of letters and digits, or a run of symbols; case is preserved. Features include
n-grams of both tokens and token *shapes*, so all-caps text, symbol noise and repeated words are
detected even when the words appear in no labelled document.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stayflow.llm.arrays import (
    flatten_bytes,
    offsets_to_segment_ids,
    run_start_mask,
    word_slices,
)

FEATURE_BITS = 21
FEATURES = 1 << FEATURE_BITS
TOKEN_ORDERS = (1, 2)
SHAPE_ORDERS = (3, 6)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE, _SYMBOL, _LOWER, _UPPER, _DIGIT = range(5)
_REPEAT_MARKER = 255
_SLICE_BYTES = 1 << 19

# Parallel arrays holding each token's hash, shape and text index.
Tokens = tuple[np.ndarray, np.ndarray, np.ndarray]


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.full(256, _SYMBOL, np.uint8)
    byte_classes[128:] = _LOWER
    for byte_class, characters in (
        (_SPACE, string.whitespace),
        (_LOWER, string.ascii_lowercase),
        (_UPPER, string.ascii_uppercase),
        (_DIGIT, string.digits),
    ):
        byte_classes[list(characters.encode())] = byte_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as one flat array, plus per-text offsets."""
    keys = np.empty(0, np.int64)
    for hashes, shapes, text_ids in _iter_token_chunks(*flatten_bytes(texts)):
        chunk_keys = [
            *(_ngrams(hashes, text_ids, order) for order in TOKEN_ORDERS),
            *(_ngrams(shapes, text_ids, order) for order in SHAPE_ORDERS),
        ]
        keys = np.sort(np.concatenate([keys, *chunk_keys]))
        keys = keys[run_start_mask(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (keys & (FEATURES - 1)).astype(np.int32), offsets


def _iter_token_chunks(data: np.ndarray, offsets: np.ndarray) -> Iterator[Tokens]:
    """Yield tokens in overlapping chunks so that no n-gram is lost at a chunk boundary."""
    overlap = max(*TOKEN_ORDERS, *SHAPE_ORDERS)
    overlap_tokens = [np.empty(0, dtype) for dtype in (np.uint64, np.uint64, np.int64)]
    for start, end in word_slices(data, _SLICE_BYTES):
        new_tokens = _tokenize(data[start:end], np.clip(offsets, start, end) - start)
        hashes, shapes, text_ids = map(np.concatenate, zip(overlap_tokens, new_tokens))
        # Looking two tokens back detects repeated words with or without a symbol between them.
        shapes[2:][
            (hashes[2:] == hashes[:-2]) & (text_ids[2:] == text_ids[:-2])
        ] = _REPEAT_MARKER
        yield hashes, shapes, text_ids
        overlap_tokens = [values[-overlap:] for values in (hashes, shapes, text_ids)]


def _tokenize(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.append(run_start_mask(np.minimum(byte_classes, _LOWER)), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_token = byte_classes[bounds[:-1]] != _SPACE
    starts = bounds[:-1][is_token]
    ends = bounds[1:][is_token]

    # One polynomial hash spans all bytes; the inverse power shifts each token's hash to offset 0.
    sums = np.add.reduceat(data * _powers(_HASH_MULTIPLIER, len(data)), bounds[:-1])[
        is_token
    ]
    hashes = sums * _powers(pow(_HASH_MULTIPLIER, -1, 2**64), len(data))[starts]

    text_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))
    shapes = (byte_classes[starts] * 8 + byte_classes[ends - 1]).astype(np.uint64)
    return hashes, shapes, text_ids


def _ngrams(items: np.ndarray, text_ids: np.ndarray, order: int) -> np.ndarray:
    """Return a bit-packed (text index, feature index) key for each n-gram within a single text."""
    count = max(len(items) - order + 1, 0)
    hashes = np.full(count, order, np.uint64)
    for shift in range(order):
        hashes = (hashes + items[shift : shift + count]) * np.uint64(_HASH_MULTIPLIER)
    features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    return (text_ids[:count] << FEATURE_BITS | features)[
        text_ids[:count] == text_ids[order - 1 :]
    ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
