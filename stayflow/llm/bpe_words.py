r"""Pre-tokenize UTF-8 texts into words for byte-level BPE.

Word boundaries match the standard pattern, and are computed per batch with vectorised operations::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayflow.llm.arrays import run_start_mask

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Arrow's Unicode tables match the tokenizers library; Python's own lack the newest letters.
_CHAR_CLASS_PREDICATES = {
    _LETTER: pc.utf8_is_alpha,
    _NUMBER: pc.utf8_is_numeric,
    _SPACE: pc.utf8_is_space,
}
# ASCII information separators, which Arrow treats as whitespace but the pattern does not.
_SEPARATORS = slice(0x1C, 0x20)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Split texts into words, treating each of the ``special_tokens`` as a standalone word."""

    def __init__(self, special_tokens: Iterable[bytes] = ()) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._reserved = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
        char_array = pa.array(list(all_chars.encode(errors="replace").decode()))
        for char_class, predicate in _CHAR_CLASS_PREDICATES.items():
            self._kinds[np.asarray(predicate(char_array))] = char_class
        self._kinds[_SEPARATORS] = _OTHER

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return each word's start offset and the final end offset. Words never span texts."""
        special_spans = [
            match.span()
            for start, end in pairwise(text_offsets.tolist())
            for match in self._reserved.finditer(data.data, start, end)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[
            np.array(special_spans, int)
        ] = True

        classes = self._kind_of_bytes(data)
        is_word_start = np.append(run_start_mask(classes), True) | is_hard_boundary
        _detach_last_spaces(data, classes, is_hard_boundary, is_word_start)
        _join_contractions(data, is_hard_boundary, is_word_start)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return np.flatnonzero(is_word_start)

    def _kind_of_bytes(self, data: np.ndarray) -> np.ndarray:
        classes = self._kinds[data]
        is_non_ascii = data >= 0x80
        non_ascii = data[is_non_ascii]
        code_points = np.frombuffer(
            non_ascii.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[is_non_ascii] = self._kinds[code_points][
            np.cumsum(~_is_continuation_byte(non_ascii)) - 1
        ]
        return classes


def _detach_last_spaces(
    data: np.ndarray,
    classes: np.ndarray,
    is_hard_boundary: np.ndarray,
    is_word_start: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; a plain space joins that word."""
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
    )
    is_word_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation := _is_continuation_byte(data[last_space])).any():
        last_space -= is_continuation
    is_word_start[last_space] = True


def _join_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80
