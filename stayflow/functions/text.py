"""Sentence and word tokenization for review text of any script and length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
    xxhash64,
)

# Each Han character or symbol (e.g. an emoji) is its own token; other tokens are alphanumeric runs.
_WORD = r"[\p{IsHan}\p{So}]|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"
_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}\p{So}]+"
_SENTENCE_END = r"[.!?;\n。！？]+\s*"


def has_text(text: Column) -> Column:
    """Check whether the text is non-empty after trimming spaces."""
    return trim(text) != ""


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving order."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def fingerprint(text: Column) -> Column:
    """Hash text, ignoring case, whitespace and punctuation; null if it contains no tokens."""
    normalized_text = regexp_replace(lower(text), _WORD_SEPARATOR, "")
    return when(text.rlike(_WORD), xxhash64(normalized_text))


def split_sentences(text: Column) -> Column:
    """Split text into non-empty sentences, stripping terminal punctuation."""
    return array_remove(split(text, _SENTENCE_END), "")
