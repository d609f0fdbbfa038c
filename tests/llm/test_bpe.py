"""Test BPE encoding and decoding against the tokenizers library."""

import json
import os
import random
import struct
import sys
from collections import Counter
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stayflow.llm import bpe, bpe_codec, jobs
from stayflow.llm.arrays import flatten_bytes
from stayflow.llm.bpe_codec import Codec
from stayflow.llm.bpe_words import PreTokenizer
from tests.llm.corpora import (
    collect_row_counts,
    build_edge_case_documents,
    measure_peak_bytes,
    get_executed_plan,
    create_documents_df,
)

FRAGMENTS = [
    *"'s ' re ll t 'S a aaa é 中文 😀 1 ² ! ==== <|endoftext|> <| |> the ing Hello".split(),
    *[" ", "  ", "\n", "\t", "\r\n", "\0", "\x1c", "\x85", "\xa0", "　", "​", "́"],
    *["0" * 70, "xy" * 100],
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def codec() -> Codec:
    return jobs.load_default_codec()


def test_edge_case_encoding_matches_library(codec, library):
    rng = random.Random(9)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 10))) for _ in range(5000)]
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert codec.decode(encoded).to_pylist() == texts


@pytest.mark.parametrize(("stretch", "length"), [(3, 400), (50, 2000), (4096, 20_000)])
def test_long_word_encoding_matches_library(
    codec, library, monkeypatch, stretch, length
):
    monkeypatch.setattr(bpe_codec, "_STRETCH_BYTES", stretch)
    rng = random.Random(11)
    alphabets = [
        "a",
        "-",
        " ",
        "ab",
        "01",
        "=-*",
        "etaoinshr",
        "é漢字",
        ["the", "ing", "tion", "s"],
    ]
    texts = ["".join(rng.choices(alphabet, k=length + 1)) for alphabet in alphabets]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_encoding_very_long_word_uses_bounded_memory(codec):
    word = pa.array(["a" * 1_000_000])
    assert measure_peak_bytes(lambda: codec.encode(word)) < 50_000_000


def test_pre_tokenizer_matches_library_for_all_unicode_characters(library):
    characters = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    texts = [
        characters[start : start + 4097] for start in range(0, len(characters), 4096)
    ]
    offsets = PreTokenizer().word_offsets(*flatten_bytes(pa.array(texts)))
    words = (
        word
        for text in texts
        for word, _ in library.pre_tokenizer.pre_tokenize_str(text)
    )
    assert np.diff(offsets).tolist() == list(map(len, words))


def test_pair_is_compatible_iff_retokenization_preserves_it(codec, library):
    candidates = (
        "".join(chars) for n in (1, 2, 3, 4) for chars in product("aest", repeat=n)
    )
    tokens = [token for token in candidates if library.token_to_id(token) is not None]
    pairs = list(product(tokens, repeat=2))
    left, right = np.array([list(map(library.token_to_id, pair)) for pair in pairs]).T
    expected = [
        [t.value for t in library.model.tokenize(a + b)] == [a, b] for a, b in pairs
    ]
    assert codec.merges.compatible(left, right).tolist() == expected


def test_decoding_arbitrary_ids_matches_library(codec, library):
    rng = random.Random(10)
    id_lists = [
        rng.choices([*range(256), 50_256, 60_000], k=rng.randint(0, 8))
        for _ in range(2000)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert codec.decode(pa.array(id_lists)).to_pylist() == expected
    assert codec.decode(pa.array([None, [None, 64, -1]])).to_pylist() == ["", "a"]


def test_edge_case_rows_round_trip_without_shuffle(spark, codec, library):
    docs = create_documents_df(spark, build_edge_case_documents())
    expected = [
        (doc_id, text or "", library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in build_edge_case_documents()
    ]
    encoded = bpe.encode(docs, codec)
    assert get_executed_plan(encoded).count("Exchange") == get_executed_plan(
        docs
    ).count("Exchange")
    assert collect_row_counts(encoded) == Counter(
        (doc_id, tuple(ids)) for doc_id, _, ids in expected
    )
    assert collect_row_counts(bpe.decode(encoded, codec)) == Counter(
        (doc_id, text) for doc_id, text, _ in expected
    )

    packed = (
        (doc_id, text.encode(), struct.pack(f"<{len(ids)}I", *ids))
        for doc_id, text, ids in expected
    )
    assert collect_row_counts(jobs.tokenize_with_digests(docs)) == Counter(
        (doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest(), ids)
        for doc_id, text, ids in packed
    )


def test_empty_table(spark, codec):
    assert (
        bpe.decode(bpe.encode(create_documents_df(spark, []), codec), codec).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(library):
    with pytest.raises(ValueError, match="byte-level"):
        Codec({**json.loads(library.to_str()), "normalizer": {"type": "Lowercase"}})
