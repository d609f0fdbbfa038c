"""Test suffix arrays against a naive sort, and removed spans against brute-force window counts."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayflow.llm.anchors import split_into_segments
from stayflow.llm.arrays import lengths_to_offsets
from stayflow.llm.substring_dedup import SHARD_BYTES, remove_duplicate_substrings
from stayflow.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.corpora import (
    collect_row_counts,
    build_edge_case_documents,
    generate_text,
    create_documents_df,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9]), max_size=80
).map(b"".join)


def deduplicate_substrings_reference(docs, window):
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        raw[pos : pos + window] for raw in texts for pos in range(len(raw) - window + 1)
    )
    for (doc_id, _), raw in zip(docs, texts):
        duplicate_mask = bytearray(len(raw))
        for pos in range(len(raw) - window + 1):
            if window_counts[raw[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(raw), spans, bytes(
            byte for byte, is_duplicate in zip(raw, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_reference(text, max_lcp):
    data = np.frombuffer(text, np.uint8)
    expected_order = sorted(range(len(text)), key=lambda pos: text[pos:])
    suffixes = [text[pos : pos + max_lcp] for pos in expected_order]
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert build_suffix_array(data).tolist() == expected_order
    assert (
        build_lcp_array(data, build_suffix_array(data), max_lcp).tolist()
        == expected_lcp
    )


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), min_size=1))
def test_merged_runs_are_sorted(runs):
    merged = merge_runs(np.array(run, int).reshape(-1, 1) for run in runs)
    assert merged[:, 0].tolist() == sorted(sum(runs, []))


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES, max_size=5), st.integers(1, 40))
def test_segments_cover_each_window_once_and_duplicates_share_anchor(texts, window):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(t) for t in texts])
    positions, anchors = [], {}
    for text_index, start, end, anchor, _ in split_into_segments(
        data, offsets, window
    ).T.tolist():
        for pos in range(start, end - window + 1):
            positions.append((text_index, pos))
            assert (
                anchors.setdefault(texts[text_index][pos : pos + window], anchor)
                == anchor
            )
    assert positions == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - window + 1)
    ]


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 900])
def test_spans_match_reference_regardless_of_shard_size(spark, shard_bytes):
    rng = random.Random(5)
    full_window = rng.randbytes(100).hex()
    partial_window = rng.randbytes(100).hex()[:199]
    shared_passage = generate_text(rng, 45)
    intra_doc_repeat = generate_text(rng, 60)
    split_text = rng.randbytes(150).hex()
    docs = build_edge_case_documents() + [
        (1, f"<{full_window}>"),
        (2, f"[{full_window}]"),
        (3, f"<{partial_window}>"),
        (4, f"[{partial_window}]"),
        (5, f"{intra_doc_repeat} {generate_text(rng, 40)} {intra_doc_repeat}"),
        (6, "z" * 200),
        (7, "y" * 201),
        (8, split_text),
        (9, split_text[:150]),
        (10, split_text[150:]),
        (11, full_window + shared_passage),
        *(
            (
                20 + n,
                f"{generate_text(rng, 30)} {shared_passage} {generate_text(rng, 30)}",
            )
            for n in range(40)
        ),
    ]
    expected = Counter(deduplicate_substrings_reference(docs, 200))
    assert (
        collect_row_counts(
            remove_duplicate_substrings(
                create_documents_df(spark, docs), shard_bytes=shard_bytes
            )
        )
        == expected
    )
    spans = {row[0]: row[2] for row in expected}
    assert [spans[doc_id] for doc_id in (1, 3, 6, 7, 8)] == [
        ((1, 201),),
        (),
        (),
        ((0, 201),),
        (),
    ]


def test_empty_table(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).count() == 0
