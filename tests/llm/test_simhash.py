"""Test SimHash fingerprints and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stayflow.llm import simhash
from stayflow.llm.pigeonring import Ring
from stayflow.llm.simhash import find_near_duplicates, link_fingerprints
from tests.llm.corpora import (
    collect_row_counts,
    build_edge_case_documents,
    measure_peak_bytes,
    generate_text,
    create_documents_df,
)

UINT64_MASK = 2**64 - 1


def compute_simhash_reference(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    value = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints):
    return (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= 3
    )


@pytest.mark.parametrize("slice_bytes", [1, 7, 100])
def test_fingerprint_is_independent_of_slice_size(monkeypatch, slice_bytes):
    monkeypatch.setattr(simhash, "_SLICE_BYTES", slice_bytes)
    short_texts = ["  A  ", "a   b ", "a b c", "a b c     ", "a b c d", "a a a a a b"]
    for text in [
        *short_texts,
        *(text or "" for _, text in build_edge_case_documents()),
    ]:
        assert simhash.fingerprint(text.encode()) == compute_simhash_reference(text)


def test_fingerprint_memory_is_bounded_for_long_text():
    text = generate_text(random.Random(5), 10_000).encode() * 60
    assert measure_peak_bytes(lambda: simhash.fingerprint(text)) < 15_000_000


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_ring_accepts_exactly_the_pairs_within_hamming_distance(distance):
    bit_combinations = (
        bits for count in range(distance + 2) for bits in combinations(range(64), count)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    ring = Ring(distance)
    accepted = np.zeros(len(differences), bool)
    for start, mask in ring.keys():
        candidates = np.flatnonzero(differences & np.uint64(mask & UINT64_MASK) == 0)
        accepted[
            candidates[
                ring.close(differences[candidates], np.full(len(candidates), start))
            ]
        ] = True
    assert (accepted == (np.bitwise_count(differences) <= distance)).all()


def test_pair_pruned_by_chain_threshold_is_found_from_another_start():
    sixth_segment_diffs = np.array([0b111 << 40] * 2, np.uint64)
    assert Ring(3).close(sixth_segment_diffs, np.array([0, 6])).tolist() == [1]


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(6)
    base_fingerprint = -rng.getrandbits(62)
    bit_flips = (rng.sample(range(63), rng.randint(2, 4)) for _ in range(300))
    nodes = [base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    fingerprints_df = spark.createDataFrame(
        [(node,) for node in nodes], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, bucket_size=20).collect()
    expected = find_connected_components(nodes, find_near_duplicate_pairs(nodes))
    assert find_connected_components(nodes, edges) == expected
    assert 10 < len(set(expected.values())) < 250


def test_components_match_all_pairs_reference(spark):
    rng = random.Random(7)
    words, docs = generate_text(rng, 400).split(), build_edge_case_documents()
    for i in range(40):
        words[rng.randrange(400)] = generate_text(rng, 1)
        docs.append((100 - i, " ".join(words)))
    docs += [(200, "Two Words"), (201, "two\n\nwords ")]
    fingerprints = [(doc_id, compute_simhash_reference(text)) for doc_id, text in docs]
    nodes = [value for _, value in fingerprints]
    components = find_connected_components(nodes, find_near_duplicate_pairs(nodes))
    expected = Counter(
        (
            doc_id,
            value,
            min(
                (
                    m
                    for m, v in fingerprints
                    if m is not None and v in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )
    assert (
        collect_row_counts(find_near_duplicates(create_documents_df(spark, docs)))
        == expected
    )
    assert max(map(len, components.values())) > 3


def test_empty_table(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0
