"""Test phrase and proximity matching against a brute-force reference implementation."""

import random
import re
from collections import Counter

from stayflow.llm.decontamination import (
    build_index,
    find_contamination,
    find_phrases,
    build_phrase_windows,
)
from tests.llm.corpora import (
    collect_row_counts,
    build_edge_case_documents,
    generate_text,
    create_documents_df,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination_reference(docs, items, window=10):
    item_ids_by_phrase = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_phrase.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in docs:
        words = split_words(text)
        matched_positions = set()
        matched_items = set()
        for length in {len(phrase) for phrase in item_ids_by_phrase}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_phrase.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_items.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        yield doc_id, len(words), len(matched_positions), tuple(sorted(matched_items))


def test_contamination_matches_reference(spark):
    rng = random.Random(4)
    long_item = generate_text(rng, 30)
    null_id_item = generate_text(rng, 14)
    duplicate_row_text = dict(build_edge_case_documents())[908]
    items = [
        (9, long_item),
        (10, long_item),
        (11, "École Normale"),
        (12, "solitary"),
        (13, "la " * 12),
        (14, None),
        (15, "... !"),
        (None, null_id_item),
        (16, duplicate_row_text[:120]),
        (16, duplicate_row_text[:120]),
        (17, "x y x y y x x y x y x"),
    ]
    words = long_item.split()
    docs = build_edge_case_documents() + [
        (1, f"{generate_text(rng, 20)} {long_item} {generate_text(rng, 5)}"),
        (2, ",\n_".join(words[3:13]).encode().upper().decode()),
        (3, " ".join(words[3:12])),
        (4, " ".join([*words[:12], "break", *words[12:]])),
        (5, "ÉCOLE normale, école normale"),
        (6, "solitary solitary unsolitary"),
        (7, "la " * 25),
        (8, "la " * 9),
        (None, null_id_item),
        (1, generate_text(rng, 9)),
        *((20 + n, " ".join(rng.choices("xy", k=400))) for n in range(20)),
    ]
    actual = find_contamination(
        create_documents_df(spark, docs), create_documents_df(spark, items, "item_id")
    )
    expected = Counter(find_contamination_reference(docs, items))
    assert collect_row_counts(actual) == expected
    assert {(2, 10, 10, ("10", "9")), (3, 9, 0, ()), (5, 4, 2, ("11",))} <= set(
        expected
    )


def test_proximity_search_on_full_index_allows_one_inserted_word(spark):
    docs = [
        (1, "so the quick zebra jumps high"),
        (2, "the quick zebra never jumps high"),
        (3, "the quick zebra hardly ever really jumps high"),
        (4, "the quick jumps high"),
    ]
    postings = build_index(create_documents_df(spark, docs))
    phrases = build_phrase_windows(
        create_documents_df(spark, [(0, "the quick zebra jumps high")], "item_id")
    )
    matches = find_phrases(postings, phrases, slop=1).select("id", "first", "last")
    assert collect_row_counts(matches) == Counter([(1, 1, 5), (2, 0, 5)])


def test_empty_tables(spark):
    docs, empty_docs = [(1, "two words")], []
    actual = find_contamination(
        create_documents_df(spark, docs),
        create_documents_df(spark, empty_docs, "item_id"),
    )
    assert collect_row_counts(actual) == Counter([(1, 2, 0, ())])
    assert (
        find_contamination(
            create_documents_df(spark, empty_docs),
            create_documents_df(spark, docs, "item_id"),
        ).count()
        == 0
    )
