"""Test exact deduplication against a dict-based reference, and Bloom filter selectivity."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, xxhash64

from stayflow.llm.exact_dedup import (
    FILTER_WORDS,
    drop_duplicates,
    mark_duplicates,
    split_duplicate_candidates,
)
from tests.llm.corpora import (
    collect_row_counts,
    build_edge_case_documents,
    get_executed_plan,
    create_documents_df,
    build_expected_row_counts,
)

# Groups of 16 and 32 would wrap a 4-bit counter around to zero.
DOCS = build_edge_case_documents() + [
    (1000 * size + copy, f"text {size}")
    for size in (1, 2, 3, 15, 16, 17, 32, 600)
    for copy in range(size)
]


def group_ids_by_text() -> dict[str, list]:
    groups = defaultdict(list)
    for doc in sorted(DOCS, key=lambda doc: (doc[0] is not None, doc[0] or 0)):
        groups[doc[1] or ""].append(doc)
    return groups


@pytest.mark.parametrize("filter_words", [FILTER_WORDS, 1])
def test_keeps_max_id_per_text_regardless_of_filter_saturation(spark, filter_words):
    expected = Counter(
        (
            doc_id,
            group[-1][0],
            len(group),
            doc_id == group[-1][0],
            sha256(text.encode()).hexdigest(),
        )
        for text, group in group_ids_by_text().items()
        for doc_id, _ in group
    )
    assert (
        collect_row_counts(
            mark_duplicates(create_documents_df(spark, DOCS), filter_words=filter_words)
        )
        == expected
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    expected = build_expected_row_counts(
        group[-1] for group in group_ids_by_text().values()
    )
    assert (
        collect_row_counts(drop_duplicates(create_documents_df(spark, DOCS)))
        == expected
    )


def test_most_unique_rows_bypass_shuffle(spark):
    df = spark.range(22_000).select((col("id") % 20_000).alias("value"))
    unique_df, candidates_df = split_duplicate_candidates(df, xxhash64("value"))
    assert candidates_df.filter("value < 2000").count() == 4000
    assert unique_df.count() > 0.9 * 18_000
    assert "hashpartitioning" not in get_executed_plan(unique_df)


def test_empty_table(spark):
    assert mark_duplicates(create_documents_df(spark, [])).count() == 0
    assert drop_duplicates(create_documents_df(spark, [])).count() == 0
