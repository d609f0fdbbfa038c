"""Test that sharding assigns every row, balances bytes, tokens and rows, and colocates duplicates."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stayflow.llm.sharding import assign_shards, pack_bins
from tests.llm.corpora import (
    collect_row_counts,
    build_edge_case_documents,
    generate_text,
    create_documents_df,
)


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_pack_bins_picks_bin_with_most_capacity_for_largest_demand():
    residual = np.array([[1, 0.9, 0.1], [1, 0.1, 0.9]])
    assert pack_bins(np.array([[0, 0.1, 0.5], [0, 0.5, 0.1]]), residual).tolist() == [
        1,
        0,
    ]


def test_pack_bins_avoids_skew_from_many_tiny_texts():
    rng = np.random.default_rng(4)
    sizes = 16 + rng.lognormal(6.5, 1.5, 20_000) * (rng.random(20_000) > 0.1)
    demands = np.column_stack(
        [sizes, sizes * rng.uniform(0.8, 1.2, 20_000), np.ones(20_000)]
    )
    demands /= demands.sum(axis=0) / 40
    shard_ids = pack_bins(demands, np.ones((40, 3)))
    size_range, token_range, row_range = (
        np.ptp(np.bincount(shard_ids, demand)) for demand in demands.T
    )
    assert size_range < 0.002 and token_range < 0.02 and row_range < 0.05


def test_parallel_packing_balances_all_metrics_and_colocates_duplicates(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(5, 200)) for _ in range(1500)]
    texts += [
        generate_text(rng, rng.randint(5, 200)).replace(" ", "") for _ in range(500)
    ]
    texts += texts[:200]
    assignments = assign_shards(
        create_documents_df(spark, enumerate(texts)), 5, task_rows=600
    ).toPandas()
    loads = (
        assignments.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    )
    skew = loads.max() / loads.min()
    assert loads.index.tolist() == list(range(5))
    assert skew["size"] < 1.01 and skew["tokens"] < 1.05 and skew["rows"] < 1.05
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1
    assert_contiguous_slots(assignments)


def test_oversized_duplicate_group_is_split_across_shards(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 40)] * 300 + [
        generate_text(rng, 40) for _ in range(600)
    ]
    assignments = assign_shards(
        create_documents_df(spark, enumerate(texts)), 10
    ).toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert len(assignments) == 900 and sizes.max() < 1.03 * sizes.min()


def test_shard_sizes_stay_balanced_with_many_null_texts(spark):
    rng = random.Random(3)
    texts = [None] * 300 + [generate_text(rng, rng.randint(5, 200)) for _ in range(600)]
    assignments = assign_shards(
        create_documents_df(spark, enumerate(texts)), 10
    ).toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert sizes.max() < 1.03 * sizes.min()


def test_assigns_slot_to_every_edge_case_row(spark):
    assignments_df = assign_shards(
        create_documents_df(spark, build_edge_case_documents()), 40
    )
    encoded = (
        (doc_id, (text or "").encode()) for doc_id, text in build_edge_case_documents()
    )
    expected = Counter(
        (doc_id, len(raw) + 16, len(raw.split()), zlib.crc32(raw))
        for doc_id, raw in encoded
    )
    assert collect_row_counts(assignments_df.drop("shard", "slot")) == expected
    assert_contiguous_slots(assignments_df.toPandas())


def test_empty_table_and_invalid_shard_count(spark):
    assert assign_shards(create_documents_df(spark, []), 3).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(create_documents_df(spark, []), 0)
