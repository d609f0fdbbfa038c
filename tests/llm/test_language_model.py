"""Test sampling against the Chinese restaurant process, and scoring on counts and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stayflow.llm.language_model import score_documents
from stayflow.llm.packing import pack_arrays, unpack_arrays
from stayflow.llm.seating import MAX_EXACT_CUSTOMERS, PitmanYorParams
from tests.llm.corpora import build_edge_case_documents, create_documents_df


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def compute_table_count_distribution(customers, discount, rate):
    """Compute the exact probability of each table count by adding one customer at a time."""
    weights = np.array([1.0])
    for num_seated in range(1, customers):
        existing_table_weights = weights * (
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        weights = np.append(existing_table_weights, 0) + np.append(0, weights * rate)
        weights /= weights.sum()
    return weights


@pytest.mark.parametrize(
    "customers", [2, 7, MAX_EXACT_CUSTOMERS, MAX_EXACT_CUSTOMERS + 1, 3000]
)
@pytest.mark.parametrize("rate", [0.002, 0.05, 0.5, 30.0])
def test_table_counts_follow_chinese_restaurant_process(customers, rate):
    expected_probs = compute_table_count_distribution(customers, 0.8, rate)
    num_samples = 8000
    table_counts = PitmanYorParams(0.8, 1.0).draw_tables(
        np.full(num_samples, customers),
        np.full(num_samples, math.log(rate)),
        np.random.default_rng(0),
    )
    observed_probs = np.bincount(table_counts - 1, minlength=customers) / num_samples
    tolerance = 0.02 if customers <= MAX_EXACT_CUSTOMERS else 0.06
    assert np.abs(np.cumsum(observed_probs - expected_probs)).max() < tolerance


def test_packing_round_trip_preserves_dtypes_and_values():
    arrays = {
        "small": np.array([0, 300]),
        "hashes": np.array([2**64 - 1], np.uint64),
        "flags": np.array([True, False]),
        "none": np.empty(0, np.float32),
    }
    for name, values in vars(unpack_arrays(pack_arrays(**arrays))).items():
        assert (
            values.dtype == arrays[name].dtype
            and values.tolist() == arrays[name].tolist()
        )


@pytest.mark.parametrize("fan_out", [256, 4], ids=["one grid", "three grids"])
def test_counts_are_exact_and_word_order_is_learned(spark, fan_out):
    rng = random.Random(11)

    def sample_markov_chain():
        steps = np.cumsum([rng.randrange(40), *rng.choices((1, 2), k=60)])
        return [f"W{step % 40}" for step in steps]

    held_out_words = sample_markov_chain()
    docs = build_edge_case_documents() + [
        (doc_id, " ".join(sample_markov_chain())) for doc_id in range(200)
    ]
    docs += [
        (-1, " ".join(held_out_words)),
        (-2, " ".join(reversed(held_out_words))),
        (-3, "never seen"),
    ]
    partition_options = {"task_tokens": 1500, "fan_out": fan_out}
    scored_rows = score_documents(
        create_documents_df(spark, docs), col("doc_id") >= 0, **partition_options
    ).collect()

    train_texts = [text for doc_id, text in docs if doc_id is not None and doc_id >= 0]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = Counter(
        (
            doc_id,
            doc_id is not None and doc_id >= 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            round(
                sum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                ),
                5,
            ),
        )
        for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in docs)
    )
    assert (
        Counter((*row[:5], round(row.base_score, 5)) for row in scored_rows) == expected
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    # Each word has two equally likely successors, so a perfect model has a perplexity near 2.
    perplexity = {row.doc_id: row.perplexity for row in scored_rows}
    assert 2 < perplexity[-1] < 2.6 and perplexity[-2] > 100


def test_scores_match_closed_form_without_repeated_tokens(spark):
    params = PitmanYorParams(discount=0.5, strength=1.0)
    docs_df = create_documents_df(spark, [(1, "a b"), (2, "b z")])
    scored_df = score_documents(
        docs_df, col("doc_id") == 1, params, params, burn_in=0, samples=2
    )
    # Without repeated tokens, only one seating is possible: the parent has three tables with one
    # customer each. Its remaining probability mass is split across a, b, end-of-text and unknown.
    p_unknown = (1 + 0.5 * 3) / 4 / (1 + 3)
    p_known = 0.5 / (1 + 3) + p_unknown
    p_seen_bigram = (0.5 + 1.5 * p_known) / 2
    backoff_weight = 1.5 / 2
    expected = {
        1: p_seen_bigram**3,
        2: backoff_weight * p_known * backoff_weight * p_unknown * p_known,
    }
    assert {
        row.doc_id: 10**row.score for row in scored_df.collect()
    } == pytest.approx(expected)


def test_empty_training_set_and_empty_table(spark):
    options = {"learn_from": lit(False), "burn_in": 0, "samples": 1}
    scored_df = score_documents(create_documents_df(spark, [(1, "a b")]), **options)
    assert tuple(scored_df.first()) == (1, False, 3, 0, 0, 0.0, 0.0, 1.0)
    assert score_documents(create_documents_df(spark, []), **options).count() == 0
