"""Test the quality classifier on held-out documents and its components on handcrafted cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, crc32, when

from stayflow.llm import jobs, nbsvm, ngram_features, quality
from stayflow.llm.ngram_features import ngram_indicators
from tests.llm.corpora import (
    collect_row_counts,
    build_edge_case_documents,
    measure_peak_bytes,
    get_executed_plan,
    generate_text,
    create_documents_df,
    build_expected_row_counts,
)


def test_dual_coordinate_descent_maximizes_margin():
    rows = [np.array([0])] * 3
    values = [np.float32([x]) for x in (2, 5, -2)]
    labels = np.array([True, True, False])
    weights, bias = nbsvm.dual_coordinate_descent(
        rows, values, labels, 1, cost=10, tolerance=1e-5
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=1e-4)


def test_log_count_ratios_favor_class_with_higher_feature_frequency():
    rows = [np.array(row) for row in ([0, 2], [0, 2], [0, 2], [1, 2])]
    ratios = nbsvm.log_count_ratios(rows, np.array([True, True, True, False]), 4)
    assert np.sign(ratios).tolist() == [1, -1, 0, 0]


def test_features_are_independent_of_batching():
    texts = [text or "" for _, text in build_edge_case_documents()] + [
        "a b",
        "a b",
        "a",
        "b a",
        "b",
    ]
    features, offsets = ngram_indicators(pa.array(texts))
    for text, text_features in zip(texts, np.split(features, offsets[1:-1])):
        assert ngram_indicators(pa.array([text]))[0].tolist() == text_features.tolist()


@pytest.mark.parametrize("slice_bytes", [1, 9, 200])
def test_features_are_independent_of_slice_size(monkeypatch, slice_bytes):
    rng = random.Random(3)
    fragments = ["go", "go", "Stop", "42", "!?", "é", " ", " ", " ", "\n"]
    texts = pa.array(
        ["".join(rng.choices(fragments, k=count)) for count in (0, 1, 300, 0, 5, 80, 0)]
    )
    expected = ngram_indicators(texts)
    monkeypatch.setattr(ngram_features, "_SLICE_BYTES", slice_bytes)
    assert all(map(np.array_equal, ngram_indicators(texts), expected))


def test_feature_extraction_memory_is_bounded_for_long_text():
    text = pa.array([generate_text(random.Random(5), 10_000) * 100])
    assert measure_peak_bytes(lambda: ngram_indicators(text)) < 30_000_000


def test_held_out_accuracy_on_both_classes(spark, sample):
    scores_df = jobs.quality_scores(spark, sample)
    held_out_df = scores_df.filter("held_out").join(
        jobs.read_table(spark, sample, "labels"), "doc_id"
    )
    positive_rates = dict(
        held_out_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] >= 0.98 and positive_rates[0] <= 0.2
    assert "Exchange" not in get_executed_plan(scores_df)


def test_held_out_labels_do_not_leak_into_training(spark, sample):
    docs_df, labels_df = (
        jobs.read_table(spark, sample, table) for table in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    baseline_model = jobs.train_quality_model(docs_df, labels_df)
    flipped_model = jobs.train_quality_model(
        docs_df, labels_df.withColumn("quality", flipped_label)
    )
    assert (
        np.array_equal(baseline_model.weights, flipped_model.weights)
        and baseline_model.slope == flipped_model.slope
    )


def test_handles_edge_case_documents_and_labels(spark):
    rng = random.Random(8)
    high_quality_docs = [(n, generate_text(rng, 60)) for n in range(40)]
    low_quality_docs = [
        (100 + n, generate_text(rng, 60).replace(" ", "### ")) for n in range(20)
    ]
    label_rows = [(n, 1) for n in range(30)] + [(n, 0) for n in range(100, 115)]
    label_rows += [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 0),
        (12345, 0),
        (900, 1),
        (908, 1),
        (909, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    docs_df = create_documents_df(
        spark, high_quality_docs + low_quality_docs + build_edge_case_documents()
    )
    model = quality.train_classifier(docs_df, labels_df)
    scores = docs_df.select("text", quality.quality_score(model)).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    assert collect_row_counts(
        quality.drop_low_quality(
            create_documents_df(spark, high_quality_docs + low_quality_docs), model
        )
    ) == build_expected_row_counts(high_quality_docs)


def test_scores_default_to_one_half_without_labels(spark):
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train_classifier(create_documents_df(spark, []), labels_df)
    scores_df = create_documents_df(spark, build_edge_case_documents()).select(
        quality.quality_score(model)
    )
    assert set(collect_row_counts(scores_df)) == {(0.5,)}
    assert quality.drop_low_quality(create_documents_df(spark, []), model).count() == 0
