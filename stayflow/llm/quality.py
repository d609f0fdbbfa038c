"""Document quality scoring with a naive Bayes SVM (NBSVM) over n-gram features.

The model has a fixed size and is fitted on a bounded sample of labelled documents. Scoring is one
pass over the corpus without a shuffle, and uses only the text column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from stayflow.llm.arrays import rebatch_by_bytes, to_list_array
from stayflow.llm.frames import (
    to_keyed_documents,
    text_or_empty,
    configure_arrow_batch_size,
)
from stayflow.llm.nbsvm import Nbsvm, fit_calibrated
from stayflow.llm.ngram_features import FEATURES, ngram_indicators

MAX_TRAINING_ROWS = 10_000
THRESHOLD = 0.3

_SLICE_BYTES = 1 << 18


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
    cost: float = 1.0,
) -> Nbsvm:
    """Train on at most ``max_rows`` documents with 0/1 labels, sampled by a hash of the id.

    Null ids, null labels and labels without a document are ignored. An id with several labels uses
    the majority label (1 on a tie), and one with several texts uses the first in sort order. If
    there are no labels, every text scores 0.5.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = to_keyed_documents(docs, id_col, text_col)
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("double").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg((avg("label") >= 0.5).alias("label"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(xxhash64("id"))
        .limit(max_rows)
    )

    @arrow_udf("array<int>")
    def extract_features(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_list_array(*indicators)
                for indicators in _iter_ngram_indicators(values)
            ]
        )

    examples = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select("id", "label", extract_features("text").alias("features"))
        .toArrow()
    )
    order = np.argsort(examples["id"].to_numpy())
    rows = [examples["features"][i].values.to_numpy() for i in order]
    return fit_calibrated(
        rows, examples["label"].to_numpy().astype(bool)[order], FEATURES, cost
    )


def quality_score(model: Nbsvm, text_col: str = "text") -> Column:
    """Return the probability of label 1. Null and empty texts are scored as having no n-grams."""

    @arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.probabilities(*indicators)
                    for indicators in _iter_ngram_indicators(values)
                ]
            )
        )

    return score(text_or_empty(text_col))


def drop_low_quality(
    docs: DataFrame, model: Nbsvm, threshold: float = THRESHOLD, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all their columns."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(quality_score(model, text_col) >= threshold)


def _iter_ngram_indicators(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in rebatch_by_bytes(
        [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
    ):
        yield ngram_indicators(batch["text"])
