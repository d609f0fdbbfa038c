"""Pipeline that turns raw documents into clean, tokenised training data.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
checkpoint directory, so losing an executor does not trigger recomputation of earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.llm import decontamination, exact_dedup, jobs, quality, simhash
from stayflow.sources.scratch import release_materialized, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    model = jobs.train_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one document per cluster of SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with any ``benchmark`` item."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and record a digest of the decoded text."""
    return jobs.tokenize_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = stage_output
    return docs
