"""Jobs that run each corpus operator on a full table and summarise the result for auditing.

``source`` is a directory of Parquet tables: ``documents``, ``benchmark``, ``labels`` and ``pages``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from stayflow.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_model,
    pii,
    quality,
    sharding,
    simhash,
    substring_dedup,
    warc,
)
from stayflow.llm.bpe_codec import Codec
from stayflow.llm.frames import assign_fold, get_column_type
from stayflow.llm.nbsvm import Nbsvm
from stayflow.sources.scratch import scratch_folder

NUM_SHARDS = 40
TOKENIZER_FILE = "byte_bpe_50k.json"

# Each model holds out one of the five folds from training, for evaluation.
QUALITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def load_default_codec() -> Codec:
    """Load the tokenizer from the directory set in the ``TOKENIZER_DIR`` environment variable."""
    return bpe.load_codec(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> Nbsvm:
    """Train the quality classifier, excluding its test fold."""
    return quality.train_classifier(
        docs, labels.filter(assign_fold("doc_id") != QUALITY_TEST_FOLD)
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    detections = pii.detect_pii(read_table(spark, source, "documents"))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination = decontamination.find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report the bytes removed per document by substring deduplication (200-byte minimum)."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        read_table(spark, source, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical document with identical text."""
    return exact_dedup.mark_duplicates(read_table(spark, source, "documents"))


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a shard and slot, approximately balancing shards by byte size."""
    return sharding.assign_shards(
        read_table(spark, source, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 3."""
    return simhash.find_near_duplicates(read_table(spark, source, "documents")).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being high quality, and apply the keep threshold."""
    docs = read_table(spark, source, "documents")
    model = train_quality_model(docs, read_table(spark, source, "labels"))
    return docs.select(
        "doc_id",
        assign_fold("doc_id").eqNullSafe(QUALITY_TEST_FOLD).alias("held_out"),
        quality.quality_score(model).alias("score"),
    ).withColumn("predicted", (col("score") >= quality.THRESHOLD).cast("int"))


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the record metadata."""
    pages = read_table(spark, source, "pages")
    archive_dir = scratch_folder(spark, "archives")
    archive_dir.remove_at_exit()
    warc.write_warc(pages, archive_dir.uri())
    id_type = get_column_type(pages, "page_id")
    return warc.read_warc(spark, archive_dir.uri()).select(
        col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast(id_type),
    )


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_with_digests(read_table(spark, source, "documents")).drop("tokens")


def tokenize_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's packed ``tokens``, token count, and id and decoded-text digests."""
    return bpe.round_trip(docs, load_default_codec()).select(
        "doc_id",
        (length("tokens") / 4).cast("long").alias("n_tokens"),
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "tokens",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability and perplexity, training without the test fold."""
    is_held_out = assign_fold("doc_id").eqNullSafe(LANGUAGE_MODEL_TEST_FOLD)
    scored = language_model.score_documents(
        read_table(spark, source, "documents"), ~is_held_out
    )
    return scored.withColumn("learned", ~col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


JOBS = (
    personal_data,
    benchmark_overlap,
    repeated_passages,
    exact_duplicates,
    balanced_shards,
    near_duplicates,
    quality_scores,
    archived_pages,
    token_round_trip,
    language_model_scores,
)
