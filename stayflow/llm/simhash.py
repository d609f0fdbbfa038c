"""Detect near-duplicate documents with SimHash, using pigeonring filtering to find candidates.

Fingerprints are deduplicated before the search. Buckets that are still oversized are split on
longer keys without losing any pair, and tasks return spanning trees instead of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stayflow.llm.arrays import word_slices
from stayflow.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_small,
    aggregate_salted_groups,
    to_keyed_documents,
    with_salt,
    configure_arrow_batch_size,
    exclude_documents,
)
from stayflow.llm.pigeonring import Ring, find_spanning_edges
from stayflow.operators.components import connected_components
from stayflow.operators.joins import lookup_join
from stayflow.sources.scratch import materialize, materialize_measured

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SLICE_BYTES = 1 << 18
_ENTRIES_PER_TASK = 250_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's smallest id).

    Fingerprints are connected when their Hamming distance is at most ``max_distance``. Texts with
    no words have fingerprint 0 and are matched like any other. ``component_id`` is null only if
    every id in the component is null. Rows are matched on text only, never on a shared id.
    """
    return _with_canonical_document(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        col("id").alias(id_col), "fingerprint", col("keeper.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each component, and any exact copies of that row."""
    rows = _with_canonical_document(docs, shingle_words, max_distance, id_col, text_col)
    is_canonical = struct(*DOCUMENT_KEY) == col("keeper").dropFields("unnamed")
    return exclude_documents(docs, rows.filter(~is_canonical), id_col, text_col)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of the XXH64 hashes of all word shingles, as a signed long."""
    bit_counts = num_shingles = 0
    for words in _iter_word_chunks(text, shingle_words):
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    majority = bit_counts > num_shingles // 2
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same components as all pairs within ``max_distance``.

    Buckets larger than ``bucket_size`` are split further. This affects performance, not results.
    """
    ring = Ring(max_distance)
    distinct, metrics = materialize_measured(
        fingerprints.select("fingerprint").distinct(), rows=F.count("*")
    )
    keys = [
        struct(lit(start).alias("start"), lit(mask).cast("long").alias("mask"))
        for start, mask in ring.keys()
    ]
    entries = distinct.select("fingerprint", inline(array(*keys)))
    # A key cannot be extended once only max_distance bits remain outside its mask.
    max_bucket_size = max(bucket_size, 2**max_distance)
    levels = _iter_bounded_buckets(
        entries, metrics["rows"] * len(keys), ring, max_bucket_size
    )
    return materialize(
        reduce(
            DataFrame.union, (_compare_within_buckets(*level, ring) for level in levels)
        )
    )


def _iter_word_chunks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield chunks of words that overlap so that each shingle falls in exactly one chunk."""
    words: list[bytes] = []
    for start, end in word_slices(text, _SLICE_BYTES):
        if len(words) > shingle_words:
            yield words[:-1]
            words = words[-shingle_words:]
        words += text[start:end].lower().split()
    yield words


def _iter_bounded_buckets(
    entries: DataFrame, count: int, ring: Ring, max_bucket_size: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each level's entries in buckets within the size limit, and an upper bound on their count."""
    while True:
        key = col("fingerprint").bitwiseAND(col("mask"))
        entries = entries.withColumn("bucket", xxhash64("start", "mask", key))
        oversized, metrics = materialize_measured(
            entries.groupBy("bucket", "mask")
            .count()
            .filter(col("count") > max_bucket_size),
            entries=F.sum("count"),
            masks=collect_set("mask"),
        )
        if not metrics["entries"]:
            yield entries, count
            return
        oversized = broadcast_if_small(oversized.select("bucket"))
        yield entries.join(oversized, "bucket", "left_anti"), count

        # The possible masks depend only on the ring and the level, not on the fingerprint count.
        finer_masks = entries.sparkSession.createDataFrame(
            [(mask, ring.finer_masks(mask)) for mask in metrics["masks"]],
            "mask long, finer array<long>",
        )
        entries = (
            materialize(entries.join(oversized, "bucket", "left_semi"))
            .join(broadcast(finer_masks), "mask")
            .select("fingerprint", "start", explode("finer").alias("mask"))
        )
        count = metrics["entries"] * (ring.distance + 1)


def _compare_within_buckets(entries: DataFrame, count: int, ring: Ring) -> DataFrame:
    columns = ["bucket", "start", "fingerprint"]

    def find_edges(partition: pa.Table) -> pa.Table:
        a, b = find_spanning_edges(
            ring, *(partition[name].to_numpy() for name in columns)
        )
        return pa.table({"a": a, "b": b})

    partition_key = pmod(
        "bucket", lit(math.ceil((count or 1) / _ENTRIES_PER_TASK))
    ).alias("lane")
    return (
        entries.select(*columns, partition_key)
        .groupBy("lane")
        .applyInArrow(find_edges, "a long, b long")
    )


def _with_canonical_document(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each document's fingerprint and its component's canonical document as ``keeper``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    configure_arrow_batch_size(docs.sparkSession)
    simhash = fingerprint_udf(col("text").cast("binary")).alias("fingerprint")
    rows = with_salt(
        materialize(
            to_keyed_documents(docs, id_col, text_col).select(*DOCUMENT_KEY, simhash)
        )
    )
    roots = connected_components(link_fingerprints(rows, max_distance)).toDF(
        "fingerprint", "root"
    )

    sort_key = struct(isnull("id").alias("unnamed"), *DOCUMENT_KEY)
    groups = rows.groupBy("fingerprint", "salt").agg(F.min(sort_key).alias("first"))
    groups = lookup_join(groups, roots, ["fingerprint"])
    groups = materialize(groups.withColumn("root", coalesce("root", "fingerprint")))
    canonical_docs = aggregate_salted_groups(
        groups, ["root"], keeper=(F.min, col("first"))
    )
    return lookup_join(
        rows,
        lookup_join(groups, canonical_docs, ["root", "salt"]),
        ["fingerprint", "salt"],
    )
