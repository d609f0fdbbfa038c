"""Exact substring deduplication across a corpus, using suffix arrays.

1. ``anchors`` splits texts into segments. A segment whose anchor occurs only once in the corpus
   cannot contain a duplicate window and is filtered out. Identical segments are deduplicated and
   counted.
2. Segments are partitioned into shards by anchor. Each shard builds its suffix array and longest
   common prefix (LCP) array to group identical windows.
3. An anchor's segments may span several shards, and frequent anchors are deliberately spread out.
   Shards sort those window groups by a 128-bit digest, and the sorted runs are range-partitioned
   and merged by binary search.
4. Duplicate windows are joined back to their documents and removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    inline,
    length,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from stayflow.llm.anchors import MAX_WINDOW, split_into_segments
from stayflow.llm.arrays import (
    rebatch_by_bytes,
    flatten_bytes,
    to_list_array,
    offsets_to_segment_ids,
    run_start_mask,
)
from stayflow.llm.frames import (
    DOCUMENT_KEY,
    frugal_steps,
    to_keyed_documents,
    get_column_type,
)
from stayflow.llm.suffix_array import (
    MAX_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from stayflow.operators.joins import lookup_join
from stayflow.sources.scratch import (
    release_materialized,
    materialize,
    materialize_measured,
)

WINDOW_BYTES = 200
SHARD_BYTES = 1 << 19

_BYTES_PER_TASK = 16 << 20
_SLICE_BYTES = 1 << 20
_MERGED_WINDOWS = 1_000_000
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's id, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    A byte is removed if it falls in a ``window``-byte substring that also occurs elsewhere, in the
    same text or another. Every occurrence is removed, including the first. Spans are maximal,
    end-exclusive UTF-8 byte ranges and may split a character. Nothing is removed from texts that
    are null, empty or shorter than ``window``. Repeated rows count as duplicates of each other.
    ``shard_bytes`` affects performance, not results.
    """
    if not (1 <= window <= MAX_WINDOW and 1 <= shard_bytes <= MAX_BYTES):
        raise ValueError(
            f"window may be 1 to {MAX_WINDOW} bytes, and a shard 1 to {MAX_BYTES}"
        )
    texts = to_keyed_documents(docs, id_col, text_col).select(
        *DOCUMENT_KEY, col("text").cast("binary")
    )
    id_type = get_column_type(texts, "id")
    with frugal_steps(docs.sparkSession):
        segments, metrics = _find_candidate_segments(
            texts, window, spread_above=shard_bytes // 8
        )
        duplicate_spans = _find_duplicate_spans(segments, metrics, window, shard_bytes)
        span = struct(
            *((col("start") + col(bound)).alias(bound) for bound in ("low", "high"))
        )
        spans_by_doc = materialize(
            lookup_join(segments, duplicate_spans, ["digest"], "inner")
            .groupBy(*DOCUMENT_KEY)
            .agg(sort_array(collect_set(span)).alias("covered"))
        )
    release_materialized(segments)
    release_materialized(duplicate_spans)
    schema = f"id {id_type}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"
    deduplicated = lookup_join(texts, spans_by_doc, DOCUMENT_KEY).mapInArrow(
        _remove_spans, schema
    )
    return deduplicated.withColumnRenamed("id", id_col)


def _find_candidate_segments(
    texts: DataFrame, window: int, spread_above: int
) -> tuple[DataFrame, dict]:
    """Return the segments whose anchor occurs more than once, with their content, and size totals."""

    @arrow_udf("array<struct<start:int,end:int,anchor:long,occurrences:int>>")
    def segment_udf(values: pa.Array) -> pa.Array:
        doc_indices, start, end, anchor, occurrences = split_into_segments(
            *flatten_bytes(values), window
        )
        fields = [np.int32(start), np.int32(end), anchor.copy(), np.int32(occurrences)]
        structs = pa.StructArray.from_arrays(
            fields, ["start", "end", "anchor", "occurrences"]
        )
        return to_list_array(
            structs, np.searchsorted(doc_indices, np.arange(len(values) + 1))
        )

    segments_by_doc = materialize(
        texts.select(*DOCUMENT_KEY, segment_udf("text").alias("pieces"))
    )
    segments = segments_by_doc.select(*DOCUMENT_KEY, inline("pieces"))
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("seen"),
            F.sum(col("end") - col("start")).alias("size"),
        )
        .filter(col("seen") > 1)
        .select("anchor", (col("size") > spread_above).alias("spread"))
    )
    candidates = materialize(
        lookup_join(segments, shared_anchors, ["anchor"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "end", "anchor", "spread")).alias("pieces"))
    )
    release_materialized(segments_by_doc)
    schema = f"""id {get_column_type(texts, "id")}, variant long, start int, end int, anchor long,
        spread boolean, content binary, digest binary"""
    size = length("content")
    result = materialize_measured(
        lookup_join(texts, candidates, DOCUMENT_KEY, "inner").mapInArrow(
            _extract_segments, schema
        ),
        bytes=F.sum(size),
        spread_windows=F.sum(when(col("spread"), size - window + 1)),
    )
    release_materialized(candidates)
    return result


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
        data, offsets = flatten_bytes(docs["text"])
        doc_indices = docs["pieces"].value_parent_indices().to_numpy()
        segments = pa.RecordBatch.from_struct_array(docs["pieces"].flatten())
        starts, ends = (
            offsets[doc_indices] + segments[bound].to_numpy()
            for bound in ("start", "end")
        )
        contents = [
            data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                **{name: docs[name].take(doc_indices) for name in DOCUMENT_KEY},
                **dict(zip(segments.column_names, segments.columns)),
                "content": pa.array(contents, pa.binary()),
                "digest": pa.array(map(xxh3_128_digest, contents), pa.binary()),
            }
        )


def _find_duplicate_spans(
    segments: DataFrame, metrics: dict, window: int, shard_bytes: int
) -> DataFrame:
    """Return the duplicate ``low:high`` spans of each distinct segment, keyed by ``digest``."""
    num_tasks = math.ceil((metrics["bytes"] or 1) / _BYTES_PER_TASK)
    num_ranges = max(
        num_tasks, math.ceil((metrics["spread_windows"] or 0) / _MERGED_WINDOWS)
    )
    partition_key = when(col("spread"), xxhash64("content")).otherwise(col("anchor"))
    shards = materialize(
        segments.groupBy("anchor", "spread", "content")
        .count()
        .repartition(num_tasks, partition_key)
        .sortWithinPartitions("anchor", "content")
        .mapInArrow(
            partial(
                _index_shards, window=window, shard_bytes=shard_bytes, ranges=num_ranges
            ),
            """digests array<binary>, offsets binary, repeated binary,
            runs array<struct<range:long,windows:binary>>""",
        )
        .withColumn("shard", monotonically_increasing_id())
    )
    cross_shard_duplicates = (
        shards.select("shard", inline("runs"))
        .groupBy("range")
        .applyInArrow(_merge_range, "shard long, positions binary")
        .groupBy("shard")
        .agg(collect_list("positions").alias("elsewhere"))
    )
    duplicate_spans = materialize(
        shards.drop("runs")
        .join(cross_shard_duplicates, "shard", "left")
        .mapInArrow(
            partial(_windows_to_spans, window=window),
            "digest binary, low int, high int",
        )
    )
    release_materialized(shards)
    return duplicate_spans


def _index_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard: its local duplicate windows and runs for the cross-shard merge."""
    run_type = pa.list_(pa.struct({"range": pa.int64(), "windows": pa.binary()}))
    for shard in rebatch_by_bytes(batches, "content", shard_bytes):
        data, offsets = flatten_bytes(shard["content"])
        suffix_array = build_suffix_array(data)
        group_ids = np.cumsum(build_lcp_array(data, suffix_array, window) < window)

        segment_by_byte = offsets_to_segment_ids(offsets)
        fits_in_segment = (
            np.arange(len(data)) + window <= offsets[1:][segment_by_byte]
        )[suffix_array]
        starts = suffix_array[fits_in_segment]
        group_ids = group_ids[fits_in_segment]
        segment_ids = segment_by_byte[starts]
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[starts] = (
            np.bincount(group_ids, shard["count"].to_numpy()[segment_ids])[group_ids]
            > 1
        )

        # The first and last anchors may continue in adjacent shards.
        anchors = shard["anchor"].to_numpy()
        may_span_shards = (
            np.asarray(shard["spread"])
            | (anchors == anchors[0])
            | (anchors == anchors[-1])
        )
        representatives = starts[
            run_start_mask(group_ids) & may_span_shards[segment_ids]
        ]
        yield pa.record_batch(
            {
                "digests": [
                    [
                        xxh3_128_digest(segment)
                        for segment in shard["content"].to_pylist()
                    ]
                ],
                "offsets": [offsets.astype(np.int32).tobytes()],
                "repeated": [np.packbits(is_duplicate).tobytes()],
                "runs": pa.array(
                    [_build_sorted_runs(data, representatives, window, ranges)],
                    run_type,
                ),
            }
        )


def _build_sorted_runs(
    data: np.ndarray, starts: np.ndarray, window: int, ranges: int
) -> list[tuple[int, bytes]]:
    """Build rows of both digest halves and a position, sorted and split into equal-width ranges."""
    text = data.tobytes()
    digests = b"".join(
        [xxh3_128_digest(text[start : start + window]) for start in starts.tolist()]
    )
    table = np.column_stack(
        (np.frombuffer(digests, np.uint64).reshape(-1, 2), np.uint64(starts))
    )
    table = table[np.argsort(table[:, 0])]
    range_ids = table[:, 0] // np.uint64((2**64 - 1) // ranges)
    run_starts = np.flatnonzero(run_start_mask(range_ids))
    runs = np.split(table, run_starts[1:])
    return [
        (range_id, run.tobytes())
        for range_id, run in zip(range_ids[run_starts].tolist(), runs)
    ]


def _merge_range(runs: pa.Table) -> pa.Table:
    """Return, for each shard, the positions of windows that also occur in another shard."""
    merged = merge_runs(
        np.insert(
            np.frombuffer(run["windows"], np.uint64).reshape(-1, 3),
            3,
            run["shard"],
            axis=1,
        )
        for run in runs.to_pylist()
    )
    is_group_start = run_start_mask(merged[:, 0]) | run_start_mask(merged[:, 1])
    duplicates = merged[~(is_group_start & np.append(is_group_start[1:], True))]
    duplicates = duplicates[np.argsort(duplicates[:, 3])]
    shard_starts = np.flatnonzero(run_start_mask(duplicates[:, 3]))
    positions = [
        part.tobytes()
        for part in np.split(np.int32(duplicates[:, 2]), shard_starts)[1:]
    ]
    return pa.table(
        {
            "shard": np.int64(duplicates[shard_starts, 3]),
            "positions": pa.array(positions, pa.binary()),
        }
    )


def _windows_to_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            shard = batch.slice(row, 1).to_pylist()[0]
            offsets = np.frombuffer(shard["offsets"], np.int32)
            is_duplicate = np.unpackbits(
                np.frombuffer(shard["repeated"], np.uint8)
            ).view(bool)
            is_duplicate[
                np.frombuffer(b"".join(shard["elsewhere"] or ()), np.int32)
            ] = True
            is_boundary = np.append(run_start_mask(is_duplicate), True)
            is_boundary[offsets] = True
            bounds = np.flatnonzero(is_boundary).astype(np.int32)
            starts = bounds[:-1][is_duplicate[bounds[:-1]]]
            ends = bounds[1:][is_duplicate[bounds[:-1]]]
            segment_ids = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "digest": pa.array(shard["digests"]).take(segment_ids),
                    "low": starts - offsets[segment_ids],
                    "high": ends - offsets[segment_ids] + (window - 1),
                }
            )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
        texts = docs["text"].to_pylist()
        spans = [
            _merge_intervals(intervals or ())
            for intervals in docs["covered"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "id": docs["id"],
                "n_bytes": [len(text) for text in texts],
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": pa.array(map(_bytes_outside_spans, texts, spans), pa.binary()),
            }
        )


def _merge_intervals(intervals: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. The input must be sorted."""
    spans: list[tuple[int, int]] = []
    for interval in intervals:
        if spans and interval["low"] <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], interval["high"]))
        else:
            spans.append((interval["low"], interval["high"]))
    return spans


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
