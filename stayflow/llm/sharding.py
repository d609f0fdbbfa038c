"""Balance shards by bytes, tokens and row count using vector bin packing.

Identical texts form a group, whose demand is a vector of those three metrics. Groups are assigned
largest first, each to the shard whose residual capacity has the highest dot product with its
demand (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

The few heavy groups are assigned first. The remaining capacity is divided among lanes: hash
partitions of the light groups that are packed in parallel.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    crc32,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from stayflow.llm.frames import to_keyed_documents, with_salt
from stayflow.operators.joins import lookup_join
from stayflow.operators.running import sum_before, with_running_aggregates
from stayflow.sources.scratch import materialize, materialize_measured

BALANCE_METRICS = ("size", "tokens", "rows")
# Metric weights in the dot product. Byte balance takes priority when the metrics conflict.
BALANCE_WEIGHTS = (8.0, 1.0, 1.0)
# Groups are assigned in descending order of their largest metric under these weights.
_ORDER_WEIGHTS = (4.0, 1.0, 1.0)
# A group is heavy if any metric exceeds this fraction of a shard: fewer than 3 * 32 per shard.
_HEAVY_SHARE = 1 / 32
_GROUP_KEY = ["digest", "piece"]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_overhead: int = 16,
    task_rows: int = 50_000,
) -> DataFrame:
    """Return each row's id, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length plus ``row_overhead``, and tokens are whitespace-delimited. ``slot``
    is a contiguous, zero-based row index within the shard, in deterministically shuffled order.

    Identical texts (null is treated as empty) share a shard unless their total size exceeds its
    byte capacity, in which case each id is assigned separately. Duplicate rows each get their own
    slot. Texts are never split, so a text larger than a shard overfills it. ``task_rows`` only
    controls task size.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    doc_metrics = to_keyed_documents(docs, id_col, text_col).select(
        "id",
        unhex(sha2("text", 256)).alias("digest"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        (octet_length("text").cast("long") + row_overhead).alias("size"),
        regexp_count("text", lit(r"\S+")).cast("long").alias("tokens"),
        lit(1).alias("rows"),
    )
    rows, totals = materialize_measured(
        doc_metrics, **{name: F.sum(name) for name in BALANCE_METRICS}
    )
    capacity = np.array([totals[name] or 1 for name in BALANCE_METRICS]) / num_shards
    num_tasks = math.ceil((totals["rows"] or 1) / task_rows)

    rows = with_salt(_split_oversized(rows, float(capacity[0])))
    assignments = _assign_groups_to_shards(rows, capacity, num_shards, lanes=num_tasks)
    assigned = materialize(
        lookup_join(rows, assignments, [*_GROUP_KEY, "salt"]).drop(*_GROUP_KEY, "salt")
    )

    sort_hash = xxhash64("id", "text_crc32")
    numbered = with_running_aggregates(
        assigned,
        ["shard"],
        order=struct(sort_hash, "id"),
        band=pmod(sort_hash, lit(max(16, num_tasks // num_shards))),
        slot=sum_before(col("rows")),
    )
    return numbered.select(
        col("id").alias(id_col), "size", "tokens", "text_crc32", "shard", "slot"
    )


def pack_bins(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Return a bin index for each demand vector, given residual capacities in the same units.

    Only bins with enough free bytes are eligible; if none qualifies, the bin with the most is used.
    Tiny texts, whose dominant metric is row count, keep their input order. Sorting them by bytes
    would put the smallest last and concentrate them in the few bins with capacity left.
    """
    residual = residual.astype(float)
    free_bytes = residual[:, 0]
    weighted_demands = demands * BALANCE_WEIGHTS
    bins = np.empty(len(demands), np.int32)
    for item in np.argsort(-(demands * _ORDER_WEIGHTS).max(axis=1), kind="stable"):
        fits = free_bytes >= min(demands[item, 0], free_bytes.max())
        scores = np.maximum(residual, 0) @ weighted_demands[item]
        bins[item] = best_bin = np.where(fits, scores, -1).argmax()
        residual[best_bin] -= demands[item]
    return bins


def _split_oversized(rows: DataFrame, shard_bytes: float) -> DataFrame:
    """Add a ``piece`` key that splits groups larger than a shard by id.

    There are fewer oversized groups than shards, so they are safe to broadcast.
    """
    oversized = rows.groupBy("digest").agg(
        (F.sum("size") > shard_bytes).alias("oversized")
    )
    flagged = rows.join(broadcast(oversized.filter("oversized")), "digest", "left")
    piece = when(col("oversized"), xxhash64("id")).otherwise(0)
    return flagged.withColumn("piece", piece).drop("oversized")


def _assign_groups_to_shards(
    rows: DataFrame, capacity: np.ndarray, num_shards: int, lanes: int
) -> DataFrame:
    """Return each group's ``shard``, with one row per distinct salt in the group."""
    demands = (
        (F.sum(name) / float(limit)).alias(name)
        for name, limit in zip(BALANCE_METRICS, capacity)
    )
    groups = materialize(
        rows.groupBy(*_GROUP_KEY).agg(*demands, collect_set("salt").alias("salts"))
    )
    is_heavy = greatest(*BALANCE_METRICS) > _HEAVY_SHARE

    residual = np.ones((num_shards, len(BALANCE_METRICS)))
    heavy = materialize(
        _pack_in_parallel(groups.filter(is_heavy), residual.copy(), lanes=1)
    )
    for shard, *load in heavy.groupBy("shard").sum(*BALANCE_METRICS).collect():
        residual[shard] -= load
    light = _pack_in_parallel(groups.filter(~is_heavy), residual, lanes)
    return heavy.union(light).select(
        *_GROUP_KEY, explode("salts").alias("salt"), "shard"
    )


def _pack_in_parallel(groups: DataFrame, residual: np.ndarray, lanes: int) -> DataFrame:
    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([(key, "ascending") for key in _GROUP_KEY])
        demands = np.column_stack([lane[name].to_numpy() for name in BALANCE_METRICS])
        # Break ties differently per lane, or all would assign their largest group to the same shard.
        shard_order = np.random.default_rng(lane["lane"][0].as_py()).permutation(
            len(residual)
        )
        shard_ids = shard_order[pack_bins(demands, residual[shard_order] / lanes)]
        return lane.append_column("shard", pa.array(shard_ids, pa.int32()))

    partitioned = groups.withColumn("lane", pmod(xxhash64(*_GROUP_KEY), lit(lanes)))
    return partitioned.groupBy("lane").applyInArrow(
        pack_lane, f"{partitioned.schema.toDDL()}, shard int"
    )
