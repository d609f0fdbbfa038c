"""Deduplication to the latest version of each record."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

RECENCY_COLUMNS = ("updated_at", "received_at")


def version_order(columns: Iterable[str], key: str) -> list[str]:
    """Return the columns used to order a record's versions, highest precedence first.

    Update time comes first, then arrival time. The remaining columns break ties in schema order,
    so the result is deterministic regardless of row order or batching.
    """
    non_key_cols = [name for name in columns if name != key]
    recency_cols = [name for name in RECENCY_COLUMNS if name in non_key_cols]
    return recency_cols + [name for name in non_key_cols if name not in recency_cols]


def latest_rows(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return the full latest row for each ``key``, plus ``aggregates`` over all its versions.

    Nulls sort lowest and strings compare by code point. Partial aggregation runs before the
    shuffle, so keys with many versions do not cause skew.
    """
    latest = F.max(struct(*version_order(df.columns, key))).alias("_winner")
    grouped = df.groupBy(key).agg(
        latest, *(agg.alias(name) for name, agg in aggregates.items())
    )
    columns = (name if name == key else f"_winner.{name}" for name in df.columns)
    return grouped.select(*columns, *aggregates)
