"""Skew-tolerant joins against lookup tables with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on null-safe keys, tolerating skew even next to an aggregation on the same keys.

    When a join shares its partitioning with an upstream or downstream aggregation, adaptive query
    execution cannot split a skewed partition, and a hot key runs in a single task. Null-safe
    equality partitions differently, so each side gets its own stage. Spark then broadcasts
    ``lookup_df`` if its runtime size is small, and otherwise splits the skewed partitions.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
