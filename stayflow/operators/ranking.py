"""Top-k selection with a total order, so that ties are broken deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order: ``measure`` descending, then ``tie_breakers`` ascending, all nulls last."""
    return [desc_nulls_last(measure), *(asc_nulls_last(name) for name in tie_breakers)]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows. Each task keeps a local top ``k``, avoiding a global sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark turns this filter into a limit that each task applies before the shuffle, so a skewed
    group shuffles only ``k`` rows per task. This optimization applies for ``k`` up to 1000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
