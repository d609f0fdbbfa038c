"""Exact interpolated quantiles per group, without collecting a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stayflow.operators.running import (
    magnitude_band,
    sum_before,
    sum_overall,
    with_running_aggregates,
)
from stayflow.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, int],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with the named ``percentiles`` of ``value`` and the named ``sums``.

    A percentile is interpolated at position ``p * (n - 1)`` of the non-null values and is null if
    there are none. Decimal values give exact decimals. Spark's built-in ``percentile`` holds all of
    a group's distinct values in one task's memory; here equal values are counted first and then
    ranked within range bands. Passing ``sums`` avoids a separate aggregation and join.
    """
    sums = sums or {}
    value_counts = df.groupBy(*keys, value.alias("_value")).agg(
        count(value).alias("_copies"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )
    if sums:
        # Ranking reads the counts twice. Spark reuses the shuffle only if both reads select the
        # same columns, so materialize to avoid recomputing the input.
        value_counts = materialize(value_counts)
    ranked = with_running_aggregates(
        value_counts,
        keys,
        order=col("_value"),
        band=magnitude_band(col("_value")),
        _position=sum_before(col("_copies")),
        _size=sum_overall(col("_copies")),
    )
    return ranked.groupBy(*keys).agg(
        *(
            _interpolate_percentile(percentile).alias(name)
            for name, percentile in percentiles.items()
        ),
        *(F.sum(name).alias(name) for name in sums),
    )


def _interpolate_percentile(percentile: int) -> Column:
    """Aggregate ranked values into a percentile. Positions are scaled by 100 to remain integers."""
    target_position = (col("_size") - 1) * percentile
    position = col("_position") * 100
    lower = F.max(when(position <= target_position, col("_value")))
    upper = F.max(when(position < target_position + 100, col("_value")))
    fraction = F.max(target_position % 100).cast("decimal(2,0)") * lit(Decimal("0.01"))
    return lower + (upper - lower) * fraction
