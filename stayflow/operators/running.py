"""Running aggregates over groups of any size.

A plain window sorts a whole group in one task. Here each group is range-partitioned into *bands*,
defined by an expression that is non-decreasing in the sort order. Rows are sorted only within
their band, and a second window over one summary row per band aggregates across bands.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    log1p,
    signum,
    struct,
    xxhash64,
    zeroifnull,
)

# Bands per factor of e: a band spans 0.4% of its value, and all doubles fit in 400,000 bands.
_BANDS_PER_LOG_UNIT = 256


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the window frame given by ``span``."""

    value: Column
    span: Literal["before", "after", "all"]
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, "before", F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def sum_overall(value: Column) -> RunningAggregate:
    """Define a sum over the whole group."""
    return RunningAggregate(value, "all", F.sum, lambda group_total, _: group_total)


def max_before(value: Column) -> RunningAggregate:
    """Define a maximum over preceding rows. On ``struct(order, x)`` it gives the previous ``x``."""
    return RunningAggregate(value, "before", F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a minimum over following rows."""
    return RunningAggregate(value, "after", F.min, least)


def magnitude_band(value: Column) -> Column:
    """Bucket any number into a narrow log-scale band, without scanning the data for boundaries."""
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * _BANDS_PER_LOG_UNIT)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    band: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, partitioned by ``keys`` in ascending ``order``.

    ``order`` must be unique within a group. ``rows`` is read twice.
    """
    # The struct makes the join null-safe; the leading hash gives sorting a cheap first comparison.
    join_keys = {"_hash": xxhash64(*keys, "_band"), "_slice": struct(*keys, "_band")}
    banded = rows.withColumn("_band", band)
    band_summaries = banded.groupBy(*keys, "_band").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    cross_band_cols = (
        spec.aggregate(col(name))
        .over(_window(keys, col("_band"), spec.span))
        .alias(name)
        for name, spec in aggregates.items()
    )
    cross_band_df = band_summaries.withColumns(join_keys).select(
        *join_keys, struct(*cross_band_cols).alias("_across")
    )
    combined_cols = (
        spec.combine(
            col(f"_across.{name}"),
            spec.aggregate(spec.value).over(_window(list(join_keys), order, spec.span)),
        ).alias(name)
        for name, spec in aggregates.items()
    )
    joined = banded.withColumns(join_keys).join(cross_band_df, list(join_keys))
    return joined.select(*rows.columns, *combined_cols)


def _window(keys: Sequence[str], order: Column, span: str) -> WindowSpec:
    window = Window.partitionBy(*keys)
    if span == "all":
        return window
    # Reverse the sort for following rows: an unboundedFollowing frame takes quadratic time.
    sort_order = (
        order.asc_nulls_first() if span == "before" else order.desc_nulls_last()
    )
    return window.orderBy(sort_order).rowsBetween(Window.unboundedPreceding, -1)
