"""Cubic grid indexing and per-cell bounding boxes for ``functions.geo`` points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
)

from stayflow.functions.geo import AXES, length

# After this many halvings, a cell a few metres wide shrinks to the coordinates' rounding error.
MAX_HALVINGS = 34


def cell_of(point: Column, side: Column | float) -> Column:
    """Return the grid cell containing ``point``, for cells of side length ``side``."""
    return struct(*(floor(point[axis] / side).alias(axis) for axis in AXES))


def parent_of(cell: Column) -> Column:
    """Return the enclosing cell in the grid with twice the side length."""
    return struct(*(shiftright(cell[axis], 1).alias(axis) for axis in AXES))


def in_cells(points: DataFrame, side: Column | float) -> DataFrame:
    """Add the grid ``cell`` containing each row's ``point``."""
    return points.withColumn("cell", cell_of(col("point"), side))


def bounding_boxes(points: DataFrame, keys: Sequence[str], side: float) -> DataFrame:
    """Compute ``size`` (row count), ``first_id`` (minimum id) and ``box`` per ``keys`` and cell."""
    low, high = (
        struct(*(agg_func(f"point.{axis}").alias(axis) for axis in AXES))
        for agg_func in (F.min, F.max)
    )
    return (
        in_cells(points, side)
        .groupBy(*keys, "cell")
        .agg(
            count("*").alias("size"),
            F.min("id").alias("first_id"),
            box(low, high).alias("box"),
        )
    )


def box(low: Column, high: Column) -> Column:
    """Build a bounding box from two corners, which may be the same point."""
    return struct(low.alias("low"), high.alias("high"))


def distance_bounds(a: Column, b: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distance between points in two bounding boxes."""
    gaps, spans = [], []
    for axis in AXES:
        gap_ab = b["low"][axis] - a["high"][axis]
        gap_ba = a["low"][axis] - b["high"][axis]
        gaps.append(greatest(gap_ab, gap_ba, lit(0.0)))
        spans.append(least(gap_ab, gap_ba))
    return length(*gaps), length(*spans)


def explode_nearby_blocks(
    df: DataFrame, bbox: Column, radius: Column | float, side: Column | float
) -> DataFrame:
    """Explode each row into one row per grid cell (``block``) within ``radius`` of ``bbox``."""
    columns = df.columns
    for axis in AXES:
        min_index = floor((bbox["low"][axis] - radius) / side)
        max_index = floor((bbox["high"][axis] + radius) / side)
        df = df.withColumn(f"_{axis}", explode(sequence(min_index, max_index)))
    block = struct(*(col(f"_{axis}").alias(axis) for axis in AXES))
    return df.select(*columns, block.alias("block"))
