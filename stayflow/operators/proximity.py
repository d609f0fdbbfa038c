"""Link nearby points without enumerating every pair within the distance threshold.

Points are bucketed into grid cells small enough that any two points in a cell are within the
threshold, so each point links to its cell's minimum id. Two nearby cells need one more edge if any
pair of their points is within the threshold. Bounding boxes nearly always determine this.
Otherwise, small cells are compared pairwise and dense cells are subdivided until the bounds suffice.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, when

from stayflow.functions import geo
from stayflow.operators import cells
from stayflow.sources.scratch import materialize, materialize_measured

# Width of a spatial join block, in multiples of the distance threshold. Bounds the cells per block.
_BLOCK_WIDTH = 8


def proximity_links(
    points: DataFrame, max_metres: float, max_comparisons: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_metres``.

    ``points`` has ``id``, ``key`` and a ``point`` from ``geo.point``; only rows with the same
    ``key`` are compared. Two cells are compared pairwise if that takes at most ``max_comparisons``
    distance calculations, which affects performance but not the result.
    """
    max_chord = geo.arc_to_chord(max_metres)
    side = 0.999 * max_chord / math.sqrt(3)
    boxes = materialize(cells.bounding_boxes(points, ["key"], side))
    multi_point_cells = boxes.filter(col("size") > 1)
    edges = [
        cells.in_cells(points, side)
        .join(multi_point_cells, ["key", "cell"])
        .select("first_id", "id")
    ]

    pairs = _candidate_cell_pairs(boxes, max_chord, side)
    verdict = col("verdict")
    for remaining_splits in range(cells.MAX_HALVINGS, -1, -1):
        classified_pairs, unresolved_counts = materialize_measured(
            _classify_cell_pairs(
                pairs, max_chord, max_comparisons, final=not remaining_splits
            ),
            small=count_if(verdict == "small"),
            crowded=count_if(verdict == "crowded"),
        )
        linked_pairs = classified_pairs.filter(verdict == "linked").select("a", "b")
        edges.append(linked_pairs)
        if unresolved_counts["small"]:
            edges.append(
                _compare_rows(
                    classified_pairs.filter(verdict == "small"), points, side, max_chord
                )
            )
        if not unresolved_counts["crowded"]:
            break
        side /= 2
        dense_pairs = classified_pairs.filter(verdict == "crowded").join(
            linked_pairs, ["a", "b"], "anti"
        )
        pairs = _subdivide_cells(dense_pairs, points, side)
    return reduce(DataFrame.union, edges).toDF("a", "b")


def _cell_summary() -> Column:
    return struct("cell", "size", "box")


def _candidate_cell_pairs(boxes: DataFrame, max_chord: float, side: float) -> DataFrame:
    """Return cell pairs that may contain nearby points, with representative ids ``a`` and ``b``."""
    block_width = _BLOCK_WIDTH * max_chord
    left = boxes.select(
        "key", col("first_id").alias("a"), _cell_summary().alias("left")
    )
    right = boxes.select(
        "key", col("first_id").alias("b"), _cell_summary().alias("right")
    )
    # A box is indexed by its low corner, which can be one cell width farther than its nearest point.
    indexed_right = right.withColumn(
        "block", cells.cell_of(col("right.box.low"), block_width)
    )
    exploded_left = cells.explode_nearby_blocks(
        left, col("left.box"), max_chord + side, block_width
    )
    return exploded_left.join(indexed_right, ["key", "block"]).filter(
        col("a") < col("b")
    )


def _classify_cell_pairs(
    pairs: DataFrame, max_chord: float, max_comparisons: int, final: bool
) -> DataFrame:
    """Prune out-of-range cell pairs and label the rest ``linked``, ``small`` or ``crowded``."""
    lower_bound, upper_bound = cells.distance_bounds(col("left.box"), col("right.box"))
    verdict = (
        when((upper_bound <= max_chord) | lit(final), "linked")
        .when(col("left.size") <= max_comparisons / col("right.size"), "small")
        .otherwise("crowded")
    )
    cell_cols = (
        col(f"{join_side}.cell").alias(f"{join_side}_cell")
        for join_side in ("left", "right")
    )
    return pairs.filter(lower_bound <= max_chord).select(
        "key", "a", "b", *cell_cols, verdict.alias("verdict")
    )


def _compare_rows(
    pairs: DataFrame, points: DataFrame, side: float, max_chord: float
) -> DataFrame:
    cell_points = cells.in_cells(points, side).select("key", "cell", "point")
    is_within_range = geo.chord_distance(col("left"), col("right")) <= max_chord
    return (
        _expand_cell_pairs(pairs, cell_points).filter(is_within_range).select("a", "b")
    )


def _subdivide_cells(pairs: DataFrame, points: DataFrame, side: float) -> DataFrame:
    child_boxes = cells.bounding_boxes(points, ["key"], side)
    return _expand_cell_pairs(
        pairs, child_boxes.select("key", cells.parent_of(col("cell")), _cell_summary())
    )


def _expand_cell_pairs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Join both cells of each pair to ``contents``: (key, cell, point or child cell) rows."""
    for join_side in ("left", "right"):
        pairs = pairs.join(
            contents.toDF("key", f"{join_side}_cell", join_side),
            ["key", f"{join_side}_cell"],
        )
    return pairs
