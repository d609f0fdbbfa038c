"""Exact geospatial k-nearest neighbours, without all-pairs comparisons in dense areas.

Adjacent rows along a Z-order curve give each row a search radius guaranteed to contain ``k``
neighbours. The radius is small in dense areas, and each row is searched in a grid whose cell size
roughly matches its radius.

Distances are rounded to whole metres, so in a dense cluster the radius is 0 and any number of rows
can tie. Ties are broken by smallest id, and all rows in a small cell share one candidate list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from stayflow.functions import geo
from stayflow.operators import cells
from stayflow.operators.ranking import top_k_per_group
from stayflow.sources.scratch import materialize, materialize_measured

# Cell width of the finest search grid, and the scale factor between grid levels.
_FINEST_SIDE, _GRID_STEP = 4.0, 4
# All distances within a cell of this width round to 0.
_DENSE_CELL_SIDE = 0.25
_RUN_LENGTH = 4096
_DISTANCE_EPSILON = 1e-8


def nearest_neighbours(
    locations: DataFrame,
    keys: Sequence[str],
    k: int,
    max_metres: int,
    direct_limit: int = 64,
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours with matching ``keys`` within ``max_metres``.

    ``locations`` must have non-null ``keys``, a unique ``id``, ``latitude``, ``longitude`` and a
    ``payload``. Distances are rounded to whole metres, and ties go to the smaller id. The result
    has ``id``, ``rank``, ``neighbour_id``, ``metres`` and the neighbour's ``payload``.

    A dense cell is subdivided until it or its candidate list has at most ``k + direct_limit`` rows.
    This affects performance but not the result.
    """
    coordinates = col("latitude"), col("longitude")
    spatial_cols = {
        "point": geo.point(*coordinates),
        "curve": geo.z_order(*coordinates),
    }
    points = materialize(
        locations.withColumns(spatial_cols).select(
            *keys, "id", "payload", *spatial_cols
        )
    )
    is_dense = col("radius") == 0
    points, metrics = materialize_measured(
        _with_radius(points, keys, k, max_metres),
        sides=collect_set(when(~is_dense, col("side"))),
        crowds=count_if(is_dense),
    )
    candidates = points.select(*keys, struct("id", "point", "payload").alias("other"))
    search_results = [
        _search_grids(points.filter(~is_dense), candidates, keys, metrics["sides"])
    ]
    if metrics["crowds"]:
        search_results += _search_dense_cells(
            points.filter(is_dense), candidates, keys, k, direct_limit
        )

    pairs = (
        result.select("id", "point", "radius", "other") for result in search_results
    )
    chord = geo.chord_distance(col("point"), col("other.point"))
    within_radius = (
        reduce(DataFrame.union, pairs)
        .filter((chord <= _max_search_distance()) & (col("id") != col("other.id")))
        .withColumns(
            {"metres": _chord_to_rounded_metres(chord), "neighbour_id": col("other.id")}
        )
        .filter(col("metres") <= col("radius"))
        .select("id", "neighbour_id", "metres", "other.payload")
    )
    ranked = top_k_per_group(
        within_radius, ["id"], ["metres", "neighbour_id"], k, "rank"
    )
    return ranked.select("id", "rank", "neighbour_id", "metres", "payload")


def _with_radius(
    points: DataFrame, keys: Sequence[str], k: int, max_metres: int
) -> DataFrame:
    """Add a ``radius`` bounding each row's ``k`` nearest neighbours, and a matching ``side``."""
    sort_cols = [*keys, "curve", "id"]
    run_window = Window.partitionBy("run", *keys).orderBy("curve", "id")
    chords = {
        f"chord_{k + offset}": geo.chord_distance(
            col("point"), lead("point", offset).over(run_window)
        )
        for offset in range(-k, k + 1)
        if offset
    }
    chord_cols = list(chords)
    # Any k chords give an upper bound. Try each sliding window along the curve containing the row.
    upper_bounds = (
        greatest(lit(0.0), *chord_cols[start : start + k]) for start in range(k + 1)
    )
    grid_level = ceil(log(float(_GRID_STEP), 2 * _max_search_distance() / _FINEST_SIDE))
    return (
        points.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("run", floor(monotonically_increasing_id() / _RUN_LENGTH))
        .withColumns(chords)
        .fillna(float(max_metres), chord_cols)
        .withColumn(
            "radius",
            least(_chord_to_rounded_metres(least(*upper_bounds)), lit(max_metres)),
        )
        .withColumn("side", _FINEST_SIDE * _GRID_STEP**grid_level)
        .select(*keys, "id", "point", "payload", "radius", "side")
    )


def _search_grids(
    query_points: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    sides: Sequence[float],
) -> DataFrame:
    """Join each query point to candidates in the cells (at most eight) that its radius overlaps."""
    point, side = col("point"), col("side")
    probes = cells.explode_nearby_blocks(
        query_points, cells.box(point, point), _max_search_distance(), side
    )
    candidates_per_grid = candidates.withColumn(
        "side", explode(lit(sorted(sides)).cast("array<double>"))
    )
    cell_hash = xxhash64(side, cells.cell_of(col("other.point"), side))
    return candidates_per_grid.select(
        cell_hash.alias("block"), *candidates.columns
    ).join(probes.withColumn("block", xxhash64(side, "block")), ["block", *keys])


def _search_dense_cells(
    query_points: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    k: int,
    direct_limit: int,
) -> Iterator[DataFrame]:
    """Join each cell's query points to its candidates, subdividing when both sets are too large."""
    side = _DENSE_CELL_SIDE
    cell_keys = [*keys, "cell"]
    boxes = cells.bounding_boxes(query_points, keys, side)
    cell_candidates = candidates.withColumn(
        "block", cells.cell_of(col("other.point"), 1.0)
    ).join(
        cells.explode_nearby_blocks(boxes, col("box"), 0.5 + _DISTANCE_EPSILON, 1.0),
        ["block", *keys],
    )
    for remaining_depth in range(cells.MAX_HALVINGS, -1, -1):
        pruned = materialize(_prune_candidates(cell_candidates, cell_keys, k))
        needs_split = (least("size", "count") > k + direct_limit) & lit(
            remaining_depth > 0
        )
        cells_to_split, metrics = materialize_measured(
            pruned.groupBy(*cell_keys, "size").count().filter(needs_split),
            cells=count("*"),
        )
        yield cells.in_cells(query_points, side).join(
            pruned.join(cells_to_split, cell_keys, "anti"), cell_keys
        )
        if not metrics["cells"]:
            return
        side /= 2
        child_boxes = cells.bounding_boxes(query_points, keys, side)
        parent_candidates = pruned.join(cells_to_split, cell_keys, "semi").select(
            *cell_keys, "other"
        )
        cell_candidates = parent_candidates.withColumnRenamed("cell", "parent").join(
            child_boxes.withColumn("parent", cells.parent_of(col("cell"))),
            [*keys, "parent"],
        )


def _prune_candidates(
    candidates: DataFrame, cell_keys: Sequence[str], k: int
) -> DataFrame:
    """Drop candidates that cannot be a nearest neighbour of any query point in the cell.

    Once k + 1 candidates are at distance 0 from the whole cell, all larger ids can be excluded.
    """
    point = col("other.point")
    min_distance, max_distance = cells.distance_bounds(
        col("box"), cells.box(point, point)
    )
    possible_matches = candidates.filter(min_distance <= 0.5 + _DISTANCE_EPSILON)
    guaranteed_matches = possible_matches.filter(
        max_distance < 0.5 - _DISTANCE_EPSILON
    ).select(*cell_keys, col("other.id").alias("last"))
    cutoffs = top_k_per_group(
        guaranteed_matches, cell_keys, ["last"], k + 1, "rank"
    ).filter(col("rank") > k)
    return (
        possible_matches.join(materialize(cutoffs), list(cell_keys), "left")
        .filter(col("last").isNull() | (col("other.id") <= col("last")))
        .select(*cell_keys, "size", "other")
    )


def _max_search_distance() -> Column:
    """Return the maximum distance that may still round to ``radius``."""
    return col("radius") + (0.5 + _DISTANCE_EPSILON)


def _chord_to_rounded_metres(chord: Column) -> Column:
    return floor(geo.chord_to_arc(chord) + 0.5).cast("int")
