"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, when

from stayflow.functions import geo
from stayflow.operators.asof import join_as_of
from stayflow.operators.components import connected_components
from stayflow.operators.differences import diff_records
from stayflow.operators.grades import with_quantile_grades
from stayflow.operators.latest import latest_rows
from stayflow.operators.nearest import nearest_neighbours
from stayflow.operators.proximity import proximity_links
from stayflow.operators.quantiles import exact_quantiles
from stayflow.operators.running import (
    max_before,
    min_after,
    sum_before,
    sum_overall,
    with_running_aggregates,
)
from stayflow.quality.audits import profile_columns
from tests.compare import assert_same_rows, collect_rows

DEGREES_PER_METRE = 1 / 111_194.93


def haversine_matrix(coords: list[tuple[float, float]]) -> np.ndarray:
    lat, lon = np.radians(coords).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    half_chord = np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term)
    return 2 * geo.EARTH_RADIUS_M * np.arcsin(np.minimum(half_chord, 1))


def generate_random_points(rng, size, latitude, longitude, metres):
    """Sample coordinates uniformly from a square, wrapping longitudes at the antimeridian."""
    offsets = rng.uniform(-metres, metres, (size, 2)) * DEGREES_PER_METRE
    return [
        (min(latitude + lat_offset, 90.0), (longitude + lon_offset + 180) % 360 - 180)
        for lat_offset, lon_offset in offsets.tolist()
    ]


def find_connected_components(edges) -> dict[int, int]:
    parent: dict[int, int] = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent if find_root(node) != node}


def test_latest_rows_keeps_whole_row_and_breaks_ties_by_code_point(spark):
    rows = [(1, "old", 9, 1), (1, None, 1, 2), (2, "～", 1, None), (2, "🏖", 0, None)]
    versions = spark.createDataFrame(
        rows, "id int, note string, size int, updated_at int"
    )
    assert_same_rows(collect_rows(latest_rows(versions, "id")), [rows[1], rows[3]])


@pytest.mark.parametrize("band_width", [1, 7, 1000])
def test_running_aggregates_do_not_depend_on_band_width(spark, band_width):
    rng = random.Random(1)
    rows = [
        (rng.choice(("a", "a", "b", None)), i, rng.randint(-9, 9))
        for i in range(-40, 80)
    ]
    order_col, value_col = col("at"), col("value")
    result = with_running_aggregates(
        spark.createDataFrame(rows, "key string, at int, value int"),
        ["key"],
        order=order_col,
        band=floor(order_col / band_width),
        before=sum_before(value_col),
        overall=sum_overall(value_col),
        highest=max_before(value_col),
        lowest=min_after(value_col),
    )
    expected = []
    for row in rows:
        preceding = [
            other[2] for other in rows if other[0] == row[0] and other[1] < row[1]
        ]
        following = [
            other[2] for other in rows if other[0] == row[0] and other[1] > row[1]
        ]
        extremes = max(preceding, default=None), min(following, default=None)
        expected.append(
            (*row, sum(preceding), sum(preceding + following) + row[2], *extremes)
        )
    assert_same_rows(collect_rows(result), expected)


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {
        "wide": (rng.standard_cauchy(501) * 1e3).tolist(),
        "tied": rng.integers(0, 3, 40).astype(float).tolist(),
        "pair": [-1.0, 2.0],
        None: [7.5],
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    percents = {f"p{percent}": percent for percent in (0, 1, 25, 50, 99, 100)}
    df = spark.createDataFrame([*rows, ("unpriced", None)], "key string, value double")
    expected = [
        (k, *np.percentile(v, list(percents.values())).tolist())
        for k, v in groups.items()
    ]
    expected.append(("unpriced", *[None] * len(percents)))
    assert_same_rows(
        collect_rows(exact_quantiles(df, ["key"], col("value"), percents)), expected
    )


def test_as_of_join_matches_linear_scan(spark):
    rng = random.Random(3)
    times = [
        None,
        *(datetime(2025, 7, 1) + timedelta(minutes=20 * step) for step in range(60)),
    ]
    changes = [
        (key, ts, rng.choice((None, 1, 2))) for key in (1, 2, None) for ts in times[::7]
    ]
    rows = [(rng.choice((1, 1, 2, 3, None)), rng.choice(times)) for _ in range(300)]
    joined = join_as_of(
        spark.createDataFrame(rows, "key int, at timestamp_ntz"),
        spark.createDataFrame(changes, "key int, since timestamp_ntz, price int"),
        "key",
        "at",
        "since",
        into="change",
    )
    expected = []
    for key, ts in rows:
        matches = [
            c[1:] for c in changes if key and ts and c[0] == key and c[1] and c[1] <= ts
        ]
        expected.append((key, ts, *max(matches, default=(None, None))))
    assert_same_rows(collect_rows(joined.select("key", "at", "change.*")), expected)


def test_connected_components_of_long_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(4).sample(range(-100, 200), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((1999, leaf) for leaf in range(1000, 1100)),
        *((3000 + step, 3000 + (step + 1) % 9) for step in range(18)),
        (5000, 5000),
    ]
    actual = collect_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    )
    assert_same_rows(actual, list(find_connected_components(edges).items()))


@pytest.mark.parametrize(
    ("numbering", "direct_limit"), [("random", 64), ("south to north", 4)]
)
def test_nearest_neighbours_match_brute_force_across_densities(
    spark, numbering, direct_limit
):
    rng = np.random.default_rng(5)
    coords = [
        *generate_random_points(rng, 150, 48.0, 11.0, 20_000),
        *generate_random_points(rng, 150, 48.0, 11.0, 15),
        *generate_random_points(rng, 120, 48.02, 11.0, 0.1),
        *generate_random_points(rng, 200, 48.03, 11.0, 0.9),
        *[(48.01, 11.0)] * 30,
        *generate_random_points(rng, 80, -17.0, 180.0, 3000),
        *((89.99, longitude) for longitude in rng.uniform(-180, 180, 40).tolist()),
        *((90.0, longitude) for longitude in rng.uniform(-180, 180, 40).tolist()),
        (10.0, 10.0),
    ]
    ids = list(range(len(coords)))
    if numbering == "random":
        rng.shuffle(ids)
    else:
        coords.sort()
    groups = rng.choice(["a", "b"], len(coords), p=[0.8, 0.2]).tolist()
    distance_matrix = np.floor(haversine_matrix(coords) + 0.5).astype(int).tolist()
    expected = []
    for i, distances in enumerate(distance_matrix):
        candidates = (j for j in range(len(ids)) if j != i and groups[j] == groups[i])
        nearest = sorted((distances[j], ids[j]) for j in candidates)[:5]
        expected += [
            (ids[i], rank, neighbour_id, distance, -neighbour_id)
            for rank, (distance, neighbour_id) in enumerate(nearest, 1)
            if distance <= 5000
        ]
    df = spark.createDataFrame(
        [
            (group, id_, *coord, -id_)
            for group, id_, coord in zip(groups, ids, coords, strict=True)
        ],
        "kind string, id bigint, latitude double, longitude double, payload bigint",
    )
    assert_same_rows(
        collect_rows(nearest_neighbours(df, ["kind"], 5, 5000, direct_limit)), expected
    )


@pytest.mark.parametrize("direct_limit", [1, 1024])
def test_proximity_links_yield_same_components_as_all_pairs_search(spark, direct_limit):
    rng = np.random.default_rng(6)
    coords = [
        *generate_random_points(rng, 150, 0.0, 180.0, 350),
        *[(5.0, 5.0)] * 50,
        *((89.9996, longitude) for longitude in (0.0, 60.0, 120.0, -120.0)),
    ]
    # Pairs of dense clusters separated by a gap just under or just over the 50-metre threshold.
    for longitude, gap in ((1.0, 48.5), (2.0, 49.9), (3.0, 50.1)):
        for offset in (0, gap + 20):
            coords += generate_random_points(
                rng, 70, 40 + offset * DEGREES_PER_METRE, longitude, 10
            )
    points = spark.createDataFrame(
        [(point_id, "host", *coord) for point_id, coord in enumerate(coords)],
        "id bigint, key string, latitude double, longitude double",
    ).withColumn("point", geo.point(col("latitude"), col("longitude")))
    edges = collect_rows(proximity_links(points, 50, direct_limit).distinct())
    pairs_within_radius = np.argwhere(haversine_matrix(coords) <= 50).tolist()
    assert find_connected_components(edges) == find_connected_components(
        pairs_within_radius
    )
    assert len(edges) < 2 * len(coords)


@pytest.mark.parametrize("grades", [1, 5, 12])
def test_quantile_grades_follow_percentile_rank(spark, grades):
    rng = random.Random(21)
    values = [rng.choice([None, 1, 1, rng.randint(-50, 10**12)]) for _ in range(400)]
    non_null = [value for value in values if value is not None]
    df = spark.createDataFrame([(value,) for value in values], "amount long")
    assert Counter(
        collect_rows(with_quantile_grades(df, grades, grade=col("amount")))
    ) == Counter(
        (
            v,
            (
                None
                if v is None
                else 1 + grades * sum(x < v for x in non_null) // len(non_null)
            ),
        )
        for v in values
    )


def test_diff_counts_duplicates_and_distinguishes_null_from_empty(spark):
    long_text = "x" * 5000
    cases = {
        1: ([(None, None), ("a", 1)], [("a", 1), (None, None)], None),
        2: ([], [("a", 1)], ("added", 0, 1, None)),
        3: ([("a", 1)] * 2, [], ("removed", 2, 0, None)),
        4: ([("a", 1)], [("a", 1)] * 2, ("changed", 1, 2, "")),
        5: ([("a", 1), ("b", 2)], [("a", 2), ("b", 1)], ("changed", 2, 2, "")),
        6: ([(None, 0)], [("", None)], ("changed", 1, 1, "note,amount")),
        7: ([(long_text + "a", 1)], [(long_text + "A", 1)], ("changed", 1, 1, "note")),
        None: ([(long_text, 1)], [(long_text, 2)], ("changed", 1, 1, "amount")),
    }
    old_df, new_df = (
        spark.createDataFrame(
            [(key, *row) for key, case in cases.items() for row in case[side]],
            "id long, note string, amount int",
        )
        for side in (0, 1)
    )
    expected = [(key, *diff) for key, (_, _, diff) in cases.items() if diff]
    assert_same_rows(collect_rows(diff_records(old_df, new_df, "id")), expected)

    extra_col_df = old_df.withColumn("extra", when(col("id") == 4, True))
    assert collect_rows(diff_records(old_df, extra_col_df, "id")) == [
        (4, "changed", 1, 1, "extra")
    ]


@pytest.mark.parametrize("repeats", [1, 150])
def test_diff_is_consistent_for_few_and_many_rows_per_key(spark, repeats):
    nan = float("nan")
    cases = {
        1: ([(0.0, nan), (1.0, None)], [(1.0, None), (-0.0, nan)], None),
        2: ([(None, 1.0)], [(1.0, None)], "low,high"),
        3: ([(0.0, 1.0), (nan, 1.0)], [(-0.0, 1.0), (nan, 2.0)], "high"),
        4: (
            [(1.0, 1.0), (1.0, 1.0), (2.0, 2.0)],
            [(1.0, 1.0), (2.0, 2.0), (2.0, 2.0)],
            "",
        ),
        5: ([(1.0, 1.0)] * 2, [(2.0, 1.0)] * 2, "low"),
        None: ([(1.0, 1.0), (None, 1.0)], [(1.0, 1.0)], "low"),
    }
    old_df, new_df = (
        spark.createDataFrame(
            [(key, *row) for key, case in cases.items() for row in case[side] * repeats]
            + [(6, 1.0, float(side))],
            "id long, low double, high double",
        )
        for side in (0, 1)
    )
    expected = [
        (
            key,
            "changed",
            len(old_rows) * repeats,
            len(new_rows) * repeats,
            changed_columns,
        )
        for key, (old_rows, new_rows, changed_columns) in cases.items()
        if changed_columns is not None
    ]
    actual = collect_rows(diff_records(old_df, new_df, "id"))
    assert_same_rows(actual, [*expected, (6, "changed", 1, 1, "high")])


@pytest.mark.parametrize("repeats", [1, 150])
def test_diff_is_exact_when_key_filter_is_saturated(spark, monkeypatch, repeats):
    monkeypatch.setattr("stayflow.operators.differences._MOST_FILTER_WORDS", 1)
    nan = float("nan")
    cases = {
        -1: (
            [(None, 0.0), ("", nan), ("", None)],
            [("", None), ("", nan), (None, -0.0)],
            None,
        ),
        -2: ([("a", 1.0)] * repeats, [("a", 1.0)] * repeats, None),
        -3: ([], [(None, None)] * repeats, ("added", 0, repeats, None)),
        -4: ([(None, None)] * repeats, [], ("removed", repeats, 0, None)),
        -5: (
            [(None, None)],
            [(None, None)] * 2 * repeats,
            ("changed", 1, 2 * repeats, ""),
        ),
        None: ([], [("a", 1.0)], ("added", 0, 1, None)),
        **{
            key: ([("a", 1.0)], [(None, 1.0)], ("changed", 1, 1, "note"))
            for key in range(500)
        },
    }
    old_df, new_df = (
        spark.createDataFrame(
            [(key, *row) for key, case in cases.items() for row in case[side]],
            "id long, note string, amount double",
        )
        for side in (0, 1)
    )
    expected = [(key, *diff) for key, (_, _, diff) in cases.items() if diff]
    assert_same_rows(collect_rows(diff_records(old_df, new_df, "id")), expected)
    assert diff_records(old_df.limit(0), new_df.limit(0), "id").isEmpty()


def test_column_profile_handles_duplicates_nulls_and_equality_edge_cases(spark):
    nan, large_int = float("nan"), 2**62
    df = spark.createDataFrame(
        [
            (large_int, large_int, 0.0, "", None),
            (large_int, large_int, -0.0, "", None),
            (large_int + 1, large_int, nan, "  ", None),
            (None, large_int, nan, "\t", None),
            (None, None, None, None, None),
            (1, None, 1.0, "éé", None),
            (1, None, 1.0, "éé", None),
        ],
        "id long, other long, amount double, note string, unused string",
    )
    assert collect_rows(profile_columns(df)) == [
        ("id", 7, 2, 3, None, None),
        ("other", 7, 3, 1, None, None),
        ("amount", 7, 1, 3, None, None),
        ("note", 7, 1, 5, 3, 4),
        ("unused", 7, 7, 0, 0, None),
    ]
    assert collect_rows(profile_columns(df.select("id", "note").limit(0))) == [
        ("id", 0, 0, 0, None, None),
        ("note", 0, 0, 0, 0, None),
    ]
