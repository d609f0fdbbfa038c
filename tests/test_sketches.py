"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
from pyspark.sql.functions import desc

from stayflow.layers.sql import SILVER_BOOKINGS, SILVER_PROPERTIES
from stayflow.sketches import jobs
from stayflow.sketches.heavy_hitters import heavy_hitters
from tests.compare import connect_duckdb, collect_rows, settings


def assert_heavy_hitters(
    actual: list[tuple], exact_counts: Counter, min_share: float
) -> None:
    total = exact_counts.total()
    estimates = {key: estimate for key, estimate, _ in actual}
    assert len(estimates) == len(actual) and all(row[2] == total for row in actual)
    assert {
        key for key, count in exact_counts.items() if count >= min_share * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.75 * min_share * total
        assert 0 <= exact_counts[key] - estimate <= 0.25 * min_share * total


def test_approx_quartiles_are_within_one_percent_rank_error(spark, source):
    exact_result = connect_duckdb(source).sql(
        f"SELECT property_type, destination_id, list(base_price::DOUBLE)"
        f" FROM ({SILVER_PROPERTIES}) GROUP BY 1, 2"
    )
    prices_by_segment = {row[:2]: row[2] for row in exact_result.fetchall()}
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(jobs.approx_segment_benchmarks(spark, source))
    }
    assert actual.keys() == prices_by_segment.keys()
    for segment, (listing_count, price_count, *estimates) in actual.items():
        prices = sorted(
            price for price in prices_by_segment[segment] if price is not None
        )
        assert (listing_count, price_count) == (
            len(prices_by_segment[segment]),
            len(prices),
        )
        for p, estimate in zip((0.25, 0.5, 0.75), estimates, strict=True):
            low = math.floor((p - 0.01) * (price_count - 1))
            high = math.ceil((p + 0.01) * (price_count - 1))
            assert (
                prices[low] <= estimate <= prices[high] if prices else estimate is None
            )


def test_approx_distinct_guests_is_within_tolerance_at_every_cube_level(spark, source):
    exact_result = connect_duckdb(source).sql(
        f"""SELECT destination_id, date_trunc('month', check_in)::DATE AS month,
                   count(*), count(DISTINCT user_id)
            FROM ({SILVER_BOOKINGS}) SEMI JOIN destinations USING (destination_id)
            WHERE user_id IS NOT NULL GROUP BY CUBE (destination_id, month) HAVING count(*) > 0"""
    )
    expected = {row[:2]: row[2:] for row in exact_result.fetchall()}
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(jobs.approx_distinct_guests(spark, source))
    }
    assert actual.keys() == expected.keys()
    for group, (row_count, guest_count) in expected.items():
        assert actual[group][0] == row_count
        assert abs(actual[group][1] - guest_count) <= max(0.05 * guest_count, 2)


def test_approx_busiest_properties_is_within_error_bounds(spark, source):
    actual = collect_rows(jobs.approx_busiest_properties(spark, source))
    for table in ("bookings", "reviews"):
        count_sql = f"SELECT property_id, count(*) FROM {table} WHERE property_id NOT NULL GROUP BY 1"
        exact_counts = Counter(dict(connect_duckdb(source).sql(count_sql).fetchall()))
        assert_heavy_hitters(
            [row[1:] for row in actual if row[0] == table], exact_counts, 0.001
        )


def test_heavy_hitters_when_sketch_capacity_is_repeatedly_exceeded(spark):
    ids = (np.random.default_rng(1).zipf(1.3, 30_000) % 10**6 + 2**60).tolist()
    df = spark.createDataFrame([(id_,) for id_ in [*ids, None]], "id bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        for input_df in (df, df.orderBy(desc("id"))):
            assert_heavy_hitters(
                collect_rows(heavy_hitters(input_df, "id", 0.04)), Counter(ids), 0.04
            )
