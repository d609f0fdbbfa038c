"""Incrementally update the performance table from the booking and review streams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count
from pyspark.sql.streaming import StreamingQuery

from stayflow.changes.patched import PatchedTable
from stayflow.functions.exact import money_sum
from stayflow.layers.performance import (
    METRIC_COLUMNS,
    with_activity_metrics,
    filter_active_reviews,
    build_metric_columns,
    select_performance_columns,
)
from stayflow.layers.silver import filter_valid_bookings
from stayflow.plans.tables import PERFORMANCE
from stayflow.sources.scratch import release_materialized, materialize
from stayflow.sources.target import Target
from stayflow.streaming.sinks import create_empty_batch, update_table

TABLE = "live_property_performance"


def start(
    bookings: DataFrame,
    reviews: DataFrame,
    listings: DataFrame,
    target: Target,
    every: str | None = None,
) -> StreamingQuery:
    """Initialize the location-enriched ``listings`` at zero, then upsert each batch's changed rows.

    Batches contain running totals rather than deltas, so applying one is idempotent.
    """
    table = PatchedTable(target, TABLE)
    if not table.exists():
        initial_df = select_performance_columns(
            with_activity_metrics(
                listings, create_empty_batch(bookings), create_empty_batch(reviews)
            )
        )
        table.create(
            initial_df, "property_id", PERFORMANCE.comment, PERFORMANCE.properties
        )

    def apply_batch(totals: DataFrame, _: int) -> None:
        metrics = materialize(
            totals.withColumns(build_metric_columns()).select(
                "property_id", *METRIC_COLUMNS
            )
        )
        table.patch(
            target.read(table.base).drop(*METRIC_COLUMNS).join(metrics, "property_id")
        )
        release_materialized(metrics)

    return update_table(
        compute_running_totals(bookings, reviews), target, TABLE, apply_batch, every
    )


def compute_running_totals(bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate both streams into the per-listing totals that ``build_metric_columns`` needs.

    Sums include every row, while id counts are distinct. State holds one entry per id and one per
    listing, so a hot listing's ids are distributed across all partitions.
    """
    valid_bookings = filter_valid_bookings(bookings)
    active_reviews = filter_active_reviews(reviews)
    ids = _union_by_name(
        valid_bookings.select("property_id", "booking_id"),
        active_reviews.select("property_id", "review_id"),
    )
    contributions = _union_by_name(
        deduplicate_within_batches(ids).dropDuplicates(),
        valid_bookings.select("property_id", "total_amount"),
        active_reviews.select("property_id", "rating", "is_deleted"),
    )
    return contributions.groupBy("property_id").agg(
        count("booking_id").alias("booking_count"),
        count("review_id").alias("review_count"),
        count("is_deleted").alias("live_review_rows"),
        money_sum("total_amount").alias("true_revenue"),
        avg("rating").alias("mean_rating"),
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle or state.

    Streaming ``dropDuplicates`` has no partial aggregation, so every copy of a heavily duplicated
    row would otherwise be shuffled to the single task that holds its state.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
