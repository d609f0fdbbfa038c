"""Match reviews to their bookings, regardless of arrival order.

A matching row can arrive arbitrarily late, so both sides must be retained indefinitely. Each side
is stored once, in a narrow table instead of streaming state. A micro-batch joins only its own rows
to the other side, using batch joins that Spark can broadcast or split for skew, and appends only
new rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, to_date
from pyspark.sql.streaming import StreamingQuery

from stayflow.layers.performance import filter_active_reviews
from stayflow.layers.silver import filter_valid_bookings
from stayflow.operators.joins import lookup_join
from stayflow.plans.tables import OWNERSHIP
from stayflow.sources.scratch import release_materialized, materialize
from stayflow.sources.target import Target
from stayflow.streaming.sinks import update_table

TABLE = "live_review_matches"
CHECKOUTS_TABLE = "live_checkouts"
REVIEW_DATES_TABLE = "live_review_dates"

_JOIN_KEYS = ["booking_id", "property_id"]


def start(
    bookings: DataFrame, reviews: DataFrame, target: Target, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each review-to-booking match exactly once."""
    checkouts = (
        filter_valid_bookings(bookings).select(*_JOIN_KEYS, "check_out").dropna()
    )
    reviewed_at = col("created_at").alias("reviewed_at")
    review_dates = (
        filter_active_reviews(reviews)
        .select(*_JOIN_KEYS, "review_id", reviewed_at)
        .dropna()
    )
    if not target.find(TABLE):
        target.clear(
            CHECKOUTS_TABLE,
            checkouts.schema,
            "Every checkout day of each stay",
            OWNERSHIP,
        )
        target.clear(
            REVIEW_DATES_TABLE,
            review_dates.schema,
            "When each live review was written",
            OWNERSHIP,
        )
        comment = "Reviews written within 30 days of the end of their stay"
        target.clear(
            TABLE,
            match_reviews_to_checkouts(checkouts, review_dates).schema,
            comment,
            OWNERSHIP,
        )
    combined = checkouts.unionByName(review_dates, allowMissingColumns=True)
    return update_table(combined, target, TABLE, partial(apply_batch, target), every)


def apply_batch(target: Target, arrived: DataFrame, _: int) -> None:
    """Append both sides, then their matches. Each step skips existing rows, so it is idempotent."""
    batch = materialize(arrived.distinct())
    checkouts = batch.select(*_JOIN_KEYS, "check_out").dropna()
    review_dates = batch.select(*_JOIN_KEYS, "review_id", "reviewed_at").dropna()
    other_checkouts = target.read(CHECKOUTS_TABLE).join(
        checkouts, checkouts.columns, "anti"
    )
    _append_new_rows(target, CHECKOUTS_TABLE, checkouts)
    _append_new_rows(target, REVIEW_DATES_TABLE, review_dates)

    matches = match_reviews_to_checkouts(
        checkouts, target.read(REVIEW_DATES_TABLE)
    ).union(match_reviews_to_checkouts(other_checkouts, review_dates))
    _append_new_rows(target, TABLE, matches := materialize(matches))
    release_materialized(matches)
    release_materialized(batch)


def match_reviews_to_checkouts(
    checkouts: DataFrame, review_dates: DataFrame, max_days: int = 30
) -> DataFrame:
    """Return reviews written up to ``max_days`` after checkout in any version of their booking."""
    days_to_review = datediff(to_date("reviewed_at"), "check_out")
    return (
        lookup_join(review_dates, checkouts, _JOIN_KEYS, "inner")
        .filter(days_to_review.between(0, max_days))
        .select(
            "review_id",
            *_JOIN_KEYS,
            "check_out",
            "reviewed_at",
            days_to_review.alias("days_to_review"),
        )
    )


def _append_new_rows(target: Target, table: str, df: DataFrame) -> None:
    """Append unseen rows. The table is semi-joined first, so a small batch never shuffles it."""
    if target.describe(table).folders:
        df = df.join(
            target.read(table).join(df, df.columns, "semi"), df.columns, "anti"
        )
    target.append(table, df)
