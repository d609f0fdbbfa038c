"""Backtest point-in-time price recommendations against subsequent bookings.

To avoid rebuilding the layers for each as-of date, bookings and reviews are aggregated to one row
per listing with its metrics for every date. Only those narrow rows are then exploded by date.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from stayflow.functions.dates import nights
from stayflow.functions.exact import money_sum_or_zero, round_measure
from stayflow.layers.performance import filter_active_reviews
from stayflow.layers.silver import filter_valid_bookings
from stayflow.pricing.advice import apply_rules
from stayflow.pricing.rules import STANDARD_RULES, PricingRules
from stayflow.pricing.segments import SEGMENT_KEYS, with_peer_totals
from stayflow.sources.scratch import materialize
from stayflow.stays.selection import stays

OUTCOME_MONTHS = 3


def quarter_starts(start_date: date, end_date: date) -> list[date]:
    """Return the calendar quarter starts from ``start_date`` to ``end_date``, inclusive."""
    years = range(start_date.year, end_date.year + 1)
    starts = (date(year, month, 1) for year in years for month in range(1, 13, 3))
    return [day for day in starts if start_date <= day <= end_date]


def backtest(
    listings: DataFrame,
    bookings: DataFrame,
    reviews: DataFrame,
    as_of_dates: Iterable[date],
    rules: PricingRules = STANDARD_RULES,
) -> DataFrame:
    """Aggregate listings and their stays booked in the next three months, by as-of date and label.

    ``listings`` must have a known destination. Recommendations use only rows created before the
    as-of date, but with their current values. Rows with a null creation time are excluded.
    """
    days = [lit(day) for day in sorted(set(as_of_dates))]
    if not days:
        raise ValueError("a backtest needs at least one advice day")
    listings_with_type = listings.filter(col("property_type").isNotNull())
    peers = with_peer_totals(
        _build_listing_snapshots(listings_with_type, bookings, reviews, days),
        ["advice_day", *SEGMENT_KEYS],
    )
    return (
        apply_rules(peers, rules)
        .groupBy("advice_day", "pricing_recommendation")
        .agg(
            count("*").alias("property_count"),
            count_if(col("outcome.stays") > 0).alias("booked_properties"),
            zeroifnull(F.sum("outcome.stays")).alias("stay_count"),
            zeroifnull(F.sum("outcome.nights")).alias("nights"),
            money_sum_or_zero("outcome.revenue").alias("revenue"),
        )
    )


def _build_listing_snapshots(
    listings: DataFrame, bookings: DataFrame, reviews: DataFrame, days: Sequence[Column]
) -> DataFrame:
    """Return each listing's prior metrics and later outcomes per as-of date after its creation."""
    metric_cols = ("booked", "rated", "outcome")
    snapshots = (
        struct(
            day.alias("advice_day"),
            *(col(name)[index].alias(name) for name in metric_cols),
        )
        for index, day in enumerate(days)
    )
    return materialize(
        listings.join(_bookings_before(bookings, days), "property_id", "left")
        .join(_ratings_before(reviews, days), "property_id", "left")
        .join(_stays_after(bookings, days), "property_id", "left")
        .select(*SEGMENT_KEYS, "base_price", "created_at", inline(array(*snapshots)))
        .filter(_created_on() < col("advice_day"))
        .select(
            "advice_day",
            *SEGMENT_KEYS,
            col("base_price").alias("actual_price"),
            zeroifnull("booked").alias("booking_count"),
            round_measure(col("rated"), 2).alias("avg_review_rating"),
            "outcome",
        )
    )


def _bookings_before(bookings: DataFrame, days: Sequence[Column]) -> DataFrame:
    """Count distinct bookings per listing whose first valid row there predates each as-of date."""
    counts = (count_if(col("first_made") < day) for day in days)
    return (
        filter_valid_bookings(bookings)
        .groupBy("property_id", "booking_id")
        .agg(F.min(_created_on()).alias("first_made"))
        .groupBy("property_id")
        .agg(array(*counts).alias("booked"))
    )


def _ratings_before(reviews: DataFrame, days: Sequence[Column]) -> DataFrame:
    avg_ratings = (avg(when(_created_on() < day, col("rating"))) for day in days)
    return (
        filter_active_reviews(reviews)
        .groupBy("property_id")
        .agg(array(*avg_ratings).alias("rated"))
    )


def _stays_after(bookings: DataFrame, days: Sequence[Column]) -> DataFrame:
    def aggregate_outcome(day: Column) -> Column:
        in_outcome_window = (_created_on() >= day) & (
            _created_on() < add_months(day, OUTCOME_MONTHS)
        )
        return struct(
            count_if(in_outcome_window).alias("stays"),
            F.sum(when(in_outcome_window, nights())).alias("nights"),
            F.sum(when(in_outcome_window, col("total_amount"))).alias("revenue"),
        )

    return (
        stays(bookings)
        .groupBy("property_id")
        .agg(array(*map(aggregate_outcome, days)).alias("outcome"))
    )


def _created_on() -> Column:
    return to_date("created_at")
