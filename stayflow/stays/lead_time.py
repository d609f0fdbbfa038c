"""Booking lead-time metrics: cancellations by lead time, and booking pace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from stayflow.functions.dates import lead_days, month_start, nights
from stayflow.functions.exact import money_sum_or_zero
from stayflow.stays.selection import is_cancelled

# Band label -> minimum days from booking to check-in.
LEAD_BANDS = {"0-6": 0, "7-29": 7, "30-89": 30, "90+": 90}
PACE_DAYS = (0, 7, 14, 30, 60, 90)


def lead_band(days: Column) -> Column:
    """Return the band label for a lead time, or ``unknown`` if it is null or negative."""
    bands = (
        when(days >= min_days, label)
        for label, min_days in reversed(LEAD_BANDS.items())
    )
    return coalesce(*bands, lit("unknown"))


def cancellations(reservations: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate booked and cancelled counts and amounts by property type and lead-time band."""
    amount = col("total_amount")
    return (
        reservations.join(
            listings.select("property_id", "property_type"), "property_id"
        )
        .groupBy("property_type", lead_band(lead_days()).alias("lead_band"))
        .agg(
            count("*").alias("booking_count"),
            count_if(is_cancelled()).alias("cancelled_count"),
            (count_if(is_cancelled()) / count("*")).alias("cancellation_rate"),
            money_sum_or_zero(amount).alias("booked_amount"),
            money_sum_or_zero(when(is_cancelled(), amount)).alias("cancelled_amount"),
        )
    )


def booking_pace(
    reservations: DataFrame, listings: DataFrame, days_before: Sequence[int] = PACE_DAYS
) -> DataFrame:
    """Count on-the-books bookings and nights per destination, check-in month and ``days_before``.

    All offsets are computed in a single aggregation and then exploded into rows.
    """
    return (
        reservations.filter(col("created_at").isNotNull())
        .join(listings.select("property_id", "destination_id"), "property_id")
        .groupBy("destination_id", month_start("check_in").alias("check_in_month"))
        .agg(array(*(_on_the_books_at(days) for days in days_before)).alias("pace"))
        .select("destination_id", "check_in_month", inline("pace"))
    )


def _on_the_books_at(days_before: int) -> Column:
    """Build an aggregate of the bookings and nights active ``days_before`` days before check-in.

    A cancelled booking's last update date is treated as its cancellation date.
    """
    as_of_date = date_sub("check_in", days_before)
    not_yet_cancelled = ~is_cancelled() | (to_date("updated_at") > as_of_date)
    is_on_books = (to_date("created_at") <= as_of_date) & not_yet_cancelled
    return struct(
        lit(days_before).alias("days_before"),
        count_if(is_on_books).alias("bookings_on_books"),
        F.sum(when(is_on_books, nights()).otherwise(0)).alias("nights_on_books"),
    )
