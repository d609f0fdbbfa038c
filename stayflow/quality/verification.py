"""Verify that reviews were written by the booking guest after a valid stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, when

from stayflow.operators.joins import lookup_join
from stayflow.operators.latest import latest_rows
from stayflow.stays.selection import is_stay


def with_booking(reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add a ``booked`` struct from the latest version of each review's booking, null if unmatched.

    Reviews with a null ``booking_id`` use ``review_id`` as the join key to avoid null-key skew.
    """
    booking_details = struct(
        "property_id", "user_id", "check_out", is_stay().alias("is_stay")
    )
    booking_lookup = (
        latest_rows(bookings, "booking_id")
        .select("booking_id", booking_details)
        .toDF("key", "facts")
    )
    keyed_reviews = reviews.withColumn("key", coalesce("booking_id", "review_id"))
    return lookup_join(keyed_reviews, booking_lookup, ["key"]).select(
        *reviews.columns,
        when(col("booking_id").isNotNull(), col("facts")).alias("booked"),
    )


def booking_checks() -> dict[str, Column]:
    """Return the conditions a ``with_booking`` row must satisfy, keyed by failure reason.

    Comparisons evaluate to null when a value is missing.
    """
    return {
        "no_booking": col("booking_id").isNotNull(),
        "unknown_booking": col("booked").isNotNull(),
        "other_property": col("property_id") == col("booked.property_id"),
        "other_guest": col("user_id") == col("booked.user_id"),
        "no_stay": col("booked.is_stay"),
        "too_early": to_date("created_at") >= col("booked.check_out"),
    }


def with_verdict(reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``verdict``: the first failed check against the latest booking row, or ``verified``."""
    failures = (
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in booking_checks().items()
    )
    return with_booking(reviews, bookings).select(
        *reviews.columns, coalesce(*failures, lit("verified")).alias("verdict")
    )
