"""Booking filters. A stay is the latest version of a booking, if valid and not cancelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stayflow.layers.silver import VALID_CHECKOUT, filter_valid_bookings
from stayflow.operators.latest import latest_rows


def is_cancelled() -> Column:
    """Return a null-safe predicate that is true when the status is exactly ``cancelled``."""
    return col("status").eqNullSafe("cancelled")


def is_stay() -> Column:
    """Return a predicate for bookings that cover at least one night and are not cancelled."""
    return VALID_CHECKOUT.holds() & ~is_cancelled()


def reservations(bookings: DataFrame) -> DataFrame:
    """Deduplicate bookings to their latest version, then keep valid ones, even if cancelled."""
    return filter_valid_bookings(latest_rows(bookings, "booking_id"))


def stays(bookings: DataFrame) -> DataFrame:
    """Deduplicate bookings to their latest version, then keep valid, non-cancelled ones."""
    return latest_rows(bookings, "booking_id").filter(is_stay())
