"""Mergeable HyperLogLog sketches of distinct guests per destination and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from stayflow.functions.dates import month_start

# A sketch takes at most 8 KB and has a standard error of about 0.8%.
_LOG2_REGISTERS = 14


def guest_sketches(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Count bookings and sketch guests per destination and check-in month, skipping null users."""
    return (
        bookings.filter(col("user_id").isNotNull())
        .join(listings.select("property_id", "destination_id"), "property_id")
        .groupBy("destination_id", month_start("check_in").alias("check_in_month"))
        .agg(
            count("*").alias("booking_rows"),
            hll_sketch_agg("user_id", _LOG2_REGISTERS).alias("guests"),
        )
    )


def roll_up(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests over a cube of destination and month. A null key means "all"."""
    return sketches.cube("destination_id", "check_in_month").agg(
        F.sum("booking_rows").alias("booking_rows"),
        hll_sketch_estimate(hll_union_agg("guests")).alias("approx_guests"),
    )
