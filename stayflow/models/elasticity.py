"""Estimate the price elasticity of demand for each segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    log1p,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from stayflow.pricing.segments import SEGMENT_KEYS


def estimate_price_elasticity(
    booking_totals: DataFrame, min_listings: int = 10
) -> DataFrame:
    """Fit a least-squares regression of log(1 + bookings) on log price for each segment.

    Expects the output of ``with_booking_totals``. Segments with fewer than ``min_listings`` priced
    listings, or only one distinct price, are excluded.
    """
    price = col("base_price")
    booking_count = col("booking_count")
    x, y = log(price), log1p(booking_count)
    demand_varies = F.min(booking_count) < F.max(booking_count)
    return (
        booking_totals.filter((price > 0) & col("property_type").isNotNull())
        .groupBy(*SEGMENT_KEYS)
        .agg(
            count("*").alias("property_count"),
            when(demand_varies, regr_slope(y, x)).otherwise(0.0).alias("elasticity"),
            when(demand_varies, regr_intercept(y, x))
            .otherwise(F.min(y))
            .alias("intercept"),
            when(demand_varies, regr_r2(y, x)).alias("r_squared"),
            (F.min(price) < F.max(price)).alias("price_varies"),
        )
        .filter(col("price_varies") & (col("property_count") >= min_listings))
        .drop("price_varies")
    )
