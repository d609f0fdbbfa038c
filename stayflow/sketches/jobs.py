"""Approximate aggregation jobs that trade a documented error for lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayflow.layers import views
from stayflow.layers.silver import filter_valid_bookings
from stayflow.plans.tables import OWNERSHIP
from stayflow.session import run_concurrently
from stayflow.sketches import guests, prices
from stayflow.sketches.heavy_hitters import heavy_hitters
from stayflow.sources.inputs import Sources
from stayflow.sources.target import Target

GUEST_SKETCHES_TABLE = "guest_sketches"


def approx_segment_benchmarks(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate price quartiles for each segment."""
    return prices.approx_benchmarks(
        views.build_listings_with_destination(Sources(spark, source))
    )


def approx_distinct_guests(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Write guest sketches per destination and month, and return estimates at each cube level."""
    sources = Sources(spark, source)
    target = target or Target.temporary(spark)
    sketches = guests.guest_sketches(
        filter_valid_bookings(sources.bookings),
        views.build_listings_with_destination(sources),
    )
    target.write(
        GUEST_SKETCHES_TABLE,
        sketches,
        "Guests per destination and month, sketched",
        OWNERSHIP,
    )
    return guests.roll_up(target.read(GUEST_SKETCHES_TABLE))


def approx_busiest_properties(spark: SparkSession, source: str) -> DataFrame:
    """Estimate which listings account for at least 0.1% of booking or review rows."""
    sources = Sources(spark, source)

    def find_hot_keys(table: str) -> DataFrame:
        hot_keys = heavy_hitters(sources.read(table), "property_id")
        return hot_keys.select(lit(table).alias("table_name"), "*")

    booking_hot_keys, review_hot_keys = run_concurrently(
        spark, find_hot_keys, ["bookings", "reviews"]
    )
    return booking_hot_keys.union(review_hot_keys)
