"""Non-materialized views that compute silver and gold metrics directly from the raw tables.

Ad hoc queries read only the tables and columns they need. These views assume that listings are
unique in the source, which avoids joining every booking to its listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayflow.layers.performance import (
    Revenue,
    with_activity_metrics,
    with_booking_totals,
    select_performance_columns,
)
from stayflow.layers.silver import join_destinations, filter_valid_bookings
from stayflow.pricing.advice import recommend_prices
from stayflow.pricing.segments import with_peer_totals
from stayflow.sources.inputs import Sources


def build_listings_with_destination(sources: Sources) -> DataFrame:
    """Return listings inner-joined to their destinations."""
    return join_destinations(sources.listings, sources.destinations)


def booked(sources: Sources) -> DataFrame:
    """Add booking count and true revenue to listings with a known destination. Reads no reviews."""
    return with_booking_totals(
        build_listings_with_destination(sources),
        filter_valid_bookings(sources.bookings),
    )


def build_listing_activity(
    sources: Sources, revenue: Revenue = "reported"
) -> DataFrame:
    """Add booking, revenue and rating metrics to listings with a known destination."""
    bookings, listings, reviews, destinations = sources.read_all(
        "bookings", "property_listings", "reviews", "destinations"
    )
    properties = join_destinations(listings, destinations)
    return with_activity_metrics(
        properties, filter_valid_bookings(bookings), reviews, revenue
    )


def build_property_performance(
    sources: Sources, revenue: Revenue = "reported"
) -> DataFrame:
    """Build a view with the same rows and columns as ``gold_property_performance``."""
    return select_performance_columns(build_listing_activity(sources, revenue))


def build_segment_peers(sources: Sources) -> DataFrame:
    """Return the listings that belong to a segment, with the segment totals added."""
    return with_peer_totals(
        _activity_with_property_type(sources).withColumnRenamed(
            "base_price", "actual_price"
        )
    )


def build_price_recommendations(sources: Sources) -> DataFrame:
    """Return the same listings, scores, recommended prices and labels as ``gold_price_prediction``."""
    return recommend_prices(_activity_with_property_type(sources))


def _activity_with_property_type(sources: Sources) -> DataFrame:
    return build_listing_activity(sources).filter(col("property_type").isNotNull())
