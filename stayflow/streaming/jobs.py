"""Streaming jobs that process new data since their last run, then return their output table.

Each job resumes from its checkpoint in ``target``, or uses a temporary target if none is given. To
keep a stream running, call its module's ``start`` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.changes.patched import PatchedTable
from stayflow.layers import views
from stayflow.sources.inputs import Sources
from stayflow.sources.target import Target
from stayflow.streaming import demand, matching, performance, silver, status


def stream_silver_bookings(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Validate and enrich new bookings, and append them to a silver table."""
    sources = Sources(spark, source)
    target = target or Target.temporary(spark)
    silver.start(
        sources.stream("bookings"), sources.listings, target
    ).awaitTermination()
    return target.read(silver.TABLE)


def stream_property_performance(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Update each listing's bookings, revenue and rating from the booking and review streams."""
    sources = Sources(spark, source)
    target = target or Target.temporary(spark)
    bookings = sources.stream("bookings")
    reviews = sources.stream("reviews")
    performance.start(
        bookings, reviews, views.build_listings_with_destination(sources), target
    ).awaitTermination()
    return PatchedTable(target, performance.TABLE).read()


def stream_booking_status(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Update the totals per destination and status from the booking updates stream."""
    sources = Sources(spark, source)
    target = target or Target.temporary(spark)
    status.start(
        sources.stream("booking_updates"), sources.listings, target
    ).awaitTermination()
    return target.read(status.TABLE)


def stream_daily_demand(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Count new bookings per destination and day, accepting rows up to three days late."""
    sources = Sources(spark, source)
    target = target or Target.temporary(spark)
    updates = sources.stream("booking_updates")
    demand.start(
        updates, views.build_listings_with_destination(sources), target
    ).awaitTermination()
    return target.read(demand.TABLE)


def stream_review_matching(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Incrementally join reviews and stays, matching new rows against new and historical ones."""
    sources = Sources(spark, source)
    target = target or Target.temporary(spark)
    bookings = sources.stream("bookings")
    reviews = sources.stream("reviews")
    matching.start(bookings, reviews, target).awaitTermination()
    return target.read(matching.TABLE)
