"""Jobs that process the update tables.

Jobs that maintain a table are idempotent, and initialize it from the snapshot if it does not yet
exist in ``target``. A temporary target is used when ``target`` is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stayflow.changes import backfill, history, incremental, merge, notifications
from stayflow.layers import views
from stayflow.layers.performance import filter_active_reviews
from stayflow.operators.latest import latest_rows
from stayflow.plans.tables import OWNERSHIP
from stayflow.sources import schemas
from stayflow.sources.inputs import Sources
from stayflow.sources.target import Target

HISTORY_TABLE = "listing_history"


def current_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest record for each booking, with its source row count."""
    return latest_rows(
        Sources(spark, source).bookings, "booking_id", source_rows=count("*")
    )


def booking_upsert(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Upsert booking updates into the stored table and return each booking with its change type."""
    return merge.with_change_type(
        _merged(merge.BOOKINGS, spark, source, target), merge.BOOKINGS
    )


def review_upsert(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Merge edits, deletions and restores into the stored reviews and return the active ones."""
    active_reviews = filter_active_reviews(
        _merged(merge.REVIEWS, spark, source, target)
    )
    return active_reviews.select(*schemas.REVIEWS).drop("is_deleted")


def listing_history(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each listing's price and segment."""
    sources = Sources(spark, source)
    target = target or Target.temporary(spark)
    versions = history.listing_history(
        sources.listings, sources.read("listing_updates")
    )
    target.write(
        HISTORY_TABLE,
        versions,
        "Versions of each listing's price and segment",
        OWNERSHIP,
    )
    return target.read(HISTORY_TABLE)


def booking_price_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return the listing price as of each booking's creation time."""
    sources = Sources(spark, source)
    bookings = sources.bookings.union(
        sources.read("booking_updates").drop("received_at")
    )
    return history.prices_at_booking(
        bookings, sources.listings, sources.read("listing_updates")
    )


def incremental_performance_refresh(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Refresh the stored performance metrics of listings affected by the three update tables."""
    sources = Sources(spark, source)
    target = target or Target.temporary(spark)
    updates = {table: sources.read(table) for table in schemas.UPDATES}
    incremental.initialize(sources, target)
    incremental.apply_updates(target, updates, sources.destinations)
    return incremental.get_performance_table(target).read()


def recommendation_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return listings whose pricing recommendation changes after applying the listing updates."""
    before = Sources(spark, source)
    listings = notifications.upsert_listings(
        before.listings, before.read("listing_updates")
    )
    after = before.replacing(property_listings=listings)
    return notifications.find_changed_recommendations(
        views.build_price_recommendations(before),
        views.build_price_recommendations(after),
    )


def silver_bookings_month_backfill(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Backfill booking updates into silver partitions as late data and return a monthly report."""
    sources = Sources(spark, source)
    target = target or Target.temporary(spark)
    late_bookings = sources.read("booking_updates")
    if not target.find(backfill.MONTHLY_SILVER):
        backfill.write_monthly_partitions(target, sources.bookings, sources.listings)
    backfill.backfill(target, late_bookings, sources.listings)
    return backfill.monthly_report(target)


def _merged(
    table: merge.CurrentTable, spark: SparkSession, source: str, target: Target | None
) -> DataFrame:
    sources = Sources(spark, source)
    target = target or Target.temporary(spark)
    merge.initialize_from_snapshot(target, table, sources.read(table.snapshot))
    merge.merge_updates(target, table, sources.read(table.updates))
    return table.stored_in(target).read()
