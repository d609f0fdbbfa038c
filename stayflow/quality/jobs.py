"""Data quality jobs for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stayflow.changes import merge
from stayflow.changes.notifications import find_changed_recommendations
from stayflow.layers import views
from stayflow.operators.latest import RECENCY_COLUMNS
from stayflow.plans.tables import OWNERSHIP
from stayflow.quality import audits, booking_rules, cleaning, relistings, verification
from stayflow.sources import schemas
from stayflow.sources.inputs import Sources
from stayflow.sources.target import Target
from stayflow.streaming.demand import MAX_DELAY_HOURS

QUARANTINE_TABLE = "quarantine_bookings"

RECORD_KEYS = {"bookings": "booking_id", "reviews": "review_id"}

# Child table, key column and parent table.
FOREIGN_KEYS = (
    ("property_listings", "destination_id", "destinations"),
    ("bookings", "property_id", "property_listings"),
    ("reviews", "property_id", "property_listings"),
    ("reviews", "booking_id", "bookings"),
)


def checkout_expectation_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the bookings checked, passed and dropped by the checkout rule."""
    sources = Sources(spark, source)
    return booking_rules.checkout_counts(sources.bookings, sources.listings)


def rejected_bookings(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Overwrite the quarantine table with bookings excluded from silver and the reject reasons."""
    sources = Sources(spark, source)
    target = target or Target.temporary(spark)
    rejected = booking_rules.rejected_bookings(sources.bookings, sources.listings)
    target.write(
        QUARANTINE_TABLE,
        rejected,
        "Booking rows that do not reach silver, and why",
        OWNERSHIP,
    )
    return target.read(QUARANTINE_TABLE)


def booking_rule_report(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly failure rates for the booking rules that warn without dropping rows."""
    sources = Sources(spark, source)
    return booking_rules.rule_report(sources.bookings, sources.listings)


def layer_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile monthly booking counts and amounts to gold, showing where rows are dropped."""
    sources = Sources(spark, source)
    return booking_rules.reconcile_layers(
        sources.bookings, sources.listings, sources.destinations
    )


def source_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile null, distinct and blank counts and max length per column of the four sources."""
    sources = Sources(spark, source)
    profiles = {
        table: audits.profile_columns(sources.read(table))
        for table in schemas.SNAPSHOTS
    }
    return _union_with_labels("table_name", profiles)


def source_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate booking and review IDs, classified as exact copies or conflicting versions."""
    sources = Sources(spark, source)
    findings = {
        table: audits.find_duplicate_keys(sources.read(table), key)
        for table, key in RECORD_KEYS.items()
    }
    return _union_with_labels("table_name", findings)


def orphan_reference_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count orphaned rows and unreferenced parent keys for each foreign key."""
    read_table = Sources(spark, source).read
    findings = {
        f"{child}.{key}": audits.check_referential_integrity(
            read_table(child), read_table(parent), key
        )
        for child, key, parent in FOREIGN_KEYS
    }
    return _union_with_labels("child_column", findings)


def review_verification(spark: SparkSession, source: str) -> DataFrame:
    """Check that each active review was written by the booking guest after a stay at the listing."""
    sources = Sources(spark, source)
    reviews = cleaning.current_reviews(sources.reviews)
    reviews_with_verdict = verification.with_verdict(reviews, sources.bookings)
    return reviews_with_verdict.select(
        "review_id", "property_id", "booking_id", "verdict"
    )


def relisted_home_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group duplicate listings of the same property."""
    return relistings.group_duplicate_listings(Sources(spark, source).listings)


def advice_after_cleaning(spark: SparkSession, source: str) -> DataFrame:
    """Find pricing recommendations affected by duplicates, cancellations or data entry errors."""
    raw = Sources(spark, source)
    return find_changed_recommendations(
        views.build_price_recommendations(raw),
        views.build_price_recommendations(cleaning.clean_sources(raw)),
    )


def update_delivery_lag(
    spark: SparkSession, source: str, late_hours: int = MAX_DELAY_HOURS
) -> DataFrame:
    """Report delivery lag and late counts for changes and new records, by update table and date."""
    sources = Sources(spark, source)
    keys = ["table_name"]
    updates_by_table, snapshot_keys_by_table = {}, {}
    for table in (merge.BOOKINGS, merge.REVIEWS, merge.LISTINGS):
        name = table.updates
        record_id = col(table.key).alias("record_id")
        updates_by_table[name] = sources.read(name).select(
            record_id, "created_at", *RECENCY_COLUMNS
        )
        snapshot_keys_by_table[name] = sources.read(table.snapshot).select(record_id)
    updates = _union_with_labels("table_name", updates_by_table)
    existing_records = _union_with_labels("table_name", snapshot_keys_by_table)
    new_record_lag = audits.first_arrival_lag(
        updates, existing_records, keys, late_hours
    )
    lag_report = audits.delivery_lag(updates, keys, late_hours).join(
        new_record_lag, [*keys, "received_on"], "left"
    )
    return lag_report.fillna(0, ["new_records", "late_new_records"])


def _union_with_labels(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    labelled_dfs = (
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.union, labelled_dfs)
