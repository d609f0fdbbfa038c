"""SCD Type 2 listing history and point-in-time price lookups for bookings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from stayflow.functions.dates import epoch_minutes
from stayflow.operators.asof import join_as_of
from stayflow.operators.joins import lookup_join
from stayflow.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from stayflow.sources.scratch import materialize

TRACKED_COLUMNS = ("base_price", "property_type", "destination_id")


def listing_history(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per version of a listing's price and segment, with its validity interval.

    Updates are ordered by event time, not arrival time, and no-op updates do not create a version.
    The snapshot row is the first version and has a null ``valid_from``. Listings without updates
    bypass the sort.
    """
    changes = _deduplicate_updates(updates, TRACKED_COLUMNS).withColumnRenamed(
        "updated_at", "valid_from"
    )
    snapshot = listings.select(
        "property_id",
        lit(None).cast("timestamp_ntz").alias("valid_from"),
        *TRACKED_COLUMNS,
    )
    valid_from = col("valid_from")
    state = struct(*TRACKED_COLUMNS)
    window_kwargs = {
        "keys": ["property_id"],
        "order": valid_from,
        "band": epoch_minutes(valid_from),
    }

    updated_ids = updates.select("property_id").distinct()
    states = snapshot.join(updated_ids, "property_id", "semi").unionByName(changes)
    previous = max_before(struct(valid_from, state.alias("state")))
    state_changes = materialize(
        with_running_aggregates(states, **window_kwargs, previous=previous)
        .filter(~state.eqNullSafe(col("previous.state")))
        .drop("previous")
    )
    versions = with_running_aggregates(
        state_changes,
        **window_kwargs,
        earlier=sum_before(lit(1)),
        valid_to=min_after(valid_from),
    )
    never_updated = snapshot.join(updated_ids, "property_id", "anti")
    return versions.unionByName(never_updated, allowMissingColumns=True).select(
        "property_id",
        (zeroifnull("earlier") + 1).cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def prices_at_booking(
    bookings: DataFrame, listings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Look up the latest price update as of each booking's creation, defaulting to the snapshot."""
    booking_times = bookings.select("booking_id", "property_id", "created_at")
    price_updates = _deduplicate_updates(updates, ["base_price"])
    snapshot = listings.select("property_id", struct("base_price").alias("snapshot"))
    has_update = col("update").isNotNull()
    has_snapshot = col("snapshot").isNotNull()
    price = when(has_update, col("update.base_price")).otherwise(
        col("snapshot.base_price")
    )
    price_source = (
        when(has_update, "update").when(has_snapshot, "snapshot").otherwise("none")
    )
    joined_df = join_as_of(
        booking_times,
        price_updates,
        "property_id",
        "created_at",
        "updated_at",
        into="update",
    )
    return (
        lookup_join(joined_df, snapshot, ["property_id"])
        .select(
            *booking_times.columns,
            price.alias("price_at_booking"),
            col("update.updated_at").alias("price_since"),
            price_source.alias("price_source"),
        )
        .distinct()
    )


def _deduplicate_updates(
    updates: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Keep the last received update per listing and event time, dropping null event times."""
    return (
        updates.filter(col("updated_at").isNotNull())
        .groupBy("property_id", "updated_at")
        .agg(F.max(struct("received_at", *tracked_columns)).alias("winner"))
        .select(
            "property_id", "updated_at", *(f"winner.{name}" for name in tracked_columns)
        )
    )
