"""Current-state tables with one row per key, and the logic to upsert batches into them.

An incoming row replaces the stored row only if it is a newer version, so updates may be late,
duplicated, out of order or batched arbitrarily. A merge scans the table once for the incoming keys
and writes only the inserted and updated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from stayflow.changes.patched import PatchedTable
from stayflow.operators.latest import latest_rows, version_order
from stayflow.plans.tables import OWNERSHIP
from stayflow.sources import schemas
from stayflow.sources.scratch import (
    release_materialized,
    materialize,
    materialize_measured,
)
from stayflow.sources.target import Target


@dataclass(frozen=True)
class CurrentTable:
    """Definition of a current-state table with the columns of the raw ``updates`` table.

    An additional ``_snapshot`` column preserves the snapshot row once an update replaces it.
    """

    name: str
    key: str
    snapshot: str
    updates: str

    @property
    def columns(self) -> list[str]:
        return list(schemas.UPDATES[self.updates])

    def stored_in(self, target: Target) -> PatchedTable:
        return PatchedTable(target, self.name)


BOOKINGS = CurrentTable("current_bookings", "booking_id", "bookings", "booking_updates")
REVIEWS = CurrentTable("current_reviews", "review_id", "reviews", "review_updates")
LISTINGS = CurrentTable(
    "current_listings", "property_id", "property_listings", "listing_updates"
)


@dataclass(frozen=True)
class MergePlan:
    """The uncommitted changes that a batch of updates makes to a stored table.

    ``changes`` holds the ``size`` rows to upsert. Each has a ``_replaced`` struct containing the
    stored row it replaces, or null for an insert.
    """

    stored: PatchedTable
    key: str
    changes: DataFrame
    size: int

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the planned upserts applied, without committing them."""
        unchanged_df = df.join(self.changes, self.key, "anti")
        return unchanged_df.unionByName(self.changes.drop("_replaced"))

    def commit(self) -> None:
        """Commit all changes atomically, skipping the write if there are none."""
        if self.size:
            self.stored.patch(self.changes)


def initialize_from_snapshot(
    target: Target, table: CurrentTable, snapshot: DataFrame
) -> None:
    """Create the table from the latest snapshot row per key, unless it already exists."""
    target_table = table.stored_in(target)
    if target_table.exists():
        return
    update_schema = schemas.UPDATES[table.updates]
    missing_columns = {
        name: dtype
        for name, dtype in update_schema.items()
        if name not in snapshot.columns
    }
    missing_columns["_snapshot"] = f"struct<{schemas.ddl(table.updates)}>"
    initial_df = latest_rows(snapshot, table.key).withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )
    comment = (
        f"The current version of each {table.key}, kept up to date from {table.updates}"
    )
    target_table.create(initial_df, table.key, comment, OWNERSHIP)


def plan_merge(target: Target, table: CurrentTable, updates: DataFrame) -> MergePlan:
    """Find the incoming rows that have a new key or are newer than the stored version.

    The batch is deduplicated by key before any join, so a key with many versions does not cause
    skew, and Spark knows whether the key set is small enough to broadcast.
    """
    target_table = table.stored_in(target)
    latest_updates = materialize(latest_rows(updates.select(*table.columns), table.key))
    matched_df = (
        target_table.read()
        .join(latest_updates, table.key, "semi")
        .select(table.key, "_snapshot", struct(*table.columns).alias("_replaced"))
    )
    order_columns = version_order(table.columns, table.key)
    existing_row = col("_replaced")
    is_newer = struct(*order_columns) > struct(
        *(existing_row[name].alias(name) for name in order_columns)
    )
    snapshot_row = when(existing_row["received_at"].isNull(), existing_row).otherwise(
        col("_snapshot")
    )
    changes, metrics = materialize_measured(
        latest_updates.join(matched_df, table.key, "left")
        .filter(existing_row.isNull() | is_newer)
        .withColumn("_snapshot", snapshot_row),
        size=count("*"),
    )
    release_materialized(latest_updates)
    return MergePlan(target_table, table.key, changes, metrics["size"])


def merge_updates(target: Target, table: CurrentTable, updates: DataFrame) -> None:
    """Upsert a batch atomically. A failure partway through leaves the table unchanged."""
    plan = plan_merge(target, table, updates)
    plan.commit()
    release_materialized(plan.changes)


def with_change_type(df: DataFrame, table: CurrentTable) -> DataFrame:
    """Select the snapshot columns and add each record's change type relative to the snapshot."""
    columns = list(schemas.SNAPSHOTS[table.snapshot])
    matches_snapshot = struct(*columns) == struct(
        *(f"_snapshot.{name}" for name in columns)
    )
    change_type = (
        when(col("received_at").isNull() | matches_snapshot, "unchanged")
        .when(col("_snapshot").isNull(), "inserted")
        .otherwise("updated")
    )
    return df.select(*columns, change_type.alias("change_kind"))
