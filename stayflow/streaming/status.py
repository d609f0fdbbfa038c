"""Streaming booking totals per destination and status, based on each booking's latest version."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stayflow.changes.merge import BOOKINGS, plan_merge, initialize_from_snapshot
from stayflow.functions.dates import nights
from stayflow.functions.exact import money_sum_or_zero
from stayflow.layers.silver import filter_valid_bookings
from stayflow.plans.tables import OWNERSHIP
from stayflow.sources.scratch import release_materialized
from stayflow.sources.target import Target
from stayflow.streaming.sinks import create_empty_batch, update_table

TABLE = "live_booking_status"
VERSIONS = replace(BOOKINGS, name="live_booking_versions")

_LAST_BATCH_KEY = "last_batch"


def start(
    updates: DataFrame, listings: DataFrame, target: Target, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the totals and the latest version of each booking."""
    initialize_from_snapshot(target, VERSIONS, create_empty_batch(updates))
    if not target.find(TABLE):
        empty_totals = _aggregate_totals(
            _compute_contributions(
                create_empty_batch(updates).withColumn("sign", lit(1)), listings
            )
        )
        target.write(
            TABLE,
            empty_totals,
            "Current bookings per destination and status",
            OWNERSHIP,
        )
    return update_table(
        updates, target, TABLE, partial(apply_batch, target, listings), every
    )


def apply_batch(
    target: Target, listings: DataFrame, updates: DataFrame, batch_id: int
) -> None:
    """Add the latest booking versions to the totals and retract the versions they supersede.

    The totals are written first, together with the batch id. A retried batch therefore skips
    them and only completes the version merge.
    """
    merge = plan_merge(target, VERSIONS, updates)
    if merge.size and target.describe(TABLE).properties.get(_LAST_BATCH_KEY) != str(
        batch_id
    ):
        additions = merge.changes.select(*VERSIONS.columns, lit(1).alias("sign"))
        retractions = merge.changes.select("_replaced.*", lit(-1))
        deltas = _compute_contributions(additions.union(retractions), listings)
        totals = _aggregate_totals(target.read(TABLE).unionByName(deltas))
        target.write(TABLE, totals, properties={_LAST_BATCH_KEY: str(batch_id)})
    merge.commit()
    release_materialized(merge.changes)


def _compute_contributions(versions: DataFrame, listings: DataFrame) -> DataFrame:
    sign = col("sign")
    return (
        filter_valid_bookings(versions)
        .join(listings.select("property_id", "destination_id"), "property_id")
        .select(
            "destination_id",
            "status",
            sign.alias("booking_count"),
            (sign * nights()).alias("nights"),
            (sign * col("total_amount")).alias("amount"),
        )
    )


def _aggregate_totals(contributions: DataFrame) -> DataFrame:
    totals = contributions.groupBy("destination_id", "status").agg(
        F.sum("booking_count").alias("booking_count"),
        F.sum("nights").alias("nights"),
        money_sum_or_zero("amount").alias("amount"),
    )
    return totals.filter(col("booking_count") > 0)
