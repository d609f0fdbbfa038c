"""Count new bookings per destination and day from the booking updates stream.

Exact distinct counts require retaining every ID seen. IDs are stored in a table partitioned by day
to avoid unbounded streaming state. Each micro-batch reads and rewrites only the affected
partitions, which for a live feed are the last four days.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, make_dt_interval, to_date
from pyspark.sql.streaming import StreamingQuery

from stayflow.layers.silver import filter_valid_bookings
from stayflow.plans.tables import OWNERSHIP
from stayflow.sources.target import Target, get_partition_names
from stayflow.streaming.sinks import create_empty_batch, update_table

TABLE = "live_daily_demand"
DAILY_BOOKINGS_TABLE = "live_daily_bookings"
MAX_DELAY_HOURS = 72


def start(
    updates: DataFrame,
    listings: DataFrame,
    target: Target,
    every: str | None = None,
    max_delay_hours: int = MAX_DELAY_HOURS,
) -> StreamingQuery:
    """Start a query that counts valid bookings received within ``max_delay_hours`` of creation.

    ``listings`` holds the listings with a known destination; bookings with no match are dropped.
    """
    created_at = col("created_at")
    deadline = created_at + make_dt_interval(hours=lit(max_delay_hours))
    timely = (
        filter_valid_bookings(updates)
        .filter(col("received_at").between(created_at, deadline))
        .select(
            "booking_id",
            "property_id",
            to_date(created_at).alias("booking_day"),
            "received_at",
        )
    )
    if not target.find(TABLE):
        empty_df = _deduplicate_bookings(
            _join_destinations(create_empty_batch(timely), listings)
        )
        target.write(
            DAILY_BOOKINGS_TABLE,
            empty_df,
            "The bookings made each day",
            OWNERSHIP,
            col("booking_day"),
        )
        target.write(
            TABLE,
            _aggregate_daily_counts(empty_df),
            "New bookings per destination and day",
            OWNERSHIP,
        )
    return update_table(
        timely, target, TABLE, partial(apply_batch, target, listings), every
    )


def apply_batch(target: Target, listings: DataFrame, timely: DataFrame, _: int) -> None:
    """Idempotently merge a micro-batch into its daily partitions and recompute their counts."""
    booking_day = col("booking_day")
    affected_days = get_partition_names(timely, booking_day)
    if not affected_days:
        return
    combined_bookings = target.read(DAILY_BOOKINGS_TABLE, affected_days).unionByName(
        _join_destinations(timely, listings)
    )
    target.replace_partitions(
        DAILY_BOOKINGS_TABLE,
        _deduplicate_bookings(combined_bookings),
        booking_day,
        affected_days,
    )
    unchanged_counts = target.read(TABLE).filter(
        ~booking_day.cast("string").isin(sorted(affected_days))
    )
    target.write(
        TABLE,
        unchanged_counts.unionByName(
            _aggregate_daily_counts(target.read(DAILY_BOOKINGS_TABLE, affected_days))
        ),
    )


def _join_destinations(timely: DataFrame, listings: DataFrame) -> DataFrame:
    return timely.join(listings.select("property_id", "destination_id"), "property_id")


def _deduplicate_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy(
        "destination_id", "booking_day", "booking_id", "property_id"
    ).agg(F.min("received_at").alias("received_at"))


def _aggregate_daily_counts(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("destination_id", "booking_day").agg(
        count_distinct("booking_id").alias("new_bookings"),
        count_distinct("property_id").alias("booked_properties"),
        F.min("received_at").alias("first_received_at"),
    )
