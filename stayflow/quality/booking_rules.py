"""Booking validation rules and row reconciliation across layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from stayflow.functions.dates import month_start, nights
from stayflow.functions.exact import money_sum_or_zero
from stayflow.layers.silver import VALID_CHECKOUT
from stayflow.operators.expectations import Rule, failure_counts

WARNING_RULES = (
    VALID_CHECKOUT,
    Rule("positive_amount", "total_amount > 0"),
    Rule(
        "known_status", "status IN ('pending', 'confirmed', 'completed', 'cancelled')"
    ),
    Rule("within_capacity", "guests_count >= 1 AND guests_count <= max_guests"),
    Rule("booked_ahead", "to_date(created_at) <= check_in"),
)


def checkout_counts(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row of checkout rule passes and drops by reason for bookings at known listings."""
    return bookings.join(listings, "property_id", "semi").agg(
        lit(VALID_CHECKOUT.name).alias("rule_name"),
        count("*").alias("checked_rows"),
        count_if(VALID_CHECKOUT.holds()).alias("passed_rows"),
        count_if(VALID_CHECKOUT.fails()).alias("dropped_rows"),
        *(
            count_if(condition).alias(f"{reason}_rows")
            for reason, condition in _invalid_date_conditions().items()
        ),
    )


def rejected_bookings(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Return exactly the booking rows excluded from silver, each with its first reject reason."""
    reject_conditions = {
        "unknown_property": col("is_listed").isNull(),
        **_invalid_date_conditions(),
    }
    reject_reason = coalesce(
        *(when(condition, reason) for reason, condition in reject_conditions.items())
    )
    listing_lookup = listings.select("property_id", lit(True).alias("is_listed"))
    return (
        bookings.join(listing_lookup, "property_id", "left")
        .select(*bookings.columns, reject_reason.alias("reject_reason"))
        .filter(col("reject_reason").isNotNull())
    )


def rule_report(
    bookings: DataFrame, listings: DataFrame, rules: Sequence[Rule] = WARNING_RULES
) -> DataFrame:
    """Compute each rule's failure rate by booking month, for bookings at known listings."""
    bookings_with_capacity = bookings.join(
        listings.select("property_id", "max_guests"), "property_id"
    )
    bookings_with_month = bookings_with_capacity.withColumn(
        "created_month", month_start("created_at")
    )
    failure_rate = col("failed_rows") / col("checked_rows")
    return failure_counts(bookings_with_month, rules, ["created_month"]).withColumn(
        "failure_rate", failure_rate
    )


def reconcile_layers(
    bookings: DataFrame, listings: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Aggregate row counts, booking counts and amounts by booking month and last layer reached."""
    destination_lookup = destinations.select(
        "destination_id", lit(True).alias("is_known")
    )
    listing_lookup = listings.join(destination_lookup, "destination_id", "left").select(
        "property_id", col("is_known").isNotNull().alias("is_located")
    )
    outcome = (
        when(col("is_located").isNull(), "no_property")
        .when(VALID_CHECKOUT.fails(), "invalid_stay")
        .when(col("is_located"), "in_gold")
        .otherwise("silver_only")
    )
    monthly_row_count = F.sum("row_count").over(Window.partitionBy("created_month"))
    return (
        bookings.join(listing_lookup, "property_id", "left")
        .groupBy(
            month_start("created_at").alias("created_month"), outcome.alias("outcome")
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("booking_id").alias("booking_count"),
            money_sum_or_zero("total_amount").alias("amount"),
        )
        .withColumn("row_share", col("row_count") / monthly_row_count)
    )


def _invalid_date_conditions() -> dict[str, Column]:
    return {
        "null_date": nights().isNull(),
        "same_day": nights() == 0,
        "reversed": nights() < 0,
    }
