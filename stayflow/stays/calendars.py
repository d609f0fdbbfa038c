"""Listing calendar metrics: occupancy, double bookings, vacancy gaps and idle listings.

Stays are pre-aggregated by listing and dates before any window function. Window partition size is
therefore bounded by the date range, regardless of how many stays a listing has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    greatest,
    last_day,
    least,
    lit,
    posexplode,
    sequence,
    to_date,
    when,
    zeroifnull,
)

from stayflow.functions.dates import month_index, month_start, nights
from stayflow.operators.joins import lookup_join


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return the stays that overlap others at the same listing, with their overlap counts.

    Uses a sweep line to avoid a pairwise self-join: a stay overlaps every stay that checks in
    before its check-out, except itself and those that check out on or before its check-in.
    """
    interval_keys = ["property_id", "check_in", "check_out"]
    stays_with_property = stays.filter(col("property_id").isNotNull())
    # On the same day, departures sort before arrivals.
    endpoints = posexplode(array("check_out", "check_in")).alias("is_arrival", "day")
    events = stays_with_property.groupBy(*interval_keys).count().select("*", endpoints)

    running_window = Window.partitionBy("property_id").orderBy("day", "is_arrival")
    running_arrivals = F.sum(col("count") * col("is_arrival")).over(running_window)
    running_departures = F.sum("count").over(running_window) - running_arrivals
    overlaps = (
        events.withColumn(
            "term",
            when(col("is_arrival") == 1, -running_departures).otherwise(
                running_arrivals
            ),
        )
        .groupBy(*interval_keys)
        .agg((F.sum("term") - 1).alias("overlap_count"))
        .filter(col("overlap_count") > 0)
    )
    return lookup_join(stays_with_property, overlaps, interval_keys, "inner").select(
        "booking_id", *interval_keys, "overlap_count"
    )


def monthly_occupancy(stays: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute booked nights, occupied nights and earned revenue per known listing and month.

    Each stay is split across the months it covers. Its nights in a month are encoded as a bitmask,
    so overlapping stays merge with a bitwise OR without exploding to one row per night.
    """
    max_month_offset = month_index(date_sub("check_out", 1)) - month_index("check_in")
    month = col("stay_month")
    days_in_month = dayofmonth(last_day(month))
    start = greatest(datediff("check_in", month), lit(0))
    end = least(datediff("check_out", month), days_in_month)
    prorated_revenue = (
        zeroifnull(col("total_amount").cast("double")) * (end - start) / nights()
    )
    occupied_nights = bit_count(bit_or(_bit_mask(end) - _bit_mask(start)))
    return (
        stays.withColumn("month_no", explode(sequence(lit(0), max_month_offset)))
        .withColumn("stay_month", add_months(month_start("check_in"), "month_no"))
        .groupBy("property_id", "stay_month")
        .agg(
            F.sum(end - start).alias("booked_nights"),
            occupied_nights.alias("occupied_nights"),
            (occupied_nights / days_in_month).alias("occupancy_rate"),
            F.sum(prorated_revenue).alias("earned_revenue"),
        )
        .join(listings.select("property_id"), "property_id")
    )


def vacancy_gaps(stays: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the vacant date ranges between stays for each known listing."""
    arrivals = stays.groupBy("property_id", "check_in").agg(
        F.max("check_out").alias("check_out")
    )
    preceding_window = (
        Window.partitionBy("property_id")
        .orderBy("check_in")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        arrivals.join(listings.select("property_id"), "property_id")
        .select(
            "property_id",
            F.max("check_out").over(preceding_window).alias("gap_start"),
            col("check_in").alias("gap_end"),
        )
        .withColumn("vacant_nights", datediff("gap_end", "gap_start"))
        .filter(col("vacant_nights") > 0)
    )


def idle_properties(
    recommendations: DataFrame, stays: DataFrame, report_day: date, cutoff: date
) -> DataFrame:
    """Return listings created before ``cutoff`` with no stay ending after it.

    Each row includes the listing's idle days and pricing recommendation.
    """
    last_stays = stays.groupBy("property_id").agg(
        F.max("check_out").alias("last_check_out")
    )
    listed_date = to_date("created_at")
    idle_since = coalesce("last_check_out", listed_date)
    return (
        recommendations.filter(listed_date < lit(cutoff))
        .join(last_stays, "property_id", "left")
        .filter(idle_since <= lit(cutoff))
        .select(
            "property_id",
            "host_id",
            "destination_id",
            "last_check_out",
            datediff(lit(report_day), idle_since).alias("idle_days"),
            "pricing_recommendation",
        )
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)
