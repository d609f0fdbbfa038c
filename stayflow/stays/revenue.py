"""Stay revenue by destination and month, by segment, and by guest cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from stayflow.functions.dates import month_index, month_start, nights
from stayflow.functions.exact import MONEY_TOTAL_TYPE, money_sum_or_zero
from stayflow.operators.quantiles import exact_quantiles
from stayflow.pricing.segments import SEGMENT_KEYS


def monthly_destination_revenue(stays: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate stays, nights and revenue by destination and check-in month.

    Includes year-to-date revenue and revenue for the same month of the prior year.
    """
    monthly_totals = (
        stays.join(listings.select("property_id", "destination_id"), "property_id")
        .groupBy("destination_id", month_start("check_in").alias("check_in_month"))
        .agg(
            count("*").alias("stay_count"),
            F.sum(nights()).alias("nights"),
            money_sum_or_zero("total_amount").alias("revenue"),
        )
    )
    month = month_index("check_in_month")
    windows = {
        "revenue_year_before": (
            Window.partitionBy("destination_id").orderBy(month).rangeBetween(-12, -12)
        ),
        "revenue_year_to_date": (
            Window.partitionBy("destination_id", year("check_in_month")).orderBy(month)
        ),
    }
    return monthly_totals.withColumns(
        {
            name: F.sum("revenue").over(window).cast(MONEY_TOTAL_TYPE)
            for name, window in windows.items()
        }
    )


def realized_rates(stays: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each segment's realized nightly rates (quartiles, mean) and paid-to-listed ratio."""
    amount = col("total_amount")
    price = col("base_price")
    priced_listings = (
        listings.filter(price > 0).select("property_id", *SEGMENT_KEYS, price).dropna()
    )
    paid_stays = stays.filter(amount > 0).join(priced_listings, "property_id")
    percentiles = {"p25_rate": 25, "median_rate": 50, "p75_rate": 75}
    sums = {
        "stay_count": lit(1),
        "paid": amount,
        "nights": nights(),
        "listed": nights() * price,
    }
    total_paid = col("paid").cast("double")
    return exact_quantiles(
        paid_stays, SEGMENT_KEYS, amount.cast("double") / nights(), percentiles, sums
    ).select(
        *SEGMENT_KEYS,
        "stay_count",
        *percentiles,
        (total_paid / col("nights")).alias("avg_nightly_rate"),
        (total_paid / col("listed").cast("double")).alias("paid_to_listed"),
    )


def cohort_retention(stays: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for guest cohorts defined by month of first stay.

    Stays are pre-aggregated by guest and month so that high-volume guests, such as agencies, do
    not skew the window partitions.
    """
    guest_months = (
        stays.filter(col("user_id").isNotNull())
        .join(listings, "property_id", "semi")
        .groupBy("user_id", month_start("check_in").alias("month"))
        .agg(F.sum("total_amount").alias("spent"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_activity = guest_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_guests"), money_sum_or_zero("spent").alias("revenue")
    )
    # Every guest is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_guests").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_guests",
        cohort_size.alias("cohort_size"),
        (col("active_guests") / cohort_size).alias("retention_rate"),
        "revenue",
    )
