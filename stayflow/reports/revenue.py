"""Booking revenue reports at the listing, destination and market level.

Inputs are listings with ``true_revenue``, the sum of their bookings without review join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from stayflow.functions.exact import MONEY_TOTAL_TYPE
from stayflow.operators.joins import lookup_join
from stayflow.operators.ranking import descending_order, top_k_per_group
from stayflow.operators.running import (
    magnitude_band,
    sum_before,
    sum_overall,
    with_running_aggregates,
)
from stayflow.sources.scratch import materialize


def revenue_overstatement(activity: DataFrame) -> DataFrame:
    """Compare each listing's true revenue with reported revenue inflated by review join fan-out."""
    return activity.select(
        "property_id",
        "true_revenue",
        "live_review_rows",
        col("total_revenue").alias("reported_revenue"),
        (col("total_revenue") - col("true_revenue"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("overstated_by"),
    )


def top_earners_per_destination(activity: DataFrame, n: int = 20) -> DataFrame:
    """Return each destination's top ``n`` listings by revenue, with their share of its total."""
    listings = activity.withColumnRenamed("true_revenue", "revenue")
    order = descending_order("revenue", "property_id")
    top_listings = top_k_per_group(
        listings, ["destination_id"], order, n, "revenue_rank"
    )
    totals = listings.groupBy("destination_id").agg(F.sum("revenue").alias("total"))
    return lookup_join(top_listings, totals, ["destination_id"]).select(
        "destination_id",
        "revenue_rank",
        "property_id",
        "title",
        "revenue",
        _share(col("revenue"), col("total")).alias("revenue_share"),
    )


def revenue_concentration(activity: DataFrame) -> DataFrame:
    """Rank listings by revenue, with the cumulative total and share. Ties get identical values."""
    revenue = col("revenue")
    listings = materialize(
        activity.select("property_id", col("true_revenue").alias("revenue"))
    )
    revenue_counts = listings.groupBy("revenue").agg(count("*").alias("listings"))
    group_revenue = revenue * col("listings")
    cumulative_revenue = (col("earned_above") + group_revenue).cast(MONEY_TOTAL_TYPE)
    ranked_df = with_running_aggregates(
        revenue_counts,
        keys=[],
        order=-revenue,
        band=magnitude_band(-revenue),
        listings_above=sum_before(col("listings")),
        earned_above=sum_before(group_revenue),
        total=sum_overall(group_revenue),
    ).select(
        "revenue",
        (col("listings_above") + 1).alias("revenue_rank"),
        cumulative_revenue.alias("cumulative_revenue"),
        _share(cumulative_revenue, col("total")).alias("cumulative_share"),
    )
    return lookup_join(listings, ranked_df, ["revenue"])


def _share(amount: Column, total: Column) -> Column:
    return try_divide(amount.cast("double"), total.cast("double"))
