"""Gold layer: booking, revenue and rating metrics per listing.

Bookings and reviews are each aggregated to one row per listing before joining, so the cost stays
linear even under skew, such as one listing holding a third of both tables.

*Reported* revenue matches the existing dashboards. It counts every booking once per active review
row of its listing, reproducing the fan-out of joining both tables to the listing before summing.
*Exact* revenue is the sum without that fan-out.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    zeroifnull,
)

from stayflow.functions.exact import MONEY_TOTAL_TYPE, money_sum, round_measure

Revenue = Literal["reported", "exact"]

# Listing dimensions shared by both gold tables.
DIMENSION_COLUMNS = (
    "property_id",
    "title",
    "property_type",
    "destination",
    "country",
    "state_or_province",
    "bedrooms",
    "bathrooms",
    "max_guests",
)
METRIC_COLUMNS = ("booking_count", "total_revenue", "avg_review_rating", "review_count")


def filter_active_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews that are not soft-deleted. Rows with a null ``is_deleted`` are dropped."""
    return reviews.filter(~col("is_deleted"))


def aggregate_bookings(bookings: DataFrame) -> DataFrame:
    """Count distinct bookings and sum revenue per listing. The sum includes duplicate rows."""
    return bookings.groupBy("property_id").agg(
        count_distinct("booking_id").alias("booking_count"),
        money_sum("total_amount").alias("true_revenue"),
    )


def aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """Compute the distinct count, row count and mean rating of active reviews per listing."""
    return (
        filter_active_reviews(reviews)
        .groupBy("property_id")
        .agg(
            count_distinct("review_id").alias("review_count"),
            count("*").alias("live_review_rows"),
            avg("rating").alias("mean_rating"),
        )
    )


def build_metric_columns(revenue: Revenue = "reported") -> dict[str, Column]:
    """Build the output metric expressions from the booking and review aggregates.

    The aggregates are null for listings with no activity.
    """
    if revenue not in ("reported", "exact"):
        raise ValueError(f"revenue must be 'reported' or 'exact', not {revenue!r}")
    fanout_factor = greatest("live_review_rows", lit(1)) if revenue == "reported" else 1
    return {
        **_zero_if_null(
            "booking_count", "true_revenue", "review_count", "live_review_rows"
        ),
        "total_revenue": (zeroifnull("true_revenue") * fanout_factor).cast(
            MONEY_TOTAL_TYPE
        ),
        "avg_review_rating": round_measure(col("mean_rating"), 2),
    }


def with_booking_totals(properties: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``booking_count`` and ``true_revenue`` to every row of ``properties``."""
    joined = properties.join(aggregate_bookings(bookings), "property_id", "left")
    return joined.withColumns(_zero_if_null("booking_count", "true_revenue"))


def with_activity_metrics(
    properties: DataFrame,
    bookings: DataFrame,
    reviews: DataFrame,
    revenue: Revenue = "reported",
) -> DataFrame:
    """Add the columns from ``build_metric_columns`` to every row of ``properties``.

    ``bookings`` must contain only valid bookings. If a caller selects no booking metrics or no
    review metrics, Spark prunes the corresponding table from the plan.
    """
    return (
        properties.join(aggregate_bookings(bookings), "property_id", "left")
        .join(aggregate_reviews(reviews), "property_id", "left")
        .withColumns(build_metric_columns(revenue))
        .drop("mean_rating")
    )


def select_performance_columns(activity: DataFrame) -> DataFrame:
    """Select the performance table's columns from the output of ``with_activity_metrics``."""
    return activity.select(
        *DIMENSION_COLUMNS, col("base_price").alias("avg_base_price"), *METRIC_COLUMNS
    )


def gold_property_performance(
    properties: DataFrame,
    bookings: DataFrame,
    reviews: DataFrame,
    revenue: Revenue = "reported",
) -> DataFrame:
    """Build the performance table from both silver tables and the bronze reviews.

    Returns one row per listing, including listings with no activity. Duplicate listing rows are
    collapsed: reported revenue counts the silver bookings again for each duplicate, while exact
    revenue counts them once.
    """
    row_metrics = select_performance_columns(
        with_activity_metrics(properties, bookings, reviews, revenue)
    )
    revenue_agg = money_sum if revenue == "reported" else F.max
    return (
        row_metrics.groupBy(
            *(name for name in row_metrics.columns if name != "total_revenue")
        )
        .agg(revenue_agg("total_revenue").alias("total_revenue"))
        .select(*row_metrics.columns)
    )


def _zero_if_null(*names: str) -> dict[str, Column]:
    return {name: zeroifnull(name) for name in names}
