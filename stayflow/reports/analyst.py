"""The five standard reports on the two gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stayflow.functions.exact import money_mean, money_sum, rating_mean
from stayflow.operators.ranking import descending_order, top_k

# Per report: the sort metric, followed by tie-breaker columns that uniquely identify a row.
SORT_COLUMNS = {
    "top_properties_by_revenue": ("total_revenue", "property_id"),
    "property_type_summary": ("total_revenue", "property_type"),
    "top_destinations": ("total_bookings", "destination", "country"),
    "recommendation_distribution": ("property_count", "pricing_recommendation"),
    "high_demand_properties": ("demand_index", "property_id"),
}

_LISTING_COLUMNS = ("property_id", "title", "property_type", "destination")


def top_properties_by_revenue(performance: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` listings with the highest revenue."""
    metric_cols = (
        "booking_count",
        "total_revenue",
        "avg_review_rating",
        "avg_base_price",
    )
    listings = performance.select(*_LISTING_COLUMNS, "country", *metric_cols)
    return top_k(listings, report_order("top_properties_by_revenue"), n)


def property_type_summary(performance: DataFrame) -> DataFrame:
    """Summarize listings, bookings, revenue, mean rating and price per type, ordered by revenue."""
    mean_price = money_mean(col("avg_base_price")).alias("avg_price")
    type_metrics = performance.groupBy("property_type").agg(
        *_group_metrics(), mean_price
    )
    return type_metrics.orderBy(report_order("property_type_summary"))


def top_destinations(performance: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` most booked destinations, merging those with the same name and country."""
    destination_metrics = performance.groupBy("destination", "country").agg(
        *_group_metrics()
    )
    return top_k(destination_metrics, report_order("top_destinations"), n)


def recommendation_distribution(prediction: DataFrame) -> DataFrame:
    """Return the listing count, mean prices and mean price gap per pricing recommendation."""
    actual_price = col("actual_price")
    predicted_price = col("predicted_optimal_price")
    distribution = prediction.groupBy("pricing_recommendation").agg(
        count("*").alias("property_count"),
        money_mean(actual_price).alias("avg_actual_price"),
        money_mean(predicted_price).alias("avg_predicted_price"),
        money_mean(predicted_price - actual_price).alias("avg_price_gap"),
    )
    return distribution.orderBy(report_order("recommendation_distribution"))


def high_demand_properties(
    prediction: DataFrame, threshold: float = 1.5, n: int = 25
) -> DataFrame:
    """Return the top ``n`` listings by demand index, among those above ``threshold``."""
    price_cols = ("actual_price", "predicted_optimal_price")
    high_demand_listings = prediction.filter(col("demand_index") > threshold).select(
        *_LISTING_COLUMNS,
        *price_cols,
        "demand_index",
        "avg_review_rating",
        "pricing_recommendation",
    )
    return top_k(high_demand_listings, report_order("high_demand_properties"), n)


def build_reports(
    performance: DataFrame, prediction: DataFrame
) -> dict[str, DataFrame]:
    """Build all five reports, keyed by name."""
    return {
        "top_properties_by_revenue": top_properties_by_revenue(performance),
        "property_type_summary": property_type_summary(performance),
        "top_destinations": top_destinations(performance),
        "recommendation_distribution": recommendation_distribution(prediction),
        "high_demand_properties": high_demand_properties(prediction),
    }


def report_order(report_name: str) -> list[Column]:
    """Return the sort expressions for a report."""
    return descending_order(*SORT_COLUMNS[report_name])


def _group_metrics() -> list[Column]:
    """Build the shared aggregates. Rated listings are weighted equally, not by review count."""
    return [
        count("*").alias("num_properties"),
        F.sum("booking_count").alias("total_bookings"),
        money_sum("total_revenue").alias("total_revenue"),
        rating_mean(col("avg_review_rating")).alias("avg_rating"),
    ]
