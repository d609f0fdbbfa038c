"""Host-level performance and mispricing metrics, used to target pricing recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from stayflow.pricing.rules import OVERPRICED, UNDERPRICED


def host_portfolios(recommendations: DataFrame) -> DataFrame:
    """Aggregate by non-null host ID. Unlabeled listings count as neither under- nor overpriced."""
    label = col("pricing_recommendation")
    price_gap_key = struct(
        col("actual_price") - col("predicted_optimal_price"), "property_id"
    )
    most_underpriced = F.min(when(label == UNDERPRICED, price_gap_key))
    return (
        recommendations.filter(col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(
            count("*").alias("property_count"),
            count_distinct("destination_id").alias("destination_count"),
            F.sum("booking_count").alias("total_bookings"),
            avg("avg_review_rating").alias("avg_rating"),
            count_if(label == UNDERPRICED).alias("underpriced_count"),
            count_if(label == OVERPRICED).alias("overpriced_count"),
            most_underpriced["property_id"].alias("most_underpriced_id"),
        )
    )
