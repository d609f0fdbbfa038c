"""Compare recent and lifetime ratings to detect listings with declining quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, unix_date

from stayflow.layers.performance import filter_active_reviews


def rating_trend(
    reviews: DataFrame, listings: DataFrame, recent_days: int = 90
) -> DataFrame:
    """Compute rolling and lifetime average ratings per known listing and date with a rating.

    Reviews are pre-aggregated by day to keep window partitions small for heavily reviewed listings.
    """
    daily_ratings = (
        filter_active_reviews(reviews)
        .filter(col("rating").isNotNull() & col("created_at").isNotNull())
        .groupBy("property_id", to_date("created_at").alias("review_date"))
        .agg(F.count("*").alias("day_count"), F.sum("rating").alias("day_total"))
        .join(listings.select("property_id"), "property_id")
        .withColumn("day_no", unix_date("review_date"))
    )
    lifetime_window = Window.partitionBy("property_id").orderBy("day_no")
    rolling_window = lifetime_window.rangeBetween(1 - recent_days, 0)
    count = F.sum("day_count")
    total = F.sum("day_total")
    return daily_ratings.select(
        "property_id",
        "review_date",
        "day_count",
        count.over(rolling_window).alias("recent_count"),
        (total.over(rolling_window) / count.over(rolling_window)).alias(
            "recent_rating"
        ),
        (total.over(lifetime_window) / count.over(lifetime_window)).alias(
            "lifetime_rating"
        ),
    )
