"""Clean up source data quality issues that the daily layers intentionally leave in place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, nullif, trim, when

from stayflow.layers.performance import filter_active_reviews
from stayflow.operators.latest import latest_rows
from stayflow.sources.inputs import Sources
from stayflow.stays.selection import stays

RATING_SCALE = (1.0, 5.0)


def has_valid_rating() -> Column:
    """Check whether a review's rating is within ``RATING_SCALE``."""
    return col("rating").between(*RATING_SCALE)


def normalized_property_type() -> Column:
    """Return the trimmed, lowercase property type, or null if it is blank."""
    return nullif(lower(trim("property_type")), lit(""))


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review, unless that version is deleted."""
    return filter_active_reviews(latest_rows(reviews, "review_id"))


def clean_sources(sources: Sources) -> Sources:
    """Keep deduplicated stays and active reviews, normalize property types, null invalid values."""
    valid_price = when(col("base_price") > 0, col("base_price"))
    valid_rating = when(has_valid_rating(), col("rating"))
    listings = sources.listings.withColumns(
        {"property_type": normalized_property_type(), "base_price": valid_price}
    )
    return sources.replacing(
        property_listings=listings,
        bookings=stays(sources.bookings),
        reviews=current_reviews(sources.reviews).withColumn("rating", valid_rating),
    )
