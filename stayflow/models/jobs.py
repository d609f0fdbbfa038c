"""Jobs that train a model on the source tables and score every eligible row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayflow.layers import views
from stayflow.layers.silver import filter_valid_bookings
from stayflow.models import cancellation, manipulation, recommendations
from stayflow.models.arrivals import forecast_arrivals
from stayflow.models.comment_rating import predict_comment_ratings
from stayflow.models.elasticity import estimate_price_elasticity
from stayflow.models.listing_price import predict_listing_prices
from stayflow.models.nightly_prices import predict_nightly_prices
from stayflow.models.peer_groups import cluster_listings
from stayflow.models.rating_bias import compute_adjusted_ratings
from stayflow.models.themes import extract_listing_themes
from stayflow.sources.inputs import Sources
from stayflow.stays.selection import reservations, stays


def bias_adjusted_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Compute each listing's rating, adjusted for guests who consistently rate high or low."""
    sources = Sources(spark, source)
    return compute_adjusted_ratings(sources.reviews, sources.listings)


def learned_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster listings into eight peer groups by price and size."""
    return cluster_listings(Sources(spark, source).listings)


def learned_price_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict each listing's price from its destination, property type and size."""
    return predict_listing_prices(
        views.build_listings_with_destination(Sources(spark, source))
    )


def demand_price_elasticity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the elasticity of bookings with respect to listed price for each segment."""
    return estimate_price_elasticity(views.booked(Sources(spark, source)))


def dynamic_nightly_prices(
    spark: SparkSession,
    source: str,
    first_night: date = date(2025, 7, 1),
    horizon: int = 90,
) -> DataFrame:
    """Predict each listing's future nightly prices from season, weekday, booking pace and rating."""
    sources = Sources(spark, source)
    tables = (
        stays(sources.bookings),
        sources.listings,
        sources.reviews,
        sources.destinations,
    )
    return predict_nightly_prices(*tables, first_night, horizon)


def cancellation_risk_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict each booking's cancellation probability, for risk-adjusting booked revenue."""
    sources = Sources(spark, source)
    scored_df = cancellation.with_cancellation_risk(
        reservations(sources.bookings), sources.listings
    )
    return scored_df.select(
        "booking_id", "data_role", "was_cancelled", "cancel_probability"
    )


def revenue_at_risk(
    spark: SparkSession, source: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Estimate cancellation losses on open bookings by destination and check-in month."""
    sources = Sources(spark, source)
    return cancellation.revenue_at_risk(
        reservations(sources.bookings), sources.listings, as_of
    )


def destination_demand_forecast(
    spark: SparkSession, source: str, cutoff: date = date(2025, 4, 7)
) -> DataFrame:
    """Forecast twelve weeks of arrivals per destination, with actuals for comparison."""
    sources = Sources(spark, source)
    bookings = filter_valid_bookings(sources.bookings)
    return forecast_arrivals(bookings, sources.listings, sources.destinations, cutoff)


def guest_recommendations(
    spark: SparkSession, source: str, cutoff: date = date(2025, 4, 1)
) -> DataFrame:
    """Recommend ten listings per guest, based on bookings made before the cutoff."""
    sources = Sources(spark, source)
    bookings = filter_valid_bookings(sources.bookings)
    history = recommendations.booking_history(bookings, sources.listings, cutoff)
    return recommendations.recommend(history)


def comment_rating_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict each review's rating from its text, so that unrated reviews can be included."""
    return predict_comment_ratings(Sources(spark, source).reviews)


def review_topics(spark: SparkSession, source: str) -> DataFrame:
    """Extract the top three themes that guests praise or complain about for each listing."""
    sources = Sources(spark, source)
    return extract_listing_themes(sources.reviews, sources.listings)


def suspicious_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Score how likely each active review is to be fake, and list the triggered signals."""
    sources = Sources(spark, source)
    return manipulation.score_suspicious_reviews(
        sources.reviews, sources.bookings, sources.listings
    )
