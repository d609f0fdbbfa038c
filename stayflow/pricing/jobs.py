"""Jobs that explain and evaluate price recommendations, computed directly from the sources."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayflow.layers import views
from stayflow.layers.silver import filter_valid_bookings
from stayflow.pricing import advice, backtest, comparables, segments, settling
from stayflow.sources.inputs import Sources


def segment_benchmarks(spark: SparkSession, source: str) -> DataFrame:
    """Compute the size, mean price and exact price quartiles of every segment."""
    return segments.segment_benchmarks(
        views.build_listings_with_destination(Sources(spark, source))
    )


def segment_peer_means(spark: SparkSession, source: str) -> DataFrame:
    """Compare each listing's bookings and rating with its segment's means."""
    return segments.segment_peer_means(
        views.build_segment_peers(Sources(spark, source))
    )


def price_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find listings with outlier prices that distort their segment's benchmark."""
    return segments.price_outliers(
        views.build_listings_with_destination(Sources(spark, source))
    )


def pricing_rule_scenarios(spark: SparkSession, source: str) -> DataFrame:
    """Compare pricing labels under an alternative rating cap, demand weight or tolerance band."""
    return advice.pricing_rule_scenarios(
        views.build_segment_peers(Sources(spark, source))
    )


def pricing_backtest(
    spark: SparkSession,
    source: str,
    first_day: date = date(2023, 4, 1),
    last_day: date = date(2025, 4, 1),
) -> DataFrame:
    """Backtest pricing labels as of past quarter starts against subsequent bookings."""
    sources = Sources(spark, source)
    as_of_dates = backtest.quarter_starts(first_day, last_day)
    return backtest.backtest(
        views.build_listings_with_destination(sources),
        sources.bookings,
        sources.reviews,
        as_of_dates,
    )


def repricing_opportunity(spark: SparkSession, source: str) -> DataFrame:
    """Compare booked-night revenue at listed and recommended prices, by destination and label."""
    sources = Sources(spark, source)
    return advice.repricing_opportunity(
        views.build_price_recommendations(sources),
        filter_valid_bookings(sources.bookings),
    )


def repricing_rounds(spark: SparkSession, source: str) -> DataFrame:
    """Simulate the prices that listings converge to if hosts repeatedly apply the recommendations."""
    return settling.reprice_until_converged(
        views.build_price_recommendations(Sources(spark, source))
    )


def nearby_comparables(spark: SparkSession, source: str) -> DataFrame:
    """Return each listing's five nearest peers within five kilometres, with their prices."""
    return comparables.nearby_comparables(
        views.build_listings_with_destination(Sources(spark, source))
    )
