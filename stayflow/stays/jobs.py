"""Stay analytics jobs, computed directly from the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayflow.layers import views
from stayflow.plans.tables import OWNERSHIP
from stayflow.pricing.advice import recommend_prices
from stayflow.sources.inputs import Sources
from stayflow.sources.target import Target
from stayflow.stays import calendars, guests, lead_time, ratings, revenue
from stayflow.stays.selection import reservations, stays


def overlapping_stays(spark: SparkSession, source: str) -> DataFrame:
    """Find double bookings: stays that overlap by at least one night at the same listing."""
    return calendars.overlapping_stays(stays(Sources(spark, source).bookings))


def property_monthly_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Compute occupancy and earned revenue per listing for each month with an occupied night."""
    sources = Sources(spark, source)
    return calendars.monthly_occupancy(stays(sources.bookings), sources.listings)


def vacancy_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find vacant date ranges between stays, which are candidates for a discount."""
    sources = Sources(spark, source)
    return calendars.vacancy_gaps(stays(sources.bookings), sources.listings)


def idle_properties(
    spark: SparkSession,
    source: str,
    report_day: date = date(2025, 7, 1),
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Find listings created before ``cutoff`` and idle since, with pricing recommendations."""
    sources = Sources(spark, source)
    recommendations = recommend_prices(views.build_listing_activity(sources))
    return calendars.idle_properties(
        recommendations, stays(sources.bookings), report_day, cutoff
    )


def monthly_destination_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly stays and revenue per destination, with prior-year and YTD revenue."""
    sources = Sources(spark, source)
    return revenue.monthly_destination_revenue(
        stays(sources.bookings), views.build_listings_with_destination(sources)
    )


def segment_realized_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compare realized nightly rates with listed prices for each segment."""
    sources = Sources(spark, source)
    return revenue.realized_rates(
        stays(sources.bookings), views.build_listings_with_destination(sources)
    )


def guest_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly guest retention and revenue by first-stay cohort."""
    sources = Sources(spark, source)
    return revenue.cohort_retention(stays(sources.bookings), sources.listings)


def guest_value_scores(
    spark: SparkSession,
    source: str,
    target: Target | None = None,
    report_day: date = date(2025, 7, 1),
) -> DataFrame:
    """Write and return each guest's stay count, spend, favourite destination and RFM scores."""
    sources = Sources(spark, source)
    target = target or Target.temporary(spark)
    guest_scores = guests.guest_values(
        stays(sources.bookings),
        views.build_listings_with_destination(sources),
        report_day,
    )
    comment = (
        "Every guest's stays and spend, with scores for recency, frequency and spend"
    )
    properties = {**OWNERSHIP, "grain": "user_id", "report_day": report_day.isoformat()}
    target.write(guests.GUEST_VALUES_TABLE, guest_scores, comment, properties)
    return target.read(guests.GUEST_VALUES_TABLE)


def cancellation_by_lead_time(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate cancelled bookings and revenue by property type and lead-time band."""
    sources = Sources(spark, source)
    return lead_time.cancellations(reservations(sources.bookings), sources.listings)


def booking_pace(spark: SparkSession, source: str) -> DataFrame:
    """Compute booking pace per destination and month over the 90 days before check-in."""
    sources = Sources(spark, source)
    return lead_time.booking_pace(
        reservations(sources.bookings), views.build_listings_with_destination(sources)
    )


def property_rating_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute rolling 90-day and lifetime average ratings per listing and review date."""
    sources = Sources(spark, source)
    return ratings.rating_trend(sources.reviews, sources.listings)
