"""Predict future nightly prices for each listing from the prices that guests actually paid.

The log ratio of paid to listed nightly price is modelled in two stages: monthly seasonality per
destination, then a ridge regression of the residual on weekday, listing rating and booking pace.
Pace compares the bookings already made for a week with the listing's expected bookings at that
lead time. The output includes every factor, so that a host can see how a price was derived.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    map_from_entries,
    pmod,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from stayflow.functions.dates import lead_days, nights
from stayflow.functions.exact import MONEY_TYPE, clamp
from stayflow.layers.performance import filter_active_reviews
from stayflow.operators.joins import lookup_join
from stayflow.pricing.segments import SEGMENT_KEYS
from stayflow.quality.cleaning import has_valid_rating
from stayflow.sources.scratch import materialize, materialize_measured

# Pseudo-counts of average stays and reviews, which limit the price impact of small samples.
_PRIOR_STAYS, _PRIOR_REVIEWS = 5, 3
_MAX_LOG_RATIO = 1.0


class _MarketStats(NamedTuple):
    """Mean booking lead time in days, and length of the booking history in weeks."""

    mean_lead: float
    weeks: float


class _PriceEffects(NamedTuple):
    """Log price effects per weekday (Monday first), per unit of pace and per rating star."""

    weekdays: list[float]
    pace: float
    rating: float


def predict_nightly_prices(
    stays: DataFrame,
    listings: DataFrame,
    reviews: DataFrame,
    destinations: DataFrame,
    first_night: date,
    horizon: int,
) -> DataFrame:
    """Predict a price per listing for each of ``horizon`` nights, training only on earlier records.

    A listing without a valid price falls back to the geometric mean price of its segment, then of
    the whole market. Listings with unknown destinations share one seasonality estimate.
    """
    is_historical = to_date("created_at") < lit(first_night)
    listing_features = materialize(
        _build_listing_features(listings, reviews.filter(is_historical), destinations)
    )
    sales, market_stats = _aggregate_sales(
        stays.filter(is_historical), listing_features
    )
    calendars = materialize(_build_booking_calendars(sales, first_night))
    seasonality = materialize(_estimate_seasonality(sales))

    def with_calendar_and_seasonality(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.join(calendars, "property_id", "left"), seasonality, ["destination_id"]
        )

    effects = _fit_effects(with_calendar_and_seasonality(sales), market_stats)
    days_ahead = col("ahead")
    night = date_add(lit(first_night), col("ahead"))
    pace = _log_pace_ratio(
        zeroifnull(col("held")[_week_index(night)]), days_ahead, market_stats
    )
    factors = {
        "season_factor": exp(_seasonal_effect(F.month(night))),
        "weekday_factor": exp(lit(effects.weekdays)[F.weekday(night)]),
        "pace_factor": exp(pace * effects.pace),
        "rating_factor": exp(col("rating_lead") * effects.rating),
    }
    price = col("anchor_price")
    for factor in factors:
        price *= col(factor)
    return (
        with_calendar_and_seasonality(listing_features)
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon - 1))))
        .select(
            "property_id",
            night.alias("night"),
            "anchor_price",
            *_alias_columns(factors),
        )
        .withColumn("nightly_price", price.try_cast(MONEY_TYPE))
    )


def _build_listing_features(
    listings: DataFrame, reviews: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Compute each listing's anchor price and smoothed deviation from the global mean rating."""
    listed_price = when(col("base_price") > 0, col("base_price").cast("double"))
    geomean_price = exp(avg(log(listed_price))).alias("typical")
    rated_reviews = filter_active_reviews(reviews).filter(has_valid_rating())
    deviation = F.sum(col("rating") - col("mean")) / (count("*") + _PRIOR_REVIEWS)
    rating_deviations = (
        rated_reviews.withColumn("mean", rated_reviews.agg(avg("rating")).scalar())
        .groupBy("property_id")
        .agg(deviation.alias("lead"))
    )
    known_destinations = destinations.select(
        "destination_id", col("destination_id").alias("known_id")
    )
    return (
        lookup_join(
            listings, listings.groupBy(*SEGMENT_KEYS).agg(geomean_price), SEGMENT_KEYS
        )
        .join(known_destinations, "destination_id", "left")
        .join(rating_deviations, "property_id", "left")
        .select(
            "property_id",
            col("known_id").alias("destination_id"),
            listed_price.alias("listed_price"),
            coalesce(
                listed_price, "typical", listings.agg(geomean_price).scalar()
            ).alias("anchor_price"),
            zeroifnull("lead").alias("rating_lead"),
        )
    )


def _aggregate_sales(
    stays: DataFrame, listing_features: DataFrame
) -> tuple[DataFrame, _MarketStats]:
    """Aggregate stays by listing, check-in week and month, and booking date; compute market stats.

    ``held_before`` is the running total of stays booked on earlier dates for that listing and week.
    """
    log_ratio = log(col("total_amount").cast("double") / nights() / col("listed_price"))
    weekday_shares = (
        avg(_count_weekday_nights(weekday) / nights()) for weekday in range(7)
    )
    date_keys = {
        "week": _week_index(col("check_in")),
        "month": F.month("check_in"),
        "made_on": to_date("created_at"),
    }
    daily_sales = (
        lookup_join(stays, listing_features, ["property_id"], "inner")
        .groupBy(
            "property_id", "destination_id", "rating_lead", *_alias_columns(date_keys)
        )
        .agg(
            count("*").alias("stays"),
            count(log_ratio).alias("weight"),
            avg(clamp(log_ratio, -_MAX_LOG_RATIO, _MAX_LOG_RATIO)).alias("log_ratio"),
            avg(greatest(lead_days(), lit(0))).alias("ahead"),
            array(*weekday_shares).alias("weekday_shares"),
        )
    )
    prior_days_window = (
        Window.partitionBy("property_id", "week")
        .orderBy(unix_date("made_on"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    sales, stats = materialize_measured(
        daily_sales.withColumn(
            "held_before", zeroifnull(F.sum("stays").over(prior_days_window))
        ),
        lead=F.sum(col("ahead") * col("stays")) / F.sum("stays"),
        days=datediff(F.max("made_on"), F.min("made_on")),
    )
    return sales, _MarketStats(
        max(stats["lead"] or 0, 1), max((stats["days"] or 0) / 7, 1)
    )


def _build_booking_calendars(sales: DataFrame, first_night: date) -> DataFrame:
    """Return each listing's total stays and a ``held`` map from upcoming week to booked stays."""
    weekly_stays = sales.groupBy("property_id", "week").agg(
        F.sum("stays").alias("stays")
    )
    upcoming_entry = when(
        col("week") >= _week_index(lit(first_night)), struct("week", "stays")
    )
    return weekly_stays.groupBy("property_id").agg(
        F.sum("stays").alias("all_stays"),
        map_from_entries(collect_list(upcoming_entry)).alias("held"),
    )


def _estimate_seasonality(sales: DataFrame) -> DataFrame:
    """Build a map from calendar month to smoothed mean log price ratio for each destination."""
    smoothed_mean = F.sum(col("log_ratio") * col("weight")) / (
        F.sum("weight") + _PRIOR_STAYS
    )
    monthly_effects = sales.groupBy("destination_id", "month").agg(
        smoothed_mean.alias("effect")
    )
    effect_map = map_from_entries(collect_list(struct("month", "effect")))
    return monthly_effects.groupBy("destination_id").agg(effect_map.alias("seasons"))


def _fit_effects(sales: DataFrame, market_stats: _MarketStats) -> _PriceEffects:
    pace = _log_pace_ratio(col("held_before"), col("ahead"), market_stats)
    features = concat("weekday_shares", array(pace, col("rating_lead")))
    train_df = sales.filter(col("weight") > 0).select(
        array_to_vector(features).alias("features"),
        (col("log_ratio") - _seasonal_effect(col("month"))).alias("label"),
        "weight",
    )
    if train_df.isEmpty():
        return _PriceEffects([0.0] * 7, 0.0, 0.0)
    model = LinearRegression(weightCol="weight", regParam=1e-4, solver="normal").fit(
        train_df
    )
    *weekday_coefs, pace_coef, rating_coef = model.coefficients.toArray().tolist()
    return _PriceEffects(
        [model.intercept + coef for coef in weekday_coefs], pace_coef, rating_coef
    )


def _log_pace_ratio(
    booked_stays: Column, days_ahead: Column, market_stats: _MarketStats
) -> Column:
    expected_stays = (
        zeroifnull("all_stays")
        / market_stats.weeks
        * exp(-days_ahead / market_stats.mean_lead)
    )
    return log((booked_stays + 1) / (expected_stays + 1))


def _count_weekday_nights(weekday: int) -> Column:
    """Count the nights of a stay that fall on ``weekday`` (Monday = 0)."""
    days_until_weekday = pmod(weekday - F.weekday("check_in"), lit(7))
    return ceil((nights() - days_until_weekday) / 7)


def _seasonal_effect(month: Column) -> Column:
    return zeroifnull(col("seasons")[month])


def _week_index(day: Column) -> Column:
    """Return the Monday-based week index since the Unix epoch, which fell on a Thursday."""
    return floor((unix_date(day) + 3) / 7)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
