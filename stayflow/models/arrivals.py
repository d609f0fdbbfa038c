"""Forecast weekly arrivals per destination from level, yearly seasonality and market growth.

Training uses all years before the cutoff. Arrivals are pooled by week of the year and rescaled to
last year's market total for that week. Older years therefore improve each destination's seasonality
estimate without lowering its level, and sparse data in the earliest weeks does not bias the fit.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sin,
    try_divide,
    when,
    zeroifnull,
)

from stayflow.functions.exact import clamp
from stayflow.sources.scratch import materialize

_WEEKS_PER_YEAR = 52
_HARMONICS = 2
# Half-life, in weeks, of the exponential weights used to estimate year-over-year growth.
_GROWTH_HALF_LIFE = 13
_MAX_YEARLY_GROWTH = 2.0


def forecast_arrivals(
    bookings: DataFrame,
    listings: DataFrame,
    destinations: DataFrame,
    cutoff: date,
    horizon_weeks: int = 12,
) -> DataFrame:
    """Return actual, baseline and forecast arrivals for ``horizon_weeks`` starting at ``cutoff``.

    The baseline is last year's weekly mean. ``cutoff`` must be a Monday, and ``bookings`` must
    contain valid stays. Only stays that check in before the cutoff are used for training.
    """
    if cutoff.weekday() != 0:
        raise ValueError(f"the cutoff must be a Monday, not {cutoff:%A}")
    week, arrivals = col("week"), col("arrivals")
    weekly_arrivals = materialize(
        bookings.withColumn(
            "week", floor(datediff("check_in", lit(cutoff)) / 7).cast("int")
        )
        .filter(week < horizon_weeks)
        .join(listings.select("property_id", "destination_id"), "property_id")
        .groupBy("destination_id", "week")
        .agg(count_distinct("booking_id").alias("arrivals"))
    )
    history = weekly_arrivals.filter(week < 0)
    trend = F.pow(lit(_estimate_yearly_growth(history)), week / _WEEKS_PER_YEAR)

    # Fourier terms are orthogonal over a full year, so each amplitude is a simple weighted sum.
    terms = _fourier_terms(week)
    profiles = (
        _build_seasonal_baseline(history)
        .groupBy("destination_id")
        .agg(
            (F.sum("last_year") / _WEEKS_PER_YEAR).alias("baseline"),
            (F.sum(arrivals / trend) / _WEEKS_PER_YEAR).alias("level"),
            array(
                *(
                    F.sum(arrivals / trend * term) * 2 / _WEEKS_PER_YEAR
                    for term in terms
                )
            ).alias("swing"),
        )
    )
    seasonality = sum(
        _shrink_amplitude(col("swing")[index]) * term
        for index, term in enumerate(terms)
    )
    forecast = greatest((col("level") + seasonality) * trend, lit(0.0))
    forecast_week = explode(sequence(lit(0), lit(horizon_weeks - 1))).alias("week")
    return (
        destinations.select("destination_id", forecast_week)
        .join(profiles, "destination_id", "left")
        .join(weekly_arrivals, ["destination_id", "week"], "left")
        .select(
            "destination_id",
            date_add(lit(cutoff), week * 7).alias("week_start"),
            zeroifnull(arrivals).alias("actual_arrivals"),
            zeroifnull("baseline").alias("baseline_arrivals"),
            forecast.alias("forecast_arrivals"),
        )
    )


def _build_seasonal_baseline(history: DataFrame) -> DataFrame:
    """Return last year's actual arrivals and a pooled all-years estimate per destination and week."""
    week, arrivals = col("week"), col("arrivals")
    pooled = history.groupBy(
        "destination_id", (pmod(week, _WEEKS_PER_YEAR) - _WEEKS_PER_YEAR).alias("week")
    ).agg(
        F.sum(arrivals).alias("all_years"),
        F.sum(when(week >= -_WEEKS_PER_YEAR, arrivals).otherwise(0)).alias("last_year"),
    )
    scale_factors = pooled.groupBy("week").agg(
        (F.sum("last_year") / F.sum("all_years")).alias("scale")
    )
    return pooled.join(scale_factors, "week").withColumn(
        "arrivals", col("all_years") * col("scale")
    )


def _estimate_yearly_growth(history: DataFrame) -> float:
    week = col("week")
    market_totals = history.groupBy("week").agg(F.sum("arrivals").alias("now"))
    prior_year = market_totals.select(
        (week + _WEEKS_PER_YEAR).alias("week"), col("now").alias("before")
    )
    weight = F.pow(2, week / _GROWTH_HALF_LIFE)
    yoy_pairs = prior_year.filter(week < 0).join(market_totals, "week", "left")
    current_total, prior_total = yoy_pairs.agg(
        F.sum(weight * col("now")), F.sum(weight * col("before"))
    ).first()
    if not current_total or not prior_total:
        return 1.0
    return min(
        max(current_total / prior_total, 1 / _MAX_YEARLY_GROWTH), _MAX_YEARLY_GROWTH
    )


def _fourier_terms(week: Column) -> list[Column]:
    angles = (
        week * (math.tau * harmonic / _WEEKS_PER_YEAR)
        for harmonic in range(1, _HARMONICS + 1)
    )
    return [trig_fn(angle) for angle in angles for trig_fn in (sin, cos)]


def _shrink_amplitude(amplitude: Column) -> Column:
    """Shrink an amplitude toward zero by the fraction attributable to Poisson noise."""
    noise_variance = 2 * col("level") / _WEEKS_PER_YEAR
    return amplitude * zeroifnull(
        clamp(1 - try_divide(noise_variance, amplitude * amplitude), 0, 1)
    )
