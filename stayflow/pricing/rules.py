"""Pricing rule parameters and the exact-arithmetic column expressions for each pricing step."""

from __future__ import annotations

from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from stayflow.functions.exact import (
    Mean,
    clamp,
    divide_rounded,
    from_cents,
    to_scaled_integer,
    wide,
)

UNDERPRICED = "UNDERPRICED"
OVERPRICED = "OVERPRICED"
OPTIMAL = "OPTIMALLY PRICED"

SCORE_PLACES = 3
_SCORE_UNITS = 10**SCORE_PLACES


@dataclass(frozen=True)
class PricingRules:
    """Bounds and weights for the demand and rating scores, and thresholds for the price labels.

    Defaults match pricing model 1.0. Values may be numbers or strings.
    """

    min_demand: Decimal = Decimal("0.1")
    max_demand: Decimal = Decimal("3.0")
    min_premium: Decimal = Decimal("-0.10")
    max_premium: Decimal = Decimal("0.20")
    demand_weight: Decimal = Decimal("0.15")
    premium_weight: Decimal = Decimal("0.10")
    underpriced_below: Decimal = Decimal("0.85")
    overpriced_above: Decimal = Decimal("1.15")

    def __post_init__(self) -> None:
        for parameter in fields(self):
            value = Decimal(str(getattr(self, parameter.name)))
            if value != round(value, 4):
                raise ValueError(
                    f"{parameter.name} may have at most four decimal places"
                )
            object.__setattr__(self, parameter.name, value)
        if (
            self.min_demand > self.max_demand
            or self.min_premium > self.max_premium
            or self.underpriced_below > self.overpriced_above
        ):
            raise ValueError(
                "a lower bound of the pricing rules lies above its upper bound"
            )


STANDARD_RULES = PricingRules()


def demand_index(
    bookings: Column, peer_mean: Mean, rules: PricingRules = STANDARD_RULES
) -> Column:
    """Return the clamped ratio of bookings to the peer mean, using 1 if no peer has bookings."""
    ratio = _rounded_score(wide(bookings) * peer_mean.size, peer_mean.total)
    return _clamp_score(coalesce(ratio, lit(1.0)), rules.min_demand, rules.max_demand)


def rating_premium(
    rating: Column, peer_mean: Mean, rules: PricingRules = STANDARD_RULES
) -> Column:
    """Return the clamped relative gap to the peer mean (in hundredths), using 0 if unrated."""
    relative_gap = _rounded_score(
        wide(to_scaled_integer(rating, 2)) * peer_mean.size - peer_mean.total,
        peer_mean.total,
    )
    return _clamp_score(
        coalesce(relative_gap, lit(0.0)), rules.min_premium, rules.max_premium
    )


def optimal_price(
    benchmark: Mean,
    demand: Column,
    premium: Column,
    rules: PricingRules = STANDARD_RULES,
) -> Column:
    """Adjust the peer mean price (in cents) for demand and rating, rounding only once."""
    excess_demand = to_scaled_integer(demand, SCORE_PLACES) - _SCORE_UNITS
    numerator = wide(benchmark.total)
    denominator = wide(benchmark.size)
    for score, weight in (
        (excess_demand, rules.demand_weight),
        (to_scaled_integer(premium, SCORE_PLACES), rules.premium_weight),
    ):
        # Express the factor 1 + weight * score as an integer ratio.
        weight_numerator, weight_denominator = weight.as_integer_ratio()
        numerator *= score * weight_numerator + weight_denominator * _SCORE_UNITS
        denominator *= weight_denominator * _SCORE_UNITS
    return from_cents(divide_rounded(numerator, denominator))


def price_label(
    actual: Column, predicted: Column, rules: PricingRules = STANDARD_RULES
) -> Column:
    """Classify a price against the thresholds. Boundary values and null prices count as optimal."""
    return (
        when(actual < predicted * lit(rules.underpriced_below), UNDERPRICED)
        .when(actual > predicted * lit(rules.overpriced_above), OVERPRICED)
        .otherwise(OPTIMAL)
    )


def _rounded_score(numerator: Column, denominator: Column) -> Column:
    return divide_rounded(numerator * _SCORE_UNITS, denominator) / _SCORE_UNITS


def _clamp_score(score: Column, low: Decimal, high: Decimal) -> Column:
    bounds = (F.round(lit(float(bound)), SCORE_PLACES) for bound in (low, high))
    return clamp(score, *bounds)
