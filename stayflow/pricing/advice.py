"""Apply the pricing rules to listings and evaluate the resulting recommendations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from stayflow.functions.dates import nights
from stayflow.functions.exact import money_sum
from stayflow.pricing.rules import (
    STANDARD_RULES,
    PricingRules,
    demand_index,
    optimal_price,
    price_label,
    rating_premium,
)
from stayflow.pricing.segments import peer_mean, with_peer_totals

SCENARIOS = {
    "standard": STANDARD_RULES,
    "symmetric_rating_cap": PricingRules(min_premium="-0.20"),
    "strong_demand": PricingRules(demand_weight="0.30"),
    "narrow_band": PricingRules(underpriced_below="0.90", overpriced_above="1.10"),
}


def recommend_prices(
    activity: DataFrame, rules: PricingRules = STANDARD_RULES
) -> DataFrame:
    """Add price recommendations to the output of ``with_activity_metrics``.

    A listing without a segment gets a null label.
    """
    peers = with_peer_totals(activity.withColumnRenamed("base_price", "actual_price"))
    label = when(peer_mean("bookings").size.isNotNull(), col("pricing_recommendation"))
    return apply_rules(peers, rules).withColumn("pricing_recommendation", label)


def apply_rules(peers: DataFrame, rules: PricingRules = STANDARD_RULES) -> DataFrame:
    """Add demand and rating scores, recommended price and label to ``with_peer_totals`` output."""
    demand = demand_index(col("booking_count"), peer_mean("bookings"), rules)
    premium = rating_premium(col("avg_review_rating"), peer_mean("rating"), rules)
    scored = peers.withColumns(
        {"demand_index": demand, "rating_premium_factor": premium}
    )
    return propose_prices(scored, "actual_price", rules)


def propose_prices(scored: DataFrame, price_col: str, rules: PricingRules) -> DataFrame:
    """Add the recommended price to scored listings, and label ``price_col`` against it."""
    recommended_price = optimal_price(
        peer_mean("price"), col("demand_index"), col("rating_premium_factor"), rules
    )
    label = price_label(col(price_col), col("predicted_optimal_price"), rules)
    priced = scored.withColumn("predicted_optimal_price", recommended_price)
    return priced.withColumn("pricing_recommendation", label)


def pricing_rule_scenarios(
    peers: DataFrame, scenarios: Mapping[str, PricingRules] = SCENARIOS
) -> DataFrame:
    """Count listings and label changes per scenario and label.

    The first scenario is the baseline. All scenarios are evaluated in one pass over the listings.
    """
    outcome_cols = []
    for name, rules in scenarios.items():
        outcome = struct(
            lit(name).alias("scenario"),
            "pricing_recommendation",
            "predicted_optimal_price",
        )
        outcome_cols.append(f"_outcome_{len(outcome_cols)}")
        peers = apply_rules(peers, rules).withColumn(outcome_cols[-1], outcome)
    baseline = col(outcome_cols[0])["pricing_recommendation"].alias("baseline")
    return (
        peers.select(baseline, inline(array(*outcome_cols)))
        .groupBy("scenario", "pricing_recommendation")
        .agg(
            count("*").alias("property_count"),
            count_if(col("pricing_recommendation") != col("baseline")).alias(
                "changed_count"
            ),
            money_sum("predicted_optimal_price").alias("predicted_total"),
        )
    )


def repricing_opportunity(recommendations: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compare revenue for the nights in valid ``bookings`` at listed and recommended prices."""
    nights_by_listing = bookings.groupBy("property_id").agg(
        F.sum(nights()).alias("nights")
    )
    booked_nights = coalesce("nights", lit(0))
    listed_price = col("actual_price")
    recommended_price = col("predicted_optimal_price")
    return (
        recommendations.filter(listed_price.isNotNull())
        .join(nights_by_listing, "property_id", "left")
        .groupBy("destination_id", "pricing_recommendation")
        .agg(
            count("*").alias("property_count"),
            F.sum(booked_nights).alias("booked_nights"),
            money_sum(booked_nights * listed_price).alias("revenue_at_listed"),
            money_sum(booked_nights * recommended_price).alias("revenue_at_predicted"),
            money_sum(booked_nights * (recommended_price - listed_price)).alias(
                "revenue_gap"
            ),
        )
    )
