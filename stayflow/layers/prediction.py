"""Gold layer: a recommended price and segment benchmarks for each listing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayflow.functions.exact import MONEY_TYPE, divide_rounded, from_cents
from stayflow.layers.bronze import run_timestamp
from stayflow.layers.performance import DIMENSION_COLUMNS
from stayflow.operators.joins import lookup_join
from stayflow.pricing.advice import apply_rules
from stayflow.pricing.rules import STANDARD_RULES, PricingRules
from stayflow.pricing.segments import (
    SEGMENT_KEYS,
    peer_mean,
    peer_totals,
    price_quartiles,
)
from stayflow.session import run_concurrently
from stayflow.sources.scratch import materialize


def gold_price_prediction(
    performance: DataFrame,
    properties: DataFrame,
    rules: PricingRules = STANDARD_RULES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the price prediction table from the performance table and silver listings.

    Returns one row per listing with a non-null property type.
    """
    listings = (
        performance.withColumnRenamed("avg_base_price", "actual_price")
        .join(properties.select("property_id", "destination_id"), "property_id")
        .filter(col("property_type").isNotNull())
    )
    # Materialize both lookups so Spark knows they are small and avoids shuffling listings by segment.
    totals, quartiles = run_concurrently(
        listings.sparkSession,
        materialize,
        [peer_totals(listings), price_quartiles(properties)],
    )
    recommendations = apply_rules(lookup_join(listings, totals, SEGMENT_KEYS), rules)
    return lookup_join(recommendations, quartiles, SEGMENT_KEYS).select(
        *DIMENSION_COLUMNS,
        "actual_price",
        "booking_count",
        "avg_review_rating",
        "review_count",
        from_cents(divide_rounded(*peer_mean("price"))).alias("benchmark_avg_price"),
        col("p25_price").cast(MONEY_TYPE).alias("benchmark_p25_price"),
        col("p75_price").cast(MONEY_TYPE).alias("benchmark_p75_price"),
        peer_mean("bookings").size.alias("properties_in_segment"),
        "demand_index",
        "rating_premium_factor",
        "predicted_optimal_price",
        "pricing_recommendation",
        run_timestamp(as_of).alias("_computed_at"),
    )
