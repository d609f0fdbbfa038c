"""Simulate price convergence as hosts repeatedly adopt recommendations and shift the benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stayflow.functions.exact import to_cents
from stayflow.operators.joins import lookup_join
from stayflow.pricing.advice import propose_prices
from stayflow.pricing.rules import OPTIMAL, STANDARD_RULES, PricingRules
from stayflow.pricing.segments import SEGMENT_KEYS, mean_aggregates
from stayflow.sources.scratch import release_materialized, materialize_measured

_STATIC_COLUMNS = (
    "property_id",
    *SEGMENT_KEYS,
    "actual_price",
    "demand_index",
    "rating_premium_factor",
)


def reprice_until_converged(
    recommendations: DataFrame,
    rules: PricingRules = STANDARD_RULES,
    max_iterations: int = 10,
) -> DataFrame:
    """Apply proposed prices to mispriced listings until convergence or ``max_iterations``.

    Each listing's segment and scores stay fixed. An iteration materializes one narrow listings
    table and counts price changes during the write; bookings and reviews are read only once.
    """
    labelled = recommendations.withColumns(
        {"price": col("actual_price"), "times_repriced": lit(0)}
    )
    prices, previous_repricings = labelled, 0
    for _ in range(max_iterations):
        repriced, metrics = materialize_measured(
            _apply_proposed_prices(labelled), repricings=F.sum("times_repriced")
        )
        release_materialized(prices)
        prices = repriced
        benchmarks = prices.groupBy(*SEGMENT_KEYS).agg(
            *mean_aggregates("price", to_cents(col("price")))
        )
        labelled = propose_prices(
            lookup_join(prices, benchmarks, SEGMENT_KEYS), "price", rules
        )
        if (metrics["repricings"] or 0) == previous_repricings:
            break
        previous_repricings = metrics["repricings"]
    return labelled.select(
        "property_id",
        "actual_price",
        col("price").alias("final_price"),
        "times_repriced",
        col("pricing_recommendation").alias("final_recommendation"),
    )


def _apply_proposed_prices(labelled: DataFrame) -> DataFrame:
    price = col("price")
    proposed_price = col("predicted_optimal_price")
    should_reprice = (col("pricing_recommendation") != OPTIMAL) & (
        proposed_price != price
    )
    return labelled.select(
        *_STATIC_COLUMNS,
        when(should_reprice, proposed_price).otherwise(price).alias("price"),
        (col("times_repriced") + when(should_reprice, 1).otherwise(0)).alias(
            "times_repriced"
        ),
    )
