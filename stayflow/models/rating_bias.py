"""Adjust listing ratings for reviewer bias.

Each score is modelled as the global mean plus a listing effect plus a guest effect, with an L2
penalty on all effects. Given the listing effects, the optimal guest effects are regularized means.
Substituting them leaves one linear equation per listing, solved by the conjugate gradient method.
The Chronopoulos and Gear (1989) variant is used because it needs only one Spark job per iteration.
Guests with a single score do not link listings, so the solver needs only their count per listing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, zeroifnull

from stayflow.layers.performance import filter_active_reviews
from stayflow.operators.joins import lookup_join
from stayflow.quality.cleaning import has_valid_rating
from stayflow.sources.scratch import (
    release_materialized,
    materialize,
    materialize_measured,
)

_MAX_ITERATIONS = 200


def compute_adjusted_ratings(
    reviews: DataFrame,
    listings: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return the reviewer count, mean score and bias-adjusted rating of each reviewed listing."""
    scores, stats = materialize_measured(
        filter_active_reviews(reviews)
        .filter(has_valid_rating() & col("user_id").isNotNull())
        .groupBy("property_id", "user_id")
        .agg(avg("rating").alias("score"))
        .join(listings.select("property_id"), "property_id"),
        mean=avg("score"),
    )
    global_mean = stats["mean"] or 0.0
    centred_scores = scores.withColumn("offset", col("score") - global_mean)
    scores = materialize(_with_guest_effect(centred_scores, centred_scores, penalty))
    repeat_reviewer_pairs = materialize(
        scores.filter(~col("is_lone")).select("property_id", "user_id")
    )
    solution = _solve(
        repeat_reviewer_pairs, _build_equations(scores), penalty, tolerance
    )
    adjusted_rating = (col("effect") + global_mean).alias("adjusted_rating")
    return solution.select(
        "property_id", "reviewer_count", "raw_rating", adjusted_rating
    )


def _with_guest_effect(
    scores: DataFrame, offsets: DataFrame, penalty: float
) -> DataFrame:
    """Join each score to the regularized mean of its guest's ``offset`` values."""
    guest_effect = (F.sum("offset") / (count("*") + penalty)).alias("guest_effect")
    guests = offsets.groupBy("user_id").agg(
        guest_effect, (count("*") == 1).alias("is_lone")
    )
    return lookup_join(scores, guests, ["user_id"], "inner")


def _build_equations(scores: DataFrame) -> DataFrame:
    """Build the initial solver state: one row per listing, with its ``residual`` at zero effects."""
    return materialize(
        scores.groupBy("property_id").agg(
            count("*").alias("reviewer_count"),
            count_if("is_lone").alias("lone_guests"),
            avg("score").alias("raw_rating"),
            F.sum(col("offset") - col("guest_effect")).alias("residual"),
            *(
                lit(0.0).alias(name)
                for name in ("effect", "direction", "direction_response")
            ),
        )
    )


def _solve(
    scores: DataFrame, checkpoint: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Run conjugate gradient until every preconditioned residual is within ``tolerance``."""
    # Preconditioned residual: the update that would solve a listing's equation with all other
    # effects held fixed.
    precond_residual = col("residual") / (col("reviewer_count") + penalty)
    state = checkpoint
    step_size = 1.0
    prev_squared_norm = math.inf
    for _ in range(_MAX_ITERATIONS):
        prev_checkpoint = checkpoint
        checkpoint, stats = materialize_measured(
            _with_response(scores, state, precond_residual, penalty),
            largest=zeroifnull(F.max(F.abs(precond_residual))),
            energy=F.sum(precond_residual * col("residual")),
            curvature=F.sum(precond_residual * col("response")),
        )
        release_materialized(prev_checkpoint)
        if stats["largest"] <= tolerance:
            return checkpoint.withColumn("effect", col("effect") + precond_residual)

        squared_norm = stats["energy"]
        beta = squared_norm / prev_squared_norm
        step_size = squared_norm / (
            stats["curvature"] - beta * squared_norm / step_size
        )
        state = _update_effects(checkpoint, precond_residual, beta, step_size)
        prev_squared_norm = squared_norm
    raise ArithmeticError(
        f"the rating effects did not converge in {_MAX_ITERATIONS} steps"
    )


def _with_response(
    scores: DataFrame, state: DataFrame, precond_residual: Column, penalty: float
) -> DataFrame:
    """Add ``response``, the product of the system matrix and ``precond_residual``.

    This is the decrease in each residual after applying that update and refitting guest effects.
    """
    offsets = scores.join(
        state.select("property_id", precond_residual.alias("offset")), "property_id"
    )
    guest_effect_totals = (
        _with_guest_effect(scores, offsets, penalty)
        .groupBy("property_id")
        .agg(F.sum("guest_effect").alias("absorbed"))
    )
    one_time_reviewer_effect = col("lone_guests") * precond_residual / (1 + penalty)
    response = col("residual") - zeroifnull("absorbed") - one_time_reviewer_effect
    joined_df = state.join(guest_effect_totals, "property_id", "left")
    return joined_df.withColumn("response", response).drop("absorbed")


def _update_effects(
    state: DataFrame, precond_residual: Column, beta: float, step_size: float
) -> DataFrame:
    """Apply one conjugate gradient update to the search direction, effects and residuals."""
    direction = precond_residual + beta * col("direction")
    direction_response = col("response") + beta * col("direction_response")
    return state.withColumns(
        {
            "direction": direction,
            "direction_response": direction_response,
            "effect": col("effect") + step_size * direction,
            "residual": col("residual") - step_size * direction_response,
        }
    )
