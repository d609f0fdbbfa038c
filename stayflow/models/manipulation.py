"""Detect fake reviews by combining manipulation signals into one explainable score."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    log,
    posexplode,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from stayflow.functions.text import fingerprint
from stayflow.operators.joins import lookup_join
from stayflow.quality.cleaning import current_reviews, has_valid_rating
from stayflow.quality.verification import booking_checks, with_booking
from stayflow.sources.scratch import materialize, materialize_measured

# How strongly each signal alone suggests manipulation. Weights are combined as independent
# probabilities (noisy-OR).
SIGNAL_WEIGHTS = {
    "written_by_host": 0.9,
    "text_repeated_at_listing": 0.5,
    "text_repeated_by_author": 0.4,
    "burst_at_listing": 0.4,
    "burst_by_author": 0.3,
    "no_matching_stay": 0.3,
    "written_before_checkout": 0.25,
    "rating_off_scale": 0.3,
    "rating_far_from_others": 0.2,
    "no_booking": 0.1,
    # Weak signal on its own, because travel companions also write reviews.
    "not_the_booker": 0.05,
}
SUSPICION_THRESHOLD = 0.5

# Signal -> grouping keys: (listing or author ID, attribute that the reviews share).
_CLUSTER_KEYS = {
    "text_repeated_at_listing": ("property_id", "wording"),
    "text_repeated_by_author": ("user_id", "wording"),
    "burst_at_listing": ("property_id", "day"),
    "burst_by_author": ("user_id", "day"),
}
# A cluster has strength 1 at this p-value, strength 2 at its square, and so on.
_CLUSTER_SIGNIFICANCE = 1e-6
# Multiplier on expected counts, to allow for peak-season days and listing-specific phrases.
_NORMAL_VARIATION_FACTOR = 3
# Rating outlier thresholds: minimum deviation in stars from the mean of the listing's other
# ratings, and minimum number of other ratings.
_FAR_STARS, _MIN_OTHER_RATINGS = 2.0, 3


def score_suspicious_reviews(
    reviews: DataFrame, bookings: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return each active review with a suspicion score from 0 to 1 and its triggered signals."""
    attributes = {
        "wording": fingerprint(col("comment")),
        "day": unix_date(to_date("created_at")).cast("bigint"),
    }
    review_features = current_reviews(reviews).withColumns(attributes).drop("comment")
    booking_signals = _booking_signals()
    selected_cols = (
        "review_id",
        "property_id",
        "user_id",
        "booking_id",
        "rating",
        *booking_signals,
        *attributes,
    )
    active_reviews, stats = materialize_measured(
        with_booking(review_features, bookings)
        .withColumns(booking_signals)
        .select(*selected_cols),
        size=count("*"),
    )
    rating_totals = (
        active_reviews.filter(has_valid_rating() & col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(F.sum("rating").alias("stars"), (count("*") - 1).alias("others"))
    )
    listing_features = listings.select("property_id", "host_id").join(
        rating_totals, "property_id", "left"
    )
    signals_df = (
        lookup_join(active_reviews, listing_features, ["property_id"])
        .join(
            _find_clustered_reviews(active_reviews, stats["size"]), "review_id", "left"
        )
        .withColumns(_signal_strengths())
    )
    score = 1 - math.prod(
        (1 - weight) ** col(name) for name, weight in SIGNAL_WEIGHTS.items()
    )
    triggered_signals = (when(col(name) > 0, name) for name in SIGNAL_WEIGHTS)
    return signals_df.select(
        "review_id",
        "property_id",
        "user_id",
        "rating",
        score.alias("suspicion_score"),
        (score >= SUSPICION_THRESHOLD).alias("is_suspicious"),
        concat_ws(",", *triggered_signals).alias("signals"),
    )


def _booking_signals() -> dict[str, Column]:
    """Build the booking signals, evaluated separately so one failed check never masks another."""
    checks = booking_checks()
    failed = {name: ~condition.eqNullSafe(True) for name, condition in checks.items()}
    return {
        "no_booking": failed["no_booking"],
        "no_matching_stay": ~failed["no_booking"]
        & (failed["other_property"] | failed["no_stay"]),
        "written_before_checkout": ~checks["too_early"],
        "not_the_booker": ~failed["unknown_booking"] & failed["other_guest"],
    }


def _signal_strengths() -> dict[str, Column]:
    """Return each signal's strength: 0 or 1, or higher for a highly significant cluster."""
    rating = col("rating")
    other_count = col("others")
    leave_one_out_mean = when(
        other_count >= _MIN_OTHER_RATINGS, (col("stars") - rating) / other_count
    )
    signals = {
        **{signal: col(signal) for signal in SIGNAL_WEIGHTS},
        "written_by_host": col("user_id") == col("host_id"),
        "rating_off_scale": ~has_valid_rating(),
        "rating_far_from_others": has_valid_rating()
        & (F.abs(rating - leave_one_out_mean) >= _FAR_STARS),
    }
    return {name: zeroifnull(signal.cast("double")) for name, signal in signals.items()}


def _find_clustered_reviews(active_reviews: DataFrame, review_count: int) -> DataFrame:
    """Find reviews in anomalously large duplicate-text or same-day groups per listing or author.

    Expected counts depend on the listing's or author's review volume and the overall frequency of
    the text or day, so common phrases and busy resorts are not flagged. Uses group counts only,
    with no pairwise comparisons. Reviews by companions on the same booking count once.
    """
    key_structs = (
        struct(col(a).alias("who"), col(b).alias("what"))
        for a, b in _CLUSTER_KEYS.values()
    )
    dedup_key = xxhash64(
        "booking_id", when(col("booking_id").isNull(), col("review_id"))
    )
    exploded_df = (
        active_reviews.select(
            "review_id", dedup_key.alias("voice"), posexplode(array(*key_structs))
        )
        .select("review_id", "voice", col("pos").alias("signal"), "col.*")
        .dropna()
    )
    keys = ["signal", "who", "what"]
    repeat_count = (count_distinct("voice") - 1).alias("echoes")
    groups = materialize(
        exploded_df.groupBy(*keys).agg(repeat_count, count("*").alias("reviews"))
    )
    flagged_df = exploded_df.join(
        materialize(
            _filter_anomalous_groups(groups, review_count).select(*keys, "strength")
        ),
        keys,
    )
    return flagged_df.groupBy("review_id").agg(
        *(
            F.max(when(col("signal") == index, col("strength"))).alias(name)
            for index, name in enumerate(_CLUSTER_KEYS)
        )
    )


def _filter_anomalous_groups(groups: DataFrame, review_count: int) -> DataFrame:
    """Keep groups that are significantly larger than expected and add their signal ``strength``."""
    observed = col("echoes")
    candidates = groups.filter(observed > 0)
    for key in ("who", "what"):
        marginal_totals = groups.groupBy("signal", key).agg(
            F.sum("reviews").alias(f"{key}_total")
        )
        candidates = lookup_join(candidates, marginal_totals, ["signal", key], "inner")
    expected = (
        (col("who_total") - 1)
        * (col("what_total") / max(review_count, 1))
        * _NORMAL_VARIATION_FACTOR
    )
    # Negative log of the Chernoff bound on the Poisson tail probability.
    neg_log_p = observed * log(try_divide(observed, expected)) - (observed - expected)
    strength = neg_log_p / -math.log(_CLUSTER_SIGNIFICANCE)
    return candidates.filter((observed > expected) & (strength >= 1)).withColumn(
        "strength", strength
    )
