"""Statistics per segment: a peer group of listings with the same property type and destination."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from stayflow.functions.exact import Mean, to_cents, to_scaled_integer, wide
from stayflow.operators.joins import lookup_join
from stayflow.operators.quantiles import exact_quantiles

SEGMENT_KEYS = ("property_type", "destination_id")
QUARTILES = {"p25_price": 25, "p75_price": 75}


def mean_aggregates(measure: str, value: Column) -> list[Column]:
    """Build sum and count aggregates for an integer column, aliased as ``peer_mean`` expects."""
    return [
        F.sum(wide(value)).alias(f"peer_{measure}_total"),
        count(value).alias(f"peer_{measure}_size"),
    ]


def peer_mean(measure: Literal["price", "bookings", "rating"]) -> Mean:
    """Return a mean from ``with_peer_totals``. Prices are in cents and ratings in hundredths."""
    return Mean(col(f"peer_{measure}_total"), col(f"peer_{measure}_size"))


def with_peer_totals(
    listings: DataFrame, keys: Sequence[str] = SEGMENT_KEYS
) -> DataFrame:
    """Add segment totals for price, bookings and rating to each listing, including its own values.

    Listings with a null key have no peers and get null totals. The totals are aggregated and
    joined back because a window would shuffle an entire segment into one task.
    """
    return lookup_join(listings, peer_totals(listings, keys), keys)


def peer_totals(listings: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Return one row per segment with the totals used by ``with_peer_totals``."""
    segmented_listings = listings.dropna(subset=list(keys))
    return segmented_listings.groupBy(*keys).agg(
        *mean_aggregates("price", to_cents(col("actual_price"))),
        *mean_aggregates("bookings", col("booking_count")),
        *mean_aggregates("rating", to_scaled_integer(col("avg_review_rating"), 2)),
    )


def segment_peer_means(listings_with_totals: DataFrame) -> DataFrame:
    """Return each listing's booking count and rating with the segment means used to score them."""
    mean_bookings = peer_mean("bookings")
    mean_rating = peer_mean("rating")
    return listings_with_totals.select(
        "property_id",
        *SEGMENT_KEYS,
        "booking_count",
        "avg_review_rating",
        _as_double(mean_bookings).alias("avg_bookings_in_segment"),
        _as_double(mean_rating, units=100).alias("avg_rating_in_segment"),
    )


def price_quartiles(listings: DataFrame) -> DataFrame:
    """Compute exact, unrounded price quartiles per segment, as decimals."""
    return exact_quantiles(listings, SEGMENT_KEYS, col("base_price"), QUARTILES)


def segment_benchmarks(
    listings: DataFrame,
    keys: Sequence[str] = SEGMENT_KEYS,
    price_col: str = "base_price",
) -> DataFrame:
    """Compute size, mean price and exact quartiles per segment. Size includes unpriced listings."""
    price = col(price_col)
    sums = {"size": lit(1), "total": price, "priced": price.isNotNull().cast("int")}
    return exact_quantiles(listings, keys, price, QUARTILES, sums).select(
        *keys,
        col("size").alias("properties_in_segment"),
        _as_double(Mean(col("total"), col("priced"))).alias("avg_price"),
        *(col(name).cast("double") for name in QUARTILES),
    )


def price_outliers(
    listings: DataFrame, iqr_multiplier: Decimal = Decimal("1.5")
) -> DataFrame:
    """Find listings priced more than ``iqr_multiplier`` IQRs outside their segment's quartiles.

    A single outlier skews the segment mean, and therefore the proposed price of all its peers.
    """
    priced_listings = listings.dropna(subset=["property_type", "base_price"])
    price = col("base_price")
    q1 = col("p25_price")
    q3 = col("p75_price")
    margin = (q3 - q1) * lit(iqr_multiplier)
    outlier_side = when(price < q1 - margin, "low").when(price > q3 + margin, "high")
    return (
        lookup_join(priced_listings, price_quartiles(priced_listings), SEGMENT_KEYS)
        .filter(outlier_side.isNotNull())
        .select(
            "property_id",
            *SEGMENT_KEYS,
            price,
            q1.cast("double"),
            q3.cast("double"),
            outlier_side.alias("side"),
        )
    )


def _as_double(mean: Mean, units: int = 1) -> Column:
    return try_divide(mean.total.cast("double"), mean.size * units)
