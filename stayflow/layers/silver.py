"""Silver layer: validated bookings and listings, enriched with their reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from stayflow.functions.dates import nights
from stayflow.operators.expectations import Rule, expect_or_drop
from stayflow.sources import schemas

VALID_CHECKOUT = Rule("valid_checkout", "check_out > check_in")

LISTING_DETAIL_COLUMNS = ("property_type", "destination_id", "base_price")
DESTINATION_COLUMNS = tuple(
    name for name in schemas.DESTINATIONS if name != "destination_id"
)


def filter_valid_bookings(bookings: DataFrame) -> DataFrame:
    """Return bookings of at least one night, regardless of status or listing."""
    return expect_or_drop(bookings, [VALID_CHECKOUT])


def join_destinations(listings: DataFrame, destinations: DataFrame) -> DataFrame:
    """Add the destination columns to listings, dropping listings with no matching destination.

    There is no broadcast hint: Spark broadcasts the destinations after checking their size.
    """
    return listings.join(
        destinations.select("destination_id", *DESTINATION_COLUMNS), "destination_id"
    )


def silver_bookings(
    bookings: DataFrame, properties: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Enrich bronze bookings with nights stayed and the listing's type, destination and price.

    The inner join drops bookings with no matching listing. The checkout rule then drops invalid
    date ranges and reports its counts to ``observation``. ``bookings`` may be a streaming DataFrame.
    """
    matched = bookings.join(
        properties.select("property_id", *LISTING_DETAIL_COLUMNS), "property_id"
    )
    columns = list(schemas.BOOKINGS)
    columns.insert(columns.index("check_out") + 1, "nights_stayed")
    return (
        expect_or_drop(matched, [VALID_CHECKOUT], observation)
        .withColumn("nights_stayed", nights())
        .select(*columns, *LISTING_DETAIL_COLUMNS, "_ingested_at")
    )


def silver_properties(properties: DataFrame, destinations: DataFrame) -> DataFrame:
    """Enrich bronze listings with the name, country and state of their destination."""
    enriched = join_destinations(properties, destinations)
    return enriched.select(*schemas.LISTINGS, *DESTINATION_COLUMNS, "_ingested_at")
