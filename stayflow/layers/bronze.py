"""Bronze layer: unmodified raw records with an ingestion timestamp."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit

from stayflow.sources import schemas


def run_timestamp(as_of: datetime | None) -> Column:
    """Return ``as_of`` as a timestamp, defaulting to the query or micro-batch start time."""
    return current_timestamp() if as_of is None else lit(as_of).cast("timestamp")


def ingest(
    raw_df: DataFrame, columns: Iterable[str], as_of: datetime | None = None
) -> DataFrame:
    """Select ``columns`` and add ``_ingested_at``, without filtering, cleaning or deduplicating."""
    return raw_df.select(*columns, run_timestamp(as_of).alias("_ingested_at"))


def bronze_bookings(bookings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Ingest all booking rows, including duplicates, superseded versions and invalid dates."""
    return ingest(bookings, schemas.BOOKINGS, as_of)


def bronze_properties(listings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Ingest all listings, including those with no known destination."""
    return ingest(listings, schemas.LISTINGS, as_of)


def bronze_reviews(reviews: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Ingest all review rows, including soft-deleted ones."""
    return ingest(reviews, schemas.REVIEWS, as_of)
