"""Streaming ingestion of bookings into the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stayflow.layers.bronze import bronze_bookings
from stayflow.layers.silver import silver_bookings
from stayflow.plans.tables import TABLES
from stayflow.sources.target import Target
from stayflow.streaming.sinks import append_to_table

TABLE = "live_silver_bookings"


def start(
    bookings: DataFrame, listings: DataFrame, target: Target, every: str | None = None
) -> StreamingQuery:
    """Append valid bookings from a stream, using the same logic as the daily refresh.

    The query is stateless, so adaptive query execution still handles join skew from hot listings.
    """
    table_spec = TABLES["silver_bookings"]
    silver_df = silver_bookings(bronze_bookings(bookings), listings)
    return append_to_table(
        silver_df, target, TABLE, table_spec.comment, table_spec.properties, every
    )
