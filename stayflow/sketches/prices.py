"""Segment price quartiles in a single aggregation, for use when a small rank error is acceptable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from stayflow.pricing.segments import SEGMENT_KEYS

_QUARTILES = {"p25_price": 0.25, "median_price": 0.5, "p75_price": 0.75}


def approx_benchmarks(listings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return exact segment counts and price quartiles accurate to ``rank_error`` in relative rank."""
    quartiles = percentile_approx(
        col("base_price").cast("double"),
        list(_QUARTILES.values()),
        round(1 / rank_error),
    )
    return listings.groupBy(*SEGMENT_KEYS).agg(
        count("*").alias("properties_in_segment"),
        count("base_price").alias("priced_count"),
        *(quartiles[index].alias(name) for index, name in enumerate(_QUARTILES)),
    )
