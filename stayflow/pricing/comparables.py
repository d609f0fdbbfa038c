"""Local price benchmarks based on each listing's nearest neighbours in its segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayflow.functions.geo import has_valid_coordinates
from stayflow.operators.nearest import nearest_neighbours
from stayflow.pricing.segments import SEGMENT_KEYS


def nearby_comparables(
    listings: DataFrame, k: int = 5, max_metres: int = 5000
) -> DataFrame:
    """Return each listing's ``k`` nearest priced segment peers within ``max_metres``, with prices."""
    latitude = col("property_latitude")
    longitude = col("property_longitude")
    points = (
        listings.dropna(subset=[*SEGMENT_KEYS, "base_price"])
        .filter(has_valid_coordinates(latitude, longitude))
        .select(*SEGMENT_KEYS, "property_id", latitude, longitude, "base_price")
        .toDF(*SEGMENT_KEYS, "id", "latitude", "longitude", "payload")
    )
    return nearest_neighbours(points, SEGMENT_KEYS, k, max_metres).toDF(
        "property_id",
        "comparable_rank",
        "comparable_id",
        "distance_m",
        "comparable_price",
    )
