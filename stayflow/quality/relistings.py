"""Detect duplicate listings, which overweight a property in the benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    when,
    zeroifnull,
)

from stayflow.functions import geo
from stayflow.operators.components import connected_components
from stayflow.operators.joins import lookup_join
from stayflow.operators.proximity import proximity_links


def group_duplicate_listings(
    listings: DataFrame, max_distance_m: float = 50
) -> DataFrame:
    """Return each listing with its duplicate group's ID (the smallest property ID) and size.

    Two listings match if they are within ``max_distance_m`` metres and share a host or an exact
    title. Matching is transitive: each connected component is treated as one property.
    """
    coordinates = col("property_latitude"), col("property_longitude")
    match_keys = array(
        concat(lit("host "), col("host_id").cast("string")),
        concat(lit("title "), when(col("title") != "", col("title"))),
    )
    points = (
        listings.filter(geo.has_valid_coordinates(*coordinates))
        .withColumn("point", geo.point(*coordinates))
        .select(
            col("property_id").alias("id"), explode(match_keys).alias("key"), "point"
        )
        .filter(col("key").isNotNull())
    )
    duplicates = connected_components(proximity_links(points, max_distance_m)).toDF(
        "property_id", "group_id"
    )
    grouped = listings.join(duplicates, "property_id", "left").select(
        "property_id", coalesce("group_id", "property_id").alias("group_id")
    )
    return lookup_join(
        grouped, duplicates.groupBy("group_id").count(), ["group_id"]
    ).select("property_id", "group_id", (zeroifnull("count") + 1).alias("group_size"))
