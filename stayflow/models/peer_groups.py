"""Cluster listings into peer groups with k-means on price and size, ignoring type and destination."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    log,
    stddev_pop,
    try_divide,
    zeroifnull,
)

from stayflow.models.listing_price import SIZE_COLUMNS
from stayflow.sources.scratch import materialize_measured

_ATTRIBUTES = ("base_price", *SIZE_COLUMNS)
_POINTS_PER_TASK = 200_000


def cluster_listings(listings: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return the cluster and squared centroid distance of each listing with price and size data.

    Features are the log price and the three size columns, standardized. Listings with identical
    attributes are aggregated into one weighted point, so k-means iterates over far fewer rows.
    """
    eligible_listings = listings.filter(col("base_price") > 0).dropna(
        subset=list(SIZE_COLUMNS)
    )
    raw_features = [
        log("base_price"),
        *(col(size_col).cast("double") for size_col in SIZE_COLUMNS),
    ]
    points, stats = materialize_measured(
        eligible_listings.groupBy(*_ATTRIBUTES).count(), size=count("*")
    )
    if stats["size"] <= 1:
        single_cluster_cols = {"segment_no": lit(0), "squared_distance": lit(0.0)}
        return eligible_listings.select("property_id").withColumns(single_cluster_cols)

    # Round the moments and use a deterministic partitioning and sort order, so that the seeded
    # initialization does not depend on input file order.
    moments = eligible_listings.agg(
        *(array(avg(value), stddev_pop(value)) for value in raw_features)
    ).first()
    scaled_features = [
        zeroifnull(try_divide(value - round(mean, 11), lit(round(stddev, 11))))
        for value, (mean, stddev) in zip(raw_features, moments, strict=True)
    ]
    features = array_to_vector(array(*scaled_features))
    num_partitions = math.ceil(stats["size"] / _POINTS_PER_TASK)
    points = points.repartition(num_partitions, *_ATTRIBUTES).sortWithinPartitions(
        *_ATTRIBUTES
    )
    points = points.withColumn("features", features)
    kmeans = KMeans(
        weightCol="count", predictionCol="segment_no", seed=1, maxIter=40, tol=0.005
    )
    model = kmeans.setK(min(num_clusters, stats["size"])).setSolver("row").fit(points)

    weight = col("count")
    centroid = array(
        *(F.sum(value * weight) / F.sum(weight) for value in scaled_features)
    )
    centroids = (
        model.transform(points).groupBy("segment_no").agg(centroid.alias("centre"))
    )
    squared_distance = sum(
        (value - col("centre")[axis]) ** 2 for axis, value in enumerate(scaled_features)
    )
    # The centroids are safe to broadcast: there is only one row per cluster.
    return (
        model.transform(eligible_listings.withColumn("features", features))
        .join(broadcast(centroids), "segment_no")
        .select("property_id", "segment_no", squared_distance.alias("squared_distance"))
    )
