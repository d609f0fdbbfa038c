"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a path of any length is contracted in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from stayflow.operators.joins import lookup_join
from stayflow.sources.scratch import release_materialized, materialize_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` in edges ``(a, b)`` to its ``component``, the smallest id connected to it.

    The root (smallest id) of each component has no row in the result.
    """
    current_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    while True:
        contracted, metrics = materialize_measured(
            _run_star_contraction(current_edges), moved=count_if("moved")
        )
        release_materialized(current_edges)
        current_edges = contracted
        if not metrics["moved"]:
            return current_edges.select(
                col("high").alias("id"), col("low").alias("component")
            )


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step, flagging changed edges in ``moved``."""
    high = col("high")
    low = col("low")
    lowest = col("lowest")
    large_star = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    ).select(
        high, coalesce(lowest, low).alias("low"), lowest.isNotNull().alias("moved")
    )
    return (
        lookup_join(large_star, _min_neighbours(large_star), ["high"])
        .withColumn("moved", col("moved") | (low != lowest))
        .select(when(low == lowest, high).otherwise(low), lowest, "moved")
        .toDF("high", "low", "moved")
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))
