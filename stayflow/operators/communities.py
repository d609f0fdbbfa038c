"""Distributed community detection on weighted graphs by greedy modularity (Newman, 2004).

In each iteration, every community merges with the neighbour giving the largest positive modularity
gain. This at least halves the number of mergeable communities, so few iterations are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from stayflow.operators.components import connected_components
from stayflow.operators.joins import lookup_join
from stayflow.sources.scratch import release_materialized, materialize_measured


def detect_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``community`` to ``nodes`` (keyed by ``id``), given undirected edges ``(a, b, weight)``.

    Each community is labelled with its smallest id. Isolated nodes form singleton communities.
    """
    assignments = nodes.withColumn("community", col("id"))
    graph = edges.select("a", "b", "weight").union(edges.select("b", "a", "weight"))
    while True:
        edge_weights = graph.groupBy("a", "b").agg(
            F.sum(col("weight").cast("double")).alias("weight")
        )
        graph, graph_metrics = materialize_measured(
            edge_weights, weight=F.sum("weight")
        )
        merge_edges, merge_metrics = materialize_measured(
            _best_neighbours(graph, graph_metrics["weight"] or 1), count=count("*")
        )
        if not merge_metrics["count"]:
            return assignments
        components = connected_components(merge_edges)
        release_materialized(merge_edges)
        assignments = _relabel_merged_nodes(assignments, "community", components)
        graph = _relabel_merged_nodes(
            _relabel_merged_nodes(graph, "a", components), "b", components
        )


def _best_neighbours(graph: DataFrame, total_weight: float) -> DataFrame:
    degrees = graph.groupBy("a").sum("weight")
    edges = graph.filter(col("a") != col("b"))
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    gain = col("weight") - col("a_degree") * col("b_degree") / total_weight
    return (
        edges.filter(gain > 0)
        .groupBy("a")
        .agg(F.max(struct(gain, "b"))["b"].alias("b"))
    )


def _relabel_merged_nodes(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    joined = lookup_join(df, components.toDF(column, "merged_into"), [column])
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )
