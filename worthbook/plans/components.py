"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a path of any length converges in a logarithmic number of iterations. The edges of a
high-degree node are only combined in partial aggregates and in skew joins that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.plans.joins import join_skewed
from worthbook.plans.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its component.

    Roots and nodes that only have self-loops get no row of their own.
    """
    node_cols = edges.columns
    oriented = edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    oriented = checkpoint(oriented.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(oriented):
        oriented = checkpoint(_small_star(_large_star(oriented)))
    return oriented


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_skewed(edges, min_neighbours, "root", how="left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_skewed(edges, _min_neighbours(edges), "node")
        .select(source.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points_down") == 1) & (F.col("links") > 1)).isEmpty()
