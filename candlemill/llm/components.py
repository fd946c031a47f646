"""Distributed connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step
increases the edge count, and a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.skew import salted_lookup_join, with_group_aggregates
from candlemill.scratch import materialize, new_scratch_path, scratch_scope


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = salted_lookup_join(edges, min_neighbours, "low", spread_by=F.col("high"))
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_aggregates(
        edges, ["high"], [F.min("low").alias("lowest")], spread_by=F.col("low")
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``input_edges`` has two node id columns, in either order. Self-loops, duplicate edges and edges with a
    null endpoint are ignored. Each step is materialized in the shared scratch directory to truncate lineage.
    """
    spark = input_edges.sparkSession
    canonical_edges = input_edges.toDF("one", "other").select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        edges = materialize(
            canonical_edges.where(F.col("high") != F.col("low")).distinct()
        )
        while not _is_star_forest(edges):
            edges = materialize(_small_star(materialize(_large_star(edges))))
        return materialize(edges.toDF("node", "root"), result_path)
