"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in few iterations even for long chains, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektally.operators.hot_keys import with_group_aggregates
from weektally.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's minimum id.

    ``edges`` has two columns of node ids. Each iteration is staged as a table in shared storage,
    which truncates the lineage and gives Spark accurate size statistics to plan the next one.
    """
    src, dst = edges.columns
    edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = stage(edges.distinct())
    while not _has_converged(edges):
        edges = stage(_small_star(_large_star(edges)).distinct())
    return edges


def _with_min_root(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], "root", least=(F.min, "root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_edges = edges.union(edges.select("root", "node"))
    return (
        _with_min_root(bidirectional_edges)
        .filter(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _with_min_root(edges).select(src.alias("node"), F.col("least").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one root."""
    endpoints = edges.select("node", F.lit(1).alias("up")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("up") > 0) & (F.col("all") > 1)).isEmpty()
