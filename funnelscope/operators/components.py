"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and a path of length n converges in O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record
from funnelscope.operators.skew import salted_join
from funnelscope.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `root`, the smallest node in its component.

    Root nodes have no row of their own.
    """
    oriented = input_edges.select(
        *alias_columns(node=F.greatest("a", "b"), root=F.least("a", "b"))
    )
    edges = materialize(oriented.filter(F.col("node") != F.col("root")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = F.array(
        record(node="node", other="root"), record(node="root", other="node")
    )
    return edges.select(F.inline(directions))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    has_smaller_neighbour = F.bool_or(F.col("other") < F.col("node"))
    return (
        by_node.agg((has_smaller_neighbour & (F.count("*") > 1)).alias("loose"))
        .filter("loose")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    min_by_root = min_neighbours.withColumnRenamed("node", "root")
    joined = salted_join(edges, min_by_root, ["root"], "left", spread_by="node")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(edges, min_neighbours, ["node"], "inner", spread_by="root")
    return joined.select(*alias_columns(node=source_node, root="least")).distinct()
