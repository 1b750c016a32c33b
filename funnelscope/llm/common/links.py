"""Connected-component helpers for clustering rows, given edges between distinct contents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.operators.components import connected_components


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in the connected component of each of a tile's `n_nodes` nodes.

    Emitting these roots instead of edges keeps a tile's output linear in its nodes, not its pairs.
    """
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def with_component_root(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `root` to each distinct `node`: the smallest node in its component under edges (`a`, `b`)."""
    joined_df = nodes_df.join(connected_components(edges_df), "node", "left")
    return joined_df.withColumn("root", F.coalesce("root", "node"))
