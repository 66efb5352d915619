"""Connected components, computed across the cluster for large graphs or in memory within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import salted_lookup
from lapledger.sources.folders import checkpoint_dataframe


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al., 2014),
    which converges quickly even on long chains. Both steps need only each node's minimum neighbour,
    so the adjacency list of a high-degree node is never collected.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    ).filter("high > low")
    while True:
        edges = checkpoint_dataframe(edges.distinct())
        min_neighbours = checkpoint_dataframe(_get_min_neighbours(edges))
        next_hops = min_neighbours.selectExpr("high AS low", "lowest")
        large_star = checkpoint_dataframe(
            salted_lookup(edges, next_hops, ["low"], "left", "high")
        )
        if (
            large_star.filter("lowest IS NOT NULL").isEmpty()
            and min_neighbours.filter("neighbours > 1").isEmpty()
        ):
            return edges.selectExpr("high AS node", "low AS root")
        large_star = large_star.selectExpr("high", "coalesce(lowest, low) AS low")
        small_star = salted_lookup(
            large_star, _get_min_neighbours(large_star), ["high"], "inner", "low"
        )
        edges = small_star.selectExpr(
            "IF(low = lowest, high, low) AS high", "lowest AS low"
        )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(
        F.min("low").alias("lowest"), F.count("*").alias("neighbours")
    )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges between ``left`` and ``right``."""
    roots = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots
