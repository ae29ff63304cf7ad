"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.frames import ScratchTables, salted_lookup


def connected_components(input_edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of the same orderable type. The algorithm iterates until every
    component is a star, in a number of steps roughly logarithmic in the longest path. Each step is
    written to ``scratch``, and no step gathers all of a node's neighbours in a single task.
    """
    edges = scratch.store(_canonicalize_edges(input_edges))
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(scratch.store(_large_star(edges))))
    return edges.toDF("node", "root")


def local_spanning_edges(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task-local graph to one edge per non-root node, preserving its connected components."""
    nodes = np.arange(num_nodes)
    root = nodes.copy()
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    return nodes[root != nodes], root[root != nodes]


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").where("one != other")
    return pairs.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_lookup(
        edges, _min_neighbours(edges, "low"), "low", spread_by="high"
    )
    return joined.selectExpr("high", "nvl(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_lookup(
        edges, _min_neighbours(edges, "high"), "high", spread_by="low"
    )
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.selectExpr(
        "stack(2, high, 1, 0, low, 0, 1) AS (node, lower, higher)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("lower") + F.max("higher")).alias("roles")
    )
    return role_counts.where("roles > 1").count() == 0
