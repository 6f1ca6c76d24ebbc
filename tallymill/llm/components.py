"""Connected components, computed in memory for small graphs or with distributed joins for any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from tallymill.operators.joins import salted_join
from tallymill.sources.scratch import pin


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of ``0 .. num_nodes - 1``, given edges ``left[i] - right[i]``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge points from a ``node`` to a smaller ``parent``. In each iteration, a node keeps its
    minimum parent and links its other parents to it, then every edge is redirected to its
    grandparent (pointer jumping). Path lengths halve, the edge count never grows, and no adjacency
    lists are collected. Each iteration is materialised, so executor loss recomputes only part of one.
    """
    node, parent, min_parent, grandparent = map(
        col, ("node", "parent", "least", "above")
    )
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
        linked_edges = salted_join(edges, min_parents, ["node"], "inner").select(
            when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
            (parent != min_parent).alias("moved"),
        )
        with_grandparents = salted_join(
            linked_edges,
            min_parents.toDF("parent", "above"),
            ["parent"],
            sized_like=edges,
        )
        updated_edges = pin(
            with_grandparents.groupBy(
                "node", coalesce(grandparent, parent).alias("parent")
            ).agg(bool_or(col("moved") | grandparent.isNotNull()).alias("moved"))
        )
        edges = updated_edges.drop("moved")
        if not updated_edges.filter("moved").count():
            return edges.toDF("node", "root")
