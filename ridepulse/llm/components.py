"""Connected components of a distributed graph.

Alternating star contraction: every node's larger neighbours are tied to its
smallest neighbour, then every node's smaller neighbours, until nothing moves.
Each round is two aggregations and two joins on the edges. Neighbour lists are
never collected, so a node with very many neighbours costs rows, not memory.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.sources.workspace import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``).

    The component is its smallest node. Loops and edges that hold a null are ignored;
    repeated edges count once; an empty table gives an empty result.
    """
    stars = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (state := _state(stars)) != before:
        before = state
        stars = materialize(_tie_smaller(_tie_larger(stars)))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(edges: DataFrame):
    """Count and order-free checksum of the edges."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to the smallest node it knows, itself included."""
    least = _least(edges).withColumnRenamed("a", "b")
    return edges.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Tie the smaller neighbours of each node, and the node, to the smallest of them."""
    least = _least(edges)
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


class Forest:
    """Components of the links found inside one task, over nodes 0 to n-1."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the components of each pair of nodes."""
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while True:
                up = self.root[self.root]
                if (up == self.root).all():
                    break
                self.root = up

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """One edge per node that isn't the root of its component."""
        nodes = np.flatnonzero(self.root != np.arange(len(self.root)))
        return nodes, self.root[nodes]
