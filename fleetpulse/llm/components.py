"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replaces links by as few that join the same nodes: each node with the smallest it reaches."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = index[: len(a)], index[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    far = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[far], nodes[root[far]]


def connected_components(links: DataFrame) -> DataFrame:
    """Maps each linked node to the smallest node of its component.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in any direction and with
    any repeats. Returns ``node`` and ``root``; a component's smallest node is left out, as
    are nodes without links. Alternates two steps until nothing changes: every node hands
    its larger neighbours to its smallest neighbour, then its smaller ones. The minima are
    combined before the shuffle and joined back, so a node with very many links is split
    like any skewed join key. Each round is checkpointed, so a lost executor repeats at
    most one round. Nulls are ignored.
    """
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    mark = None
    while True:
        edges = _smaller_to_minimum(_larger_to_minimum(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 2**31)).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = now


def _larger_to_minimum(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return (both.where("v > u").join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _smaller_to_minimum(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct()
