"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.tables import save


def grouped(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the links a-b held by one task: each node with another in its group, and the
    group's smallest node."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right, label = flat[:len(a)], flat[len(a):], np.arange(len(nodes))
    while (apart := label[left] != label[right]).any():
        left, right = left[apart], right[apart]
        np.minimum.at(label, np.maximum(label[left], label[right]), np.minimum(label[left], label[right]))
        while (further := label[label]).tolist() != label.tolist():
            label = further
    member = label != np.arange(len(nodes))
    return nodes[member], nodes[label[member]]


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b) but the roots, the root being the
    smallest node reachable.

    Each pass hangs a node's larger neighbours, then its smaller ones, on its smallest
    neighbour; the number of passes grows with the logarithm of the longest chain. Minima
    are taken by aggregation, so a node with very many links is no burden to one task.
    """
    edges = save(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        hung = (both.join(lowest, F.col("a") == F.col("of")).where("b > a")
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        hung = save(hung, "links")
        lowest = hung.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        edges = save(hung.join(lowest, F.col("a") == F.col("of")).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .unionByName(lowest.select(F.col("of").alias("a"), F.col("low").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
