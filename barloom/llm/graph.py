"""Connected components: small ones within a task, large ones as Spark jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

#: Rows up to which a table of a few numeric columns is sent to every executor (about 32 MB).
BROADCAST_ROWS = 1_000_000


def sized(table: DataFrame, rows: int | None = None) -> DataFrame:
    """``table`` marked for broadcast if it is small; a larger one is joined by shuffle.

    The table must be cheap to count (a written one)."""
    rows = table.count() if rows is None else rows
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0 to n - 1 over the edges (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def linked_nodes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The edges' nodes, each with the smallest node of its component; roots are left out."""
    nodes, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = local_roots(codes[:len(a)], codes[len(a):], len(nodes))
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``edges`` (a, b), for linked nodes.

    Every pass links a node's larger neighbours, then its smaller ones, to the smallest
    node it knows. That halves the distances or better, so few passes are needed. Each
    pass is one aggregation and one join over the edges, which no node gathers in one
    place, and is written out, so a lost executor costs at most one pass.
    """
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges, before = materialize(spark, edges, "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                         F.col("low").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(least, "a")
        edges = (down.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))).distinct())
        edges = materialize(spark, edges, "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
