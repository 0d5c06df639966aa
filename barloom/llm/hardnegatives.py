"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Candidates are dealt into parts, and each part is stored as a cover tree. One more coordinate
gives all its vectors the same length, so that inner products with an anchor follow from
angles. Each level of the tree covers its vectors by balls of a smaller radius, and each node
keeps the widest angle between its centre and its vectors. With the anchor's angle to the
centre, that bounds all inner products below the node from both sides.

An anchor descends best first, through the nodes with the highest bounds. Nodes outside its
score windows, or below the scores it has found, are skipped. The leaves' vectors are scored
exactly. A first search finds the positives, a second one the negatives between two shares of
each positive's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .vectors import best, distinct_vectors, first_copies, matrix, spread

#: Bytes of vectors in one tree, and anchors that one task searches it for.
PART_BYTES = 2 << 20
BLOCK_ROWS = 2048
#: By how much each level's radius is smaller, and the most vectors of a node without children.
SHRINK = 1.3
LEAF = 256
#: Nodes that an anchor visits at a time, the best ones first.
AT_ONCE = 16
_TREE = ("dim int, part int, ids binary, labels binary, vectors binary, first binary, last binary, "
         "children binary, centers binary, angles binary, length double")
_FOUND = ("anchor_id long, anchor_key long, positive_id long, positive_score double, "
          "vec_id long, score double")


def augmented(x: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors with one more coordinate that makes all as long as the longest; that length."""
    squares = (x * x).sum(axis=1)
    most = squares.max(initial=0.0)
    return np.concatenate([x, np.sqrt(most - squares)[:, None]], axis=1), float(np.sqrt(most))


def _distances(y: np.ndarray, centers: np.ndarray, length: float) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 * (length * length - y @ centers.T)))


def cover(y: np.ndarray, rows: np.ndarray, radius: float, length: float):
    """Rows of y, more than ``radius`` apart, one of them within it of each row: (centre of
    each row, by number; centres; distances). The first row is a centre."""
    centers = rows[:1]
    nearest = np.zeros(len(rows), np.int64)
    distance = _distances(y[rows], y[centers], length)[:, 0]
    while len(far := np.flatnonzero(distance > radius)):
        some = far[:256]
        apart = _distances(y[rows[some]], y[rows[some]], length) > radius
        free = np.ones(len(some), bool)
        for i in range(len(some)):
            if free[i]:
                free[i + 1:] &= apart[i, i + 1:]
        new = rows[some[free]]
        gaps = _distances(y[rows], y[new], length)
        to = gaps.argmin(axis=1)
        gap = gaps[np.arange(len(rows)), to]
        gap[some[free]] = 0
        nearer = gap < distance
        nearest[nearer], distance[nearer] = to[nearer] + len(centers), gap[nearer]
        centers = np.concatenate([centers, new])
    return nearest, centers, distance


def grow(x: np.ndarray) -> dict[str, np.ndarray]:
    """The cover tree over x's rows.

    ``order`` has the rows so that each node's vectors lie together, from ``first`` to ``last``;
    its children are the nodes from ``children[i, 0]`` to ``children[i, 1]``, none for a leaf."""
    y, length = augmented(x)
    order = np.arange(len(x))
    widest = _distances(y, y[:1], length)[:, 0].max(initial=0.0)
    first, last, center, reach, radius = [0], [len(x)], [0], [widest], [widest]
    children, node = [], 0
    while node < len(first):
        begin, end, r = first[node], last[node], radius[node]
        children.append((0, 0))
        if end - begin > LEAF and reach[node] > 1e-6 * length:
            while r >= reach[node]:
                r /= SHRINK
            rows = order[begin:end]
            at = np.flatnonzero(rows == center[node])[0]
            rows[[0, at]] = rows[[at, 0]]
            nearest, centers, distance = cover(y, rows, r, length)
            by_center = np.argsort(nearest, kind="stable")
            order[begin:end] = rows[by_center]
            cuts = np.concatenate([[0], np.cumsum(np.bincount(nearest, minlength=len(centers)))])
            children[node] = (len(first), len(first) + len(centers))
            first += (begin + cuts[:-1]).tolist()
            last += (begin + cuts[1:]).tolist()
            center += centers.tolist()
            reach += np.maximum.reduceat(distance[by_center], cuts[:-1]).tolist()
            radius += [r] * len(centers)
        node += 1
    half = np.minimum(1, np.array(reach) / (2 * length or 1))
    return {"order": order, "first": np.array(first), "last": np.array(last),
            "children": np.array(children), "centers": np.array(center),
            "angles": 2 * np.arcsin(half) + 1e-7, "length": np.float64(length)}


def _plant(table: pa.Table) -> pa.Table:
    x = matrix(table["vector"])
    tree = grow(x)
    order = tree["order"]
    labels = table["label"].to_numpy()[order]
    # a node's centre is kept as the place of its vector
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    row = {"dim": table["dim"][0].as_py(), "part": table["part"][0].as_py(),
           "ids": table["id"].to_numpy()[order].tobytes(), "labels": labels.tobytes(),
           "vectors": x[order].tobytes(), "first": tree["first"].tobytes(),
           "last": tree["last"].tobytes(), "children": tree["children"].tobytes(),
           "centers": place[tree["centers"]].tobytes(), "angles": tree["angles"].tobytes(),
           "length": float(tree["length"])}
    kinds = {"int": pa.int32(), "binary": pa.binary(), "double": pa.float64()}
    return pa.table({name: pa.array([row[name]], kinds[kind])
                     for name, kind in (c.split() for c in _TREE.split(", "))})


class Tree:
    """A stored cover tree, to be searched."""

    def __init__(self, row: dict):
        whole = {c: np.frombuffer(row[c], np.int64)
                 for c in ("ids", "labels", "first", "last", "children", "centers")}
        self.ids, self.labels, self.first, self.last = (
            whole[c] for c in ("ids", "labels", "first", "last"))
        self.children = whole["children"].reshape(-1, 2)
        self.x = np.frombuffer(row["vectors"]).reshape(len(self.ids), row["dim"])
        self.angles, self.length = np.frombuffer(row["angles"]), row["length"]
        self.centers = self.x[whole["centers"]]

    def bounds(self, q: np.ndarray, length: float, nodes: np.ndarray):
        """The least and the largest inner product that vectors below each node can have."""
        scale = length * self.length
        angle = np.arccos(np.clip(self.centers[nodes] @ q / (scale or 1), -1, 1))
        slack, reach = 1e-7 * scale, self.angles[nodes]
        return (scale * np.cos(np.minimum(np.pi, angle + reach)) - slack,
                scale * np.cos(np.maximum(0, angle - reach)) + slack)

    def search(self, q: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        """For each score window from low to high, the k best of the allowed rows within it:
        (window, row, score)."""
        length = float(np.linalg.norm(q))
        window, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        floor = np.where(low <= high, low, np.inf)
        nodes = np.zeros(1, np.int64)
        least, most = self.bounds(q, length, nodes)
        while len(nodes):
            # a node matters to a window that it reaches into, above what is found there
            matters = ((most[:, None] >= floor) & (least[:, None] <= high)).any(axis=1)
            nodes, least, most = nodes[matters], least[matters], most[matters]
            order = np.argsort(-most, kind="stable")
            visited, later = nodes[order[:AT_ONCE]], order[AT_ONCE:]
            nodes, least, most = nodes[later], least[later], most[later]
            inner = self.children[visited, 1] > 0
            leaves = visited[~inner]
            if len(leaves):
                spans = list(zip(self.first[leaves], self.last[leaves]))
                found = np.concatenate([self.x[a:b] @ q for a, b in spans])
                at = np.concatenate([np.arange(a, b) for a, b in spans])
                fits = allowed[at] & (found >= floor.min(initial=np.inf)) & (found <= high.max(initial=-np.inf))
                found, at = found[fits], at[fits]
                i, j = np.nonzero((found >= floor[:, None]) & (found <= high[:, None]))
                window, row, score = (np.concatenate(x) for x in (
                    (window, i), (row, at[j]), (score, found[j])))
                kept, rank = best(window, self.ids[row], score, k)
                window, row, score = window[kept], row[kept], score[kept]
                floor[window[rank == k - 1]] = score[rank == k - 1]
            if inner.any():
                new = np.concatenate([np.arange(a, b) for a, b in self.children[visited[inner]]])
                bounds = self.bounds(q, length, new)
                nodes, least, most = (np.concatenate(x) for x in (
                    (nodes, new), (least, bounds[0]), (most, bounds[1])))
        return window, row, score


def _searched(k: int, low: int | None = None, high: int | None = None):
    """Anchors' positives in a tree, or, given the shares of their scores, the negatives."""
    def run(trees: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {c.split()[0]: [] for c in _FOUND.split(", ")}
        if trees.num_rows and anchors.num_rows:
            tree = Tree(trees.to_pylist()[0])
            q = matrix(anchors["vector"])
            for x, a in zip(q, anchors.drop_columns("vector").to_pylist()):
                same = tree.labels == a["label"]
                others = tree.ids != a["id"]
                if low is None:
                    positives = [{"vec_id": None, "score": None}]
                    found = tree.search(x, same & others, np.array([-np.inf]), np.array([np.inf]), k)
                else:
                    positives = a["positives"]
                    scores = np.array([p["score"] for p in positives])
                    found = tree.search(x, ~same & others, low * scores / 100, high * scores / 100, k)
                window, row, score = found
                out["anchor_id"] += [a["id"]] * len(row)
                out["anchor_key"] += [a["row_key"]] * len(row)
                out["positive_id"] += [positives[w]["vec_id"] for w in window]
                out["positive_score"] += [positives[w]["score"] for w in window]
                out["vec_id"] += tree.ids[row].tolist()
                out["score"] += score.tolist()
        return pa.table({name: pa.array(column, pa.float64() if "score" in name else pa.int64())
                         for name, column in out.items()})
    return run


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
         low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of another label.

    Both tables need vec_id, label (an integer) and embedding (an array of numbers); other
    columns are ignored. Scores are inner products, and higher ones come first, ties by smaller
    vec_id. An anchor's positives are its first ``positives`` other rows of the same label. A
    positive's negatives are the first ``negatives`` rows of another label that score from
    ``low`` to ``high`` percent of the positive's score; a negative score has no such range.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null vec_id or label, and vectors that are null, empty or hold a null or a number
    that isn't finite take no part. Only vectors of one length are compared. Repeated rows count
    once; rows that share a vec_id but differ otherwise are rows of their own, and none is a
    partner of an anchor with that vec_id. Anchors without a positive or a negative have no row."""
    spark = vectors.sparkSession
    vectors, anchors = (
        distinct_vectors(rows.withColumn("label", F.col("label").cast("long")), "label")
        .where("label IS NOT NULL") for rows in (vectors, anchors))
    size = F.broadcast(vectors.groupBy("dim").agg(  # a row for each length of vectors
        F.ceil(F.count("*") * F.col("dim") * 8 / PART_BYTES).cast("int").alias("parts")))
    size = materialize(spark, size, "parts")
    trees = (first_copies(vectors, max(positives + 1, negatives), "label")
             .join(F.broadcast(size), "dim")
             .withColumn("part", F.expr("cast(pmod(xxhash64(id, row_key), parts) AS int)"))
             .groupBy("dim", "part").applyInArrow(_plant, _TREE))
    trees = materialize(spark, trees, "cover-trees")
    anchors = materialize(spark, anchors, "anchors")
    blocks = -(-anchors.count() // BLOCK_ROWS) or 1
    groups = blocks * (trees.count() or 1)
    planted = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["dim", "part", "block"]

    def searched(asked: DataFrame, *how: int) -> DataFrame:
        asked = (asked.join(F.broadcast(size), "dim")
                 .withColumn("block", F.expr(f"cast(pmod(xxhash64(id), {blocks}) AS int)"))
                 .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts"))
        return (spread(planted, groups, *key).cogroup(spread(asked, groups, *key))
                .applyInArrow(_searched(*how), _FOUND))

    anchor = ["anchor_id", "anchor_key"]
    order = [F.desc("score"), "vec_id"]
    first = (searched(anchors, positives)
             .withColumn("rank", F.row_number().over(Window.partitionBy(*anchor).orderBy(*order)))
             .where(F.col("rank") <= positives).groupBy(*anchor)
             .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    first = materialize(spark, first.withColumnsRenamed({"anchor_id": "id", "anchor_key": "row_key"}),
                        "positives")
    ranks = Window.partitionBy(*anchor, "positive_id", "positive_score").orderBy(*order)
    return (searched(anchors.join(first, ["id", "row_key"]), negatives, low, high)
            .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
