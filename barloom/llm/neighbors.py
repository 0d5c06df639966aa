"""Approximate nearest neighbours by cross-polytope hashing.

Each of several tables rotates the unit vectors at random (signs and a Hadamard transform,
three times over) and assigns each to the nearest signed axis. A query looks into the axes
it is nearest to, in every table, and the vectors found there are ranked by their exact
inner product. Queries that find too few look into all axes of one table, and so at all vectors.

To rank by inner product rather than by angle, vectors are filed by their length's power of
two; one more coordinate makes up for their length within that class, and queries look into
every class. Axes that hold many vectors or queries are dealt out in parts: every query of
an axis meets every vector of it, in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

TABLES = 4
#: Axes used of each rotation, and the share of their two ends that a query looks into. Where
#: nearest neighbours are hardly nearer than others, only a wide search finds nine of ten.
AXES = 64
PROBED = 0.3
#: Vectors, and queries, that one task compares at a time.
PART_ROWS = 20_000
_HASHED = "dim int, tab int, bucket int, class int, id long, row_key long, vector binary, query boolean"
_KEYS = ["dim", "tab", "bucket"]


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """The rows' first AXES coordinates after the table's pseudo-random rotation."""
    n, dim = x.shape
    size = 1 << (dim - 1).bit_length()
    y = np.zeros((n, size))
    y[:, :dim] = x
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for turn in signs:
        y *= turn
        step = 1
        while step < size:
            halves = y.reshape(n, -1, 2, step)
            y = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2)
            step *= 2
        y = y.reshape(n, size) / np.sqrt(size)
    return y[:, :AXES]


def buckets(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each row, numbered 2 * axis + (coordinate > 0)."""
    y = rotated(x, table)
    near = np.stack([-y, y], axis=2).reshape(len(x), -1)
    return np.argsort(-near, axis=1, kind="stable")[:, :probes]


def _hashed(query: bool, whole: bool = False):
    """The rows by table and axis; with ``whole``, queries look into all axes of one table."""
    def run(batches):
        for batch in batches:
            rows = batch["vector"]
            sizes = batch["dim"].to_numpy()
            for dim in np.unique(sizes):
                own = np.flatnonzero(sizes == dim)
                x = np.array(rows.take(pa.array(own)).flatten(), np.float64).reshape(-1, dim)
                length = np.linalg.norm(x, axis=1, keepdims=True)
                power = np.ceil(np.log2(length) - 1e-6)
                scale = length if query else 2.0 ** power
                rest = np.sqrt(np.maximum(0, 1 - (length / scale) ** 2))
                unit = np.concatenate([x / scale, rest], axis=1)
                if query:
                    power[:] = 0
                probes = max(1, round(PROBED * 2 * min(AXES, 1 << int(dim).bit_length()))) if query else 1
                data = pa.array([v.tobytes() for v in x], pa.binary())
                for table in range(1 if whole else TABLES):
                    found = buckets(unit, table, 2 * AXES if whole else probes)
                    at = pa.array(np.repeat(np.arange(len(x)), found.shape[1]))
                    n = len(at)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, dim, np.int32)), pa.array(np.full(n, table, np.int32)),
                         pa.array(found.reshape(-1).astype(np.int32)),
                         pa.array(power[:, 0].astype(np.int32)).take(at),
                         *(batch[c].take(pa.array(own)).take(at) for c in ("id", "row_key")),
                         data.take(at), pa.array(np.full(n, query))],
                        names=[x.split()[0] for x in _HASHED.split(", ")])
    return run


def best_pairs(q: np.ndarray, q_id: np.ndarray, x: np.ndarray, x_id: np.ndarray, k: int):
    """Each query's k best rows of x by inner product, as (query, row, score); ties go to the
    smaller id, and rows with the query's own id are left out."""
    order = np.argsort(x_id, kind="stable")
    x, x_id = x[order], x_id[order]
    found = []
    for first in range(0, len(q), 128):
        own = q[first:first + 128]
        about = own @ x.T
        about[q_id[first:first + 128, None] == x_id[None, :]] = -np.inf
        least = (np.partition(about, -k, axis=1)[:, -k] if len(x) > k else np.full(len(own), -np.inf))
        # the product's rounding depends on a row's place; summed one by one, equal rows tie
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        i, j = np.nonzero((about >= (least - slack)[:, None]) & (about > -np.inf))
        score = np.concatenate([(own[i[a:a + 50_000]] * x[j[a:a + 50_000]]).sum(axis=1)
                                for a in range(0, len(i), 50_000)] or [np.zeros(0)])
        order2 = np.lexsort((j, -score, i))
        i, j, score = i[order2], j[order2], score[order2]
        rank = np.arange(len(i)) - np.searchsorted(i, i)
        found.append((i[rank < k] + first, order[j[rank < k]], score[rank < k]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _compare(k: int):
    def run(table: pa.Table) -> pa.Table:
        side = table["query"].to_numpy()
        dim = table["dim"][0].as_py()
        data = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(-1, dim)
        ids, keys = table["id"].to_numpy(), table["row_key"].to_numpy()
        i = j = np.zeros(0, np.int64)
        score = np.zeros(0)
        if side.any() and not side.all():
            i, j, score = best_pairs(data[side], ids[side], data[~side], ids[~side], k)
        return pa.table({"query_id": ids[side][i], "row_key": keys[side][i],
                         "vec_id": ids[~side][j], "score": score})
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors found with the largest inner product with each query.

    Both tables need vec_id and embedding (an array of numbers). Returns query_id, rank (from
    1), vec_id and score, computed in double precision from the vectors as given; ties go to
    the smaller vec_id. A vector is no neighbour of a query with its own vec_id. Vectors that
    are null, empty or zero, or hold a null or a number that isn't finite, take no part, nor do
    rows without a vec_id; only vectors of equal length are compared. Repeated rows count once;
    of different vectors with one vec_id the nearest counts."""

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        ok = (F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists(vector, lambda x: x != 0))
        return (rows.where(F.col("vec_id").isNotNull() & ok)
                .select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"),
                        F.xxhash64("embedding").alias("row_key"), F.size("embedding").alias("dim")))

    # of equal vectors only the k + 1 smallest ids can be among a query's neighbours
    copies = Window.partitionBy("row_key", "vector").orderBy("id")
    stored = (usable(vectors).distinct().withColumn("copy", F.row_number().over(copies))
              .where(F.col("copy") <= k + 1).drop("copy").mapInArrow(_hashed(False), _HASHED))
    asked = usable(queries).distinct()
    found = materialize(vectors.sparkSession, _ranked(stored, asked, k), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti")
    if short.isEmpty():
        return found
    return (found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi")
            .union(_ranked(stored, short, k, whole=True)).select("query_id", "rank", "vec_id", "score"))


def _ranked(stored: DataFrame, asked: DataFrame, k: int, whole: bool = False) -> DataFrame:
    """The k best of the stored vectors that each query meets."""
    asked = asked.mapInArrow(_hashed(True, whole), _HASHED)

    # a row per table, axis and class of length: few, whatever the number of vectors
    filed = stored.groupBy(*_KEYS, "class").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    wanted = asked.groupBy(*_KEYS).agg(F.ceil(F.count("*") / PART_ROWS).alias("query_parts"))
    sizes = F.broadcast(filed.join(F.broadcast(wanted), _KEYS))

    part = F.expr("pmod(xxhash64(id), parts)")
    query_part = F.expr("pmod(xxhash64(id), query_parts)")
    left = (stored.join(sizes, [*_KEYS, "class"]).withColumn("part", part)
            .withColumn("query_part", F.explode(F.expr("sequence(0L, query_parts - 1)"))))
    right = (asked.drop("class").join(sizes, _KEYS).withColumn("query_part", query_part)
             .withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))))
    found = (left.unionByName(right).groupBy(*_KEYS, "class", "part", "query_part")
             .applyInArrow(_compare(k), "query_id long, row_key long, vec_id long, score double"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
