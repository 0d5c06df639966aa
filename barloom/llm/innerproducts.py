"""Exact search for the largest inner products, longest vectors first.

The vectors are stored by descending length, in parts. An inner product is at most the product
of both lengths (Cauchy-Schwarz), so a query that has k good scores needs no part whose longest
vector is too short to beat them. Within a part, vectors and queries are rotated to the axes of
the singular value decomposition of all vectors, which puts most of a product into the first
coordinates. The sum over those, plus the product of the lengths of what is left, bounds the
whole. Pairs whose bound is too low are dropped after each quarter of the coordinates; the rest
is scored exactly, with the vectors as given.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .vectors import best, dealt, distinct_vectors, first_copies, matrix, spread

#: Bytes of vectors, and of queries, that one task compares at a time.
PART_BYTES = 4 << 20
#: Bytes of the longest vectors, which give each query its first scores to beat.
HEAD_BYTES = 2 << 20
#: Queries and vectors whose products are summed at a time.
BLOCK = 1024
_SIDE = "part int, block int, id long, row_key long, least double, vector array<double>, query boolean"


def search_part(q: np.ndarray, q_id: np.ndarray, least: np.ndarray, x: np.ndarray,
                x_id: np.ndarray, axes: np.ndarray, k: int):
    """Each query's k best rows of x with a score of ``least`` or more: (query, row, score)."""
    order = np.lexsort((x_id, -np.linalg.norm(x, axis=1)))
    x, x_id, dim = x[order], x_id[order], x.shape[1]
    cuts = sorted({0, dim // 4, dim // 2, 3 * dim // 4, dim})
    xr, found = x @ axes, []
    x_rest = {c: np.linalg.norm(xr[:, c:], axis=1) for c in cuts}
    for start in range(0, len(q), BLOCK):
        own, own_id = q[start:start + BLOCK], q_id[start:start + BLOCK]
        qr = own @ axes
        q_rest = {c: np.linalg.norm(qr[:, c:], axis=1) for c in cuts}
        slack = 1e-9 * (1 + q_rest[0] * x_rest[0].max(initial=0))  # rounding of the sums
        floor = least[start:start + BLOCK] - slack
        of, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for first in range(0, len(x), BLOCK):
            i = np.flatnonzero(q_rest[0] * x_rest[0][first] >= floor)
            if not len(i):
                break  # all later rows are shorter
            j = np.arange(first, min(first + BLOCK, len(x)))
            total = np.zeros((len(i), len(j)))
            for a, b in zip(cuts, cuts[1:]):
                total += qr[i, a:b] @ xr[j, a:b].T
                able = total + q_rest[b][i, None] * x_rest[b][j] >= floor[i, None]
                rows, columns = able.any(axis=1), able.any(axis=0)
                if rows.mean() * columns.mean() < 0.8:
                    i, j, total = i[rows], j[columns], total[np.ix_(rows, columns)]
            total[own_id[i, None] == x_id[j]] = -np.inf
            able = total >= floor[i, None]
            if able.sum() > 2 * k * len(i) and len(j) > k:
                floor[i] = np.maximum(floor[i], np.partition(total, -k, axis=1)[:, -k] - 2 * slack[i])
                able = total >= floor[i, None]
            at, to = np.nonzero(able & (total > -np.inf))
            at, to = i[at], j[to]
            exact = [(own[at[a:a + 50_000]] * x[to[a:a + 50_000]]).sum(axis=1)
                     for a in range(0, len(at), 50_000)]
            of, row, score = (np.concatenate([old, *new]) for old, new in
                              ((of, [at]), (row, [to]), (score, exact)))
            kept, rank = best(of, x_id[row], score, k)
            of, row, score = of[kept], row[kept], score[kept]
            full = rank == k - 1
            floor[of[full]] = np.maximum(floor[of[full]], score[full] - slack[of[full]])
        found.append((of + start, order[row], score))
    return tuple(np.concatenate(x) for x in zip(*found))


def _products(batches):
    """Each task's sums of products of two coordinates."""
    total = 0
    for batch in batches:
        x = matrix(batch["vector"])
        total = total + x.T @ x
    if np.ndim(total):
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v.reshape(-1)) for v in (i, j, total)],
                                         names=["i", "j", "total"])


def main_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """The right singular vectors of all vectors, as columns, strongest first."""
    cells = (vectors.mapInArrow(_products, "i long, j long, total double")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas())
    total = np.zeros((dim, dim))
    total[cells["i"], cells["j"]] = cells["total"]
    return np.linalg.eigh((total + total.T) / 2)[1][:, ::-1]


def _sent(head: np.ndarray, head_id: np.ndarray, longest: np.ndarray, axes: np.ndarray,
          blocks: int, k: int):
    """Queries, once for each part that may hold some of their k best rows."""
    def run(batches):
        for batch in batches:
            q, ids = matrix(batch["vector"]), batch["id"].to_numpy()
            least = np.full(len(q), -np.inf)
            of, _, score = search_part(q, ids, least, head, head_id, axes, k)
            full = np.flatnonzero(np.bincount(of, minlength=len(q)) == k)
            least[full] = score[np.searchsorted(of, full, "right") - 1]
            length = np.linalg.norm(q, axis=1)
            block = dealt(ids, blocks)
            for part, most in enumerate(longest):
                at = np.flatnonzero(length * most * (1 + 1e-9) + 1e-9 >= least)
                if len(at):
                    rows = pa.array(at)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), part, np.int32)), pa.array(block[at]),
                         batch["id"].take(rows), batch["row_key"].take(rows), pa.array(least[at]),
                         batch["vector"].take(rows), pa.array(np.ones(len(at), bool))],
                        names=[c.split()[0] for c in _SIDE.split(", ")])
    return run


def _compared(axes: np.ndarray, k: int):
    def run(table: pa.Table) -> pa.Table:
        side = table["query"].to_numpy()
        of = row = np.zeros(0, np.int64)
        score, ids, keys = np.zeros(0), table["id"].to_numpy(), table["row_key"].to_numpy()
        if side.any() and not side.all():
            x = matrix(table["vector"])
            of, row, score = search_part(x[side], ids[side], table["least"].to_numpy()[side],
                                         x[~side], ids[~side], axes, k)
        return pa.table({"query_id": ids[side][of], "query_key": keys[side][of],
                         "vec_id": ids[~side][row], "score": score})
    return run


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, all of them if fewer.

    Both tables need vec_id and embedding (an array of numbers); other columns are ignored.
    Returns query_id, rank (from 1), vec_id and score, in double precision; ties go to the
    smaller vec_id. A vector is no answer to a query with its own vec_id. Rows without a vec_id
    and vectors that are null, empty or hold a null or a number that isn't finite take no part;
    zero vectors do. Only vectors of one length are compared. Repeated rows count once; different
    vectors with one vec_id are rows of their own."""
    spark = vectors.sparkSession
    size = vectors.count()
    vectors = first_copies(distinct_vectors(vectors), k + 1)
    asked = materialize(spark, distinct_vectors(queries), "queries")
    found = None
    # tables of vectors hold one length, or a few
    for dim, n in asked.groupBy("dim").count().collect():
        rows = max(1, PART_BYTES // (8 * dim))
        own = vectors.where(F.col("dim") == dim).withColumn("length", F.expr(
            "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"))
        parts = -(-size // rows) or 1
        own = materialize(spark, own.repartitionByRange(parts, F.desc("length"), "id")
                          .withColumn("part", F.spark_partition_id()), "by-length")
        # one number for each part of several thousand vectors
        longest = dict(own.groupBy("part").agg(F.max("length")).collect())
        longest = np.array([longest.get(p, -np.inf) for p in range(max(longest, default=-1) + 1)])
        axes = main_axes(own, dim)
        head = own.orderBy(F.desc("length"), "id").limit(max(k + 1, HEAD_BYTES // (8 * dim)))
        head = head.select("id", "vector").toArrow()
        blocks = -(-n // rows)
        sent = asked.where(F.col("dim") == dim).mapInArrow(
            _sent(matrix(head["vector"]).reshape(-1, dim), head["id"].to_numpy(), longest, axes,
                  blocks, k), _SIDE)
        stored = own.select("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                            "id", "row_key", F.lit(None).cast("double").alias("least"), "vector",
                            F.lit(False).alias("query"))
        part = spread(stored.union(sent), parts * blocks, "part", "block").applyInArrow(
            _compared(axes, k), "query_id long, query_key long, vec_id long, score double")
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "query_id long, query_key long, vec_id long, score double")
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
