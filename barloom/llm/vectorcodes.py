"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

The codebooks are fitted to all vectors by Lloyd's rounds: assign every part to its nearest
entry, then move the entries to the means of their parts. All codebooks of earlier rounds are
kept. A part remembers how far its second nearest entry was, and in which round that was seen.
Later, no other entry can be nearer than that distance less the largest net displacement since
that round. The sum of an entry's moves (its norm) is at most the sum of the moves' norms, so this
bound is tighter than one that shrinks round by round. While a part's own entry is nearer than the bound, no other
entry is looked at; otherwise the part is compared with all entries anew.

Components are whole numbers, so distances are exact and ties can be told.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .vectors import finite, floored, matrix


def nearest_entries(x: np.ndarray, entries: np.ndarray):
    """For each row the nearest entry (the first of several), its squared distance, and the
    distance of the next nearest, rounded down."""
    squares = ((x * x).sum(axis=1)[:, None] - 2 * x @ entries.T + (entries * entries).sum(axis=1))
    code = squares.argmin(axis=1)
    own = squares[np.arange(len(x)), code]
    squares[np.arange(len(x)), code] = np.inf
    return code, own, np.nextafter(np.sqrt(squares.min(axis=1)).astype(np.float32), np.float32(0))


def displacements(history: np.ndarray) -> np.ndarray:
    """How far entries other than a given one have moved at most since a round, net.

    ``history`` holds one part's codebook of each round; the result is by round and entry."""
    moved = np.sqrt(((history - history[-1]) ** 2).sum(axis=2))
    most = np.repeat(moved.max(axis=1, keepdims=True), moved.shape[1], axis=1)
    far = moved.argmax(axis=1)
    rounds = np.arange(len(moved))
    moved[rounds, far] = 0
    most[rounds, far] = moved.max(axis=1)
    return most


def assign(x: np.ndarray, history: np.ndarray, code: np.ndarray, bound: np.ndarray,
           stamp: np.ndarray) -> tuple[np.ndarray, int]:
    """Assigns one part of each row to the latest codebook's nearest entry, in place.

    ``bound`` is the distance of the second nearest entry in round ``stamp``. Returns the squared
    distances, and how many rows had to be compared with all entries."""
    entries = history[-1]
    own = ((x - entries[code]) ** 2).sum(axis=1)
    least = bound - displacements(history)[stamp, code]
    again = np.flatnonzero(~(np.sqrt(own) < least * (1 - 1e-6) - 1e-6))
    if len(again):
        code[again], own[again], bound[again] = nearest_entries(x[again], entries)
        stamp[again] = len(history) - 1
    return own, len(again)


def _binary(x: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    x = np.ascontiguousarray(x)
    size = x.shape[1] * x.itemsize
    ends = pa.py_buffer((np.arange(len(x) + 1) * size).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(x), [None, ends, pa.py_buffer(x)])


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return np.array([np.frombuffer(v, kind) for v in column.to_pylist()])


def _round(history: np.ndarray, last: bool):
    """One round over the rows: new codes and bounds, and each task's sums for the new entries.

    The last round returns the codes and the errors instead."""
    parts, entries, width = history.shape[1:]

    def run(batches):
        sums, kind = np.zeros((parts, entries, width + 1)), None
        for batch in batches:
            if not batch.num_rows:
                continue
            kind = batch["other"].type
            x = _rows(batch["vector"], np.float32).astype(float)
            if "code" in batch.schema.names:
                code = _rows(batch["code"], np.uint8).astype(np.int64)
                bound, stamp = _rows(batch["bound"], np.float32), _rows(batch["stamp"], np.uint16)
            else:  # nothing is known yet
                code, stamp = np.zeros((len(x), parts), np.int64), np.zeros((len(x), parts), np.uint16)
                bound = np.zeros((len(x), parts), np.float32)
            error = np.zeros(len(x))
            for p in range(parts):
                own = x[:, p * width:(p + 1) * width]
                error += assign(own, history[:, p], code[:, p], bound[:, p], stamp[:, p])[0]
                if not last:
                    for d in range(width):
                        sums[p, :, d] += np.bincount(code[:, p], own[:, d], entries)
                    sums[p, :, width] += np.bincount(code[:, p], minlength=entries)
            short = _binary(code.astype(np.uint8))
            if last:
                yield pa.RecordBatch.from_arrays(
                    [batch["other"], short, pa.array(error.astype(np.int64))], ["other", "code", "error"])
            else:
                yield pa.RecordBatch.from_arrays(
                    [batch["other"], batch["vector"], short, _binary(bound), _binary(stamp),
                     pa.nulls(len(x), pa.list_(pa.float64()))], _STATE)
        if kind is not None and not last:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, kind), *[pa.nulls(1, pa.binary())] * 4,
                 pa.array([sums.reshape(-1)], pa.list_(pa.float64()))], _STATE)
    return run


_STATE = ["other", "vector", "code", "bound", "stamp", "sums"]


def _packed(parts: int, width: int):
    """Vectors as binary values, with zeros up to parts * width components."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["vector"])
                full = np.zeros((len(x), parts * width), np.float32)
                full[:, :x.shape[1]] = x
                yield pa.RecordBatch.from_arrays([batch["other"], _binary(full)], ["other", "vector"])
    return run


def compress(vectors: DataFrame, scale: int = 256, parts: int = 16, entries: int = 64,
             rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of one byte for each part of the vectors, and the codebooks they refer to.

    ``vectors`` needs vec_id and embedding (an array of numbers). Components are multiplied by
    ``scale`` and rounded down; below 2**24 all results are exact. Each vector is cut into
    ``parts`` equal parts, with zeros at its end if need be. A part's codebook begins as that
    part of the vectors with the ``entries`` (256 at most) smallest vec_ids; each of ``rounds``
    rounds moves every entry to the mean of its parts, rounded down. An entry without parts stays.

    Returns a stored table of other (a struct of all columns but embedding), code (binary) and
    error (the squared distance between the vector and its entries), and the codebooks by part,
    entry and component. Vectors that are null, empty or hold a null or a number that isn't finite
    are left out, as are those of another length than the vector of the smallest vec_id. Repeated
    rows stay and weigh as often as they occur; rows without a vec_id come last in the choice of
    first entries. Without vectors, the table and the codebooks are empty."""
    spark = vectors.sparkSession
    kept = vectors.where(finite())
    first = [r[0] for r in kept.select("vec_id").distinct()
             .orderBy(F.asc_nulls_last("vec_id")).limit(entries).collect()]
    chosen = F.lit(True) if not first or first[-1] is None else F.col("vec_id") <= first[-1]
    first = (kept.where(chosen).groupBy("vec_id").agg(F.min(floored(scale)).alias("vector"))
             .orderBy(F.asc_nulls_last("vec_id")).limit(entries).collect())
    dim = len(first[0]["vector"]) if first else 1
    width = -(-dim // parts)
    begin = np.array([r["vector"] for r in first if len(r["vector"]) == dim]).reshape(-1, dim)
    history = np.zeros((1, parts, len(begin), width))
    history[0] = (np.pad(begin, ((0, 0), (0, parts * width - dim)))
                  .reshape(-1, parts, width).transpose(1, 0, 2))

    others = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != "embedding"])
    rows = kept.where(F.size("embedding") == dim).select(others.alias("other"),
                                                         floored(scale).alias("vector"))
    other = T.StructField("other", rows.schema["other"].dataType)
    binary = [T.StructField(c, T.BinaryType()) for c in ("vector", "code", "bound", "stamp")]
    state = T.StructType([other, *binary, T.StructField("sums", T.ArrayType(T.DoubleType()))])
    rows = rows.mapInArrow(_packed(parts, width), T.StructType([other, binary[0]]))
    for _ in range(rounds):
        found = materialize(spark, rows.mapInArrow(_round(history, False), state), "codes")
        sums = np.zeros(history[0].size + history[0].size // width)
        # as many rows as the codebooks have numbers
        for place, total in (found.where("sums IS NOT NULL").select(F.posexplode("sums"))
                             .groupBy("pos").agg(F.sum("col")).collect()):
            sums[place] = total
        sums = sums.reshape(parts, -1, width + 1)
        n = sums[:, :, width:]
        history = np.concatenate([history, np.where(
            n > 0, np.floor_divide(sums[:, :, :width], np.maximum(n, 1)), history[-1])[None]])
        rows = found.where("sums IS NULL").drop("sums")
    result = T.StructType([other, binary[1], T.StructField("error", T.LongType())])
    return (materialize(spark, rows.mapInArrow(_round(history, True), result), "codes"),
            history[-1].astype(np.int64))
