"""What the searches over vectors share: which vectors take part, and ranking within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData


def finite(vector: str = "embedding") -> Column:
    """Whether a vector has components and all of them are numbers; NULL for a null vector."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def floored(scale: int, vector: str = "embedding") -> Column:
    """The vector's components times ``scale``, rounded down; only for :func:`finite` vectors."""
    return F.transform(F.col(vector).cast("array<double>"),
                       lambda x: F.floor(x * scale).cast("double"))


def distinct_vectors(rows: DataFrame, *others: str) -> DataFrame:
    """(id, row_key, dim, vector, others) of the finite vectors; repeated rows count once."""
    vector = F.col("embedding").cast("array<double>")
    return (rows.where(F.col("vec_id").isNotNull() & finite())
            .select(F.col("vec_id").cast("long").alias("id"), F.xxhash64(vector).alias("row_key"),
                    F.size("embedding").alias("dim"), vector.alias("vector"), *others).distinct())


def first_copies(rows: DataFrame, copies: int, *others: str) -> DataFrame:
    """Of rows that differ in their id only, the ``copies`` with the smallest ids.

    As ties go to the smaller id, the others are in no list of fewer rows."""
    alike = Window.partitionBy("row_key", "vector", *others).orderBy("id")
    return (rows.withColumn("copy", F.row_number().over(alike))
            .where(F.col("copy") <= copies).drop("copy"))


def spread(rows: DataFrame, groups: int, *keys: str) -> GroupedData:
    """The rows by group, with a task for each group or a few: their work is long, not large."""
    return rows.repartition(min(groups, 10_000), *keys).groupBy(*keys)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def dealt(ids: np.ndarray, blocks: int) -> np.ndarray:
    """A block for each id, evenly, whatever the ids have in common."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(blocks)).astype(np.int32)


def best(group: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int):
    """The rows with each group's k largest scores, in order, and their ranks from 0; ties go
    to the smaller id."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < k], rank[rank < k]
