"""General panel helpers: column selection, ordering, reshaping and imputation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def select_features(df: DataFrame, cols: Sequence[str] | None = None,
                    exclude: Sequence[str] = ("symbol", "date")) -> list[str]:
    """An ordered feature list: the given columns, else every numeric non-identifier column."""
    if cols:
        return list(cols)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) and f.name not in set(exclude)]


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows without a missing value in any of ``cols``."""
    return df.dropna(subset=list(cols))


def attach_columns(df: DataFrame, other: DataFrame, keys: Sequence[str] = ("symbol", "date"),
                   cols: Sequence[str] | None = None) -> DataFrame:
    """Put derived columns beside their own rows: a left equi-join on the row keys."""
    keep = list(keys) + [c for c in (cols or other.columns) if c not in keys]
    return df.join(other.select(*keep), list(keys), "left")


def sort_series(df: DataFrame, key: str = "symbol", ts: str = "date",
                partitions: int | None = None) -> DataFrame:
    """Each key's rows together and in date order, without a global sort."""
    parted = df.repartition(partitions, key) if partitions else df.repartition(key)
    return parted.sortWithinPartitions(key, ts)


def union_panels(*dfs: DataFrame, tag: str | None = None,
                 tags: Sequence[str] | None = None) -> DataFrame:
    """Union by column name; optionally tag each input (e.g. a run or split name)."""
    out = None
    for i, df in enumerate(dfs):
        part = df.withColumn(tag, F.lit(tags[i])) if tag and tags else df
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "variable",
         value: str = "value") -> DataFrame:
    """Wide to long, keeping missing values."""
    casted = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(list(ids), list(cols), name, value)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` (a distributed top-k, no global sort)."""
    return df.orderBy(*order).limit(k)


def fill_missing(df: DataFrame, col: str, value: float | str = "mean",
                 fit_rows: DataFrame | None = None) -> DataFrame:
    """Replace NULLs by a constant, or by the mean of ``col`` over ``fit_rows``."""
    if value == "mean":
        mean = (fit_rows if fit_rows is not None else df).agg(F.avg(col)).first()[0]
        if mean is None:
            return df
        return df.withColumn(col, F.coalesce(F.col(col), F.lit(float(mean))))
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def parse_dates(col: str | Column, fmt: str | None = None, tz: str | None = None) -> Column:
    """Text or instants to calendar dates; with ``tz`` the date in that zone."""
    c = F.col(col) if isinstance(col, str) else col
    ts = F.to_timestamp(c, fmt) if fmt else c.cast("timestamp")
    if tz:
        from ..functions.columns import exchange_date
        return exchange_date(ts, tz)
    return F.to_date(ts)


def fit_grouped(df: DataFrame, by: Sequence[str], fit: Callable, output: T.StructType) -> DataFrame:
    """One independent fit per group, with failures isolated to their group.

    ``fit(pandas_frame) -> pandas_frame`` returns rows of ``output`` without its
    ``status`` and ``error`` fields; a group whose fit raises yields one row with
    its keys, status ``error`` and the message, and the other groups finish.
    """
    import pandas as pd

    names = [f.name for f in output.fields]
    if "status" not in names or "error" not in names:
        raise ValueError("output schema needs 'status' and 'error' fields")

    def run(pdf):
        keys = {k: pdf[k].iloc[0] for k in by}
        try:
            out = fit(pdf)
            out = out.copy()
            out["status"] = "ok"
            out["error"] = None
        except Exception as exc:
            out = pd.DataFrame([{**keys, "status": "error", "error": f"{type(exc).__name__}: {exc}"}])
        for n in names:
            if n not in out.columns:
                out[n] = None
        return out[names]

    return df.groupBy(*by).applyInPandas(run, output)
