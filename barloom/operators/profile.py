"""Exploratory profile of a panel: shape, gaps, distributions and correlations.

Everything is an aggregate with a partial (map-side) step. Wide statistics are
computed on a long form (``unpivot``) keyed by column name, so one plan serves
any number of columns, and correlations explode each row into its column
pairs inside the scan so that only one partial row per pair leaves each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .order_stats import interpolated_quantiles, order_statistics


def long_form(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (),
              name: str = "column", value: str = "value") -> DataFrame:
    """Wide to long, keeping missing values; values cast to double."""
    casted = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(list(ids), list(cols), name, value)


def column_positions(spark: SparkSession, cols: Sequence[str],
                     name: str = "column") -> DataFrame:
    """A small table of column names and their 1-based positions."""
    rows = [(c, i + 1) for i, c in enumerate(cols)]
    schema = T.StructType([T.StructField(name, T.StringType()),
                           T.StructField("position", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def dataset_summary(panel: DataFrame, columns: int | None = None, key: str = "symbol",
                    ts: str = "date") -> DataFrame:
    """One row: rows, columns, distinct keys and the date range.

    ``columns`` is given where ``panel`` holds only the keys of a wider table."""
    return panel.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.lit(columns or len(panel.columns)).cast("int").alias("n_columns"),
        F.count_distinct(key).cast("long").alias("n_symbols"),
        F.min(ts).alias("first_date"), F.max(ts).alias("last_date"))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column, listing only columns that have some."""
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    stacked = counts.unpivot([], cols, "column", "null_count")
    return stacked.where(F.col("null_count") > 0)


def describe(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    spark = df.sparkSession
    long = long_form(df, cols).where(F.col("value").isNotNull())
    v = F.col("_v")
    moments = {"mean": F.avg(v), "std": F.stddev_samp(v), "min": F.min(v), "max": F.max(v)}
    quart = interpolated_quantiles(long, ["column"], "value",
                                   {"p25": 0.25, "p50": 0.5, "p75": 0.75}, accuracy,
                                   extra=moments)
    names = column_positions(spark, cols)
    out = (names.join(quart, "column", "left")
           .select("column", "position", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                   "mean", "std", "min", "p25", "p50", "p75", "max"))
    return out.orderBy("position").drop("position")


def approx_quantiles(df: DataFrame, cols: Sequence[str],
                     probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per column from a mergeable sketch, with exact counts.

    Each returned value is a value of the column whose rank is within
    ``n / accuracy`` of the target rank.
    """
    spark = df.sparkSession
    long = long_form(df, cols).where(F.col("value").isNotNull())
    q = long.groupBy("column").agg(
        F.count("value").cast("long").alias("n"),
        F.percentile_approx("value", list(probs), accuracy).alias("_q"))
    names = [f"q{int(round(p * 100))}" for p in probs]
    out = column_positions(spark, cols).join(q, "column", "left").select(
        "column", "position", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
    return out.orderBy("position").drop("position")


def group_stats(df: DataFrame, col: str = "close", key: str = "symbol",
                prefix: str = "close") -> DataFrame:
    """Non-NULL count, mean, sample std, min and max of a column per key."""
    x = F.col(col)
    return df.groupBy(key).agg(
        F.count(x).cast("long").alias(f"n_{prefix}"), F.avg(x).alias(f"{prefix}_mean"),
        F.stddev_samp(x).alias(f"{prefix}_std"), F.min(x).alias(f"{prefix}_min"),
        F.max(x).alias(f"{prefix}_max"))


def correlation_pairs(df: DataFrame, cols: Sequence[str],
                      by: Sequence[str] = ()) -> DataFrame:
    """Pearson r over pairwise-complete rows for every unordered pair of columns.

    r is NULL when fewer than 2 complete pairs exist or a column is constant on
    them; see :mod:`barloom.operators.comoments` for how the moments are reduced.
    """
    from .comoments import pair_correlations
    return pair_correlations(df, cols, by)


def top_correlations(pairs: DataFrame, k: int = 5) -> DataFrame:
    """The k largest r below 1 and the k smallest r above -1, each pair once."""
    usable = pairs.where(F.col("r").isNotNull())
    hi = (usable.where(F.col("r") < 1.0)
          .orderBy(F.col("r").desc(), "pos_a", "pos_b").limit(k)
          .withColumn("direction", F.lit("highest")))
    lo = (usable.where(F.col("r") > -1.0)
          .orderBy(F.col("r").asc(), "pos_a", "pos_b").limit(k)
          .withColumn("direction", F.lit("lowest")))
    from pyspark.sql import Window
    w = Window.partitionBy("direction").orderBy(
        F.when(F.col("direction") == "highest", -F.col("r")).otherwise(F.col("r")),
        "pos_a", "pos_b")
    both = hi.unionByName(lo)
    return both.select("direction", F.row_number().over(w).cast("int").alias("rank"),
                       "col_a", "col_b", "r")


def histogram(df: DataFrame, col: str, bins: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """Counts in equal-width bins over [min, max] of ``col`` (per ``by`` group).

    The last bin is closed; NULLs are dropped; every bin appears, empty or not.
    When min equals max every value falls in bin 0 and all bounds equal min.
    Global bounds are fitted first (two numbers); per-group bounds stay a table
    joined on the group key.
    """
    by = list(by)
    vals = df.select(*by, F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    if by:
        bounds = vals.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
        bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
        binned = vals.join(bounds, by)
    else:
        lo, hi = vals.agg(F.min("_x"), F.max("_x")).first()
        spark = df.sparkSession
        if lo is None:
            schema = "bin int, lower double, upper double, count long"
            return spark.createDataFrame([], schema)
        width = (hi - lo) / bins
        bounds = spark.range(1).select(F.lit(lo).alias("_lo"), F.lit(hi).alias("_hi"),
                                       F.lit(width).alias("_w"))
        binned = vals.select("_x", F.lit(lo).alias("_lo"), F.lit(width).alias("_w"))
    idx = F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)))
    counts = binned.groupBy(*by, idx.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("count"))
    grid = bounds.select(*by, "_lo", "_w",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lower = F.col("_lo") + F.col("bin") * F.col("_w")
    upper = F.col("_lo") + (F.col("bin") + 1) * F.col("_w")
    return (grid.join(counts, [*by, "bin"], "left")
            .select(*by, F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                    upper.alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, cols: Sequence[str], accuracy: int = 10000,
              described: DataFrame | None = None) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier counts.

    ``described`` is what :func:`describe` found for these columns, where that is known; the
    quartiles are taken from it then."""
    spark = df.sparkSession
    long = long_form(df, cols, name="indicator").where(F.col("value").isNotNull())
    if described is None:
        q = interpolated_quantiles(long, ["indicator"], "value",
                                   {"q1": 0.25, "median": 0.5, "q3": 0.75}, accuracy)
    else:
        q = described.where(F.col("column").isin(list(cols)) & (F.col("n") > 0)).select(
            F.col("column").alias("indicator"), "n", F.col("p25").alias("q1"),
            F.col("p50").alias("median"), F.col("p75").alias("q3"))
    fences = q.select("indicator", "n", "q1", "median", "q3",
                      (F.col("q3") - F.col("q1")).alias("iqr"))
    fences = fences.withColumns({
        "_lo_f": F.col("q1") - F.lit(1.5) * F.col("iqr"),
        "_hi_f": F.col("q3") + F.lit(1.5) * F.col("iqr")})
    v = F.col("value")
    tails = long.join(F.broadcast(fences.select("indicator", "_lo_f", "_hi_f")), "indicator").groupBy(
        "indicator").agg(
        F.min(F.when(v >= F.col("_lo_f"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi_f"), v)).alias("upper_whisker"),
        F.count(F.when((v < F.col("_lo_f")) | (v > F.col("_hi_f")), 1)).cast("long")
        .alias("outliers"))
    names = column_positions(spark, cols, "indicator")
    out = (names.join(fences.drop("_lo_f", "_hi_f"), "indicator", "left")
           .join(tails, "indicator", "left")
           .select("indicator", "position", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                   "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                   F.when(F.col("n") > 0, F.col("outliers")).cast("long").alias("outliers")))
    return out.orderBy("position").drop("position")


def mean_ranking(df: DataFrame, col: str = "volatility_20", key: str = "symbol",
                 out: str = "mean_volatility") -> DataFrame:
    """Mean of a column per key, ranked ascending (ties by key); all-NULL keys absent."""
    from .ranking import global_row_number
    means = df.groupBy(key).agg(F.avg(col).alias(out)).where(F.col(out).isNotNull())
    means = materialize(df.sparkSession, means, "means")  # ranking reads them three times
    ranked = global_row_number(means, [F.col(out).asc(), F.col(key).asc()], out)
    return ranked.select(key, out, "rank")


def first_keys(df: DataFrame, n: int = 5, key: str = "symbol") -> DataFrame:
    """The n smallest distinct keys in byte order with their row counts."""
    from pyspark.sql import Window
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("bar_rows"))
    top = counts.orderBy(key).limit(n)
    w = Window.orderBy(key)
    return top.select(F.row_number().over(w).cast("int").alias("position"), key, "bar_rows")


__all__ = [
    "long_form", "column_positions", "dataset_summary", "null_counts", "describe",
    "approx_quantiles", "group_stats", "correlation_pairs", "top_correlations",
    "histogram", "box_stats", "mean_ranking", "first_keys", "order_statistics",
]
