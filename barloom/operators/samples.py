"""Supervised samples cut from keyed series, and their train/test splits.

A sample is ``look_back`` consecutive complete rows of features (oldest first)
and the next ``horizon`` targets, dated by its last label row. Samples are built
with window frames on the label row, so they are cut where the rows already
live after one exchange on the key. Splits and folds are window counts over
sample indexes; nothing is random.

A sample is ``look_back`` times wider than a row, so model fits do not read
these frames: they shuffle rows and cut samples inside the grouped fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    cond: Column = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def make_sequences(df: DataFrame, features: Sequence[str], target: str = "close",
                   look_back: int = 60, horizon: int = 1, key: str = "symbol",
                   ts: str = "date", last_only: bool = False) -> DataFrame:
    """Look-back windows of complete rows with the next ``horizon`` targets.

    Rows with any NULL feature are removed first and the rest numbered per key.
    Sample i has ``x`` = rows i..i+L-1 and ``y`` = targets of rows i+L..i+L+h-1;
    ``label_date`` is the date of row i+L+h-1. With ``last_only`` only each key's
    newest sample is built.
    """
    span = look_back + horizon
    rows = complete_rows(df, list(features) + [target])
    w = Window.partitionBy(key).orderBy(ts)
    rows = rows.withColumn("_idx", F.row_number().over(w) - 1)
    if last_only:
        rows = (rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
                .where(F.col("_idx") >= F.col("_n") - span).drop("_n"))
    vec = F.array(*[F.col(c).cast("double") for c in features])
    x = F.collect_list(vec).over(w.rowsBetween(-(span - 1), -horizon))
    y = F.collect_list(F.col(target).cast("double")).over(w.rowsBetween(-(horizon - 1), 0))
    out = rows.select(key, ts, "_idx", x.alias("x"), y.alias("y"))
    out = out.where(F.size("x") == look_back)
    if not last_only:
        out = out.where(F.col("_idx") >= span - 1)
    idx = F.col("_idx") - (span - 1)
    if last_only:
        idx = F.col("_idx") - (span - 1)
    return out.select(key, idx.cast("long").alias("sample_index"), F.col(ts).alias("label_date"),
                      "x", "y")


def feature_names(features: Sequence[str], look_back: int) -> list[str]:
    """Names of a flattened window: ``<feature>_t-<lag>``, oldest step first."""
    return [f"{f}_t-{look_back - 1 - s}" for s in range(look_back) for f in features]


def flatten_sequences(samples: DataFrame) -> DataFrame:
    """One flat feature vector per sample (step by step, oldest first) and its label."""
    return samples.select("symbol", "sample_index", "label_date",
                          F.flatten("x").alias("features"), F.col("y")[0].alias("label"))


def split_by_fraction(samples: DataFrame, train: float = 0.8, key: str = "symbol") -> DataFrame:
    """The first floor(train * m) samples of each key train, the rest test."""
    m = F.count(F.lit(1)).over(Window.partitionBy(key))
    cut = F.floor(F.lit(train) * m)
    return samples.withColumn(
        "split", F.when(F.col("sample_index") < cut, F.lit("train")).otherwise(F.lit("test")))


def validation_tail(split: DataFrame, fraction: float = 0.1, key: str = "symbol") -> DataFrame:
    """The last ``fraction`` of each key's training samples become validation."""
    m_train = F.count(F.when(F.col("split") == "train", 1)).over(Window.partitionBy(key))
    cut = F.floor(F.lit(1.0 - fraction) * m_train)
    role = (F.when(F.col("split") == "test", F.lit("test"))
            .when(F.col("sample_index") >= cut, F.lit("validation")).otherwise(F.lit("train")))
    return split.withColumn("role", role)


def split_by_date(df: DataFrame, cutoff: str, col: str = "label_date") -> DataFrame:
    """Train before the cutoff, test on or after it; the label date decides."""
    return df.withColumn("split", F.when(F.col(col) < F.to_date(F.lit(cutoff)), F.lit("train"))
                         .otherwise(F.lit("test")))


def walk_forward_folds(split: DataFrame, step: int = 200, key: str = "symbol") -> DataFrame:
    """Expanding-window folds over each key's test samples, ``step`` samples each.

    Sample indexes follow label dates, so the training set of a fold is every
    sample before the fold's first test sample.
    """
    w = Window.partitionBy(key).orderBy("label_date")
    tagged = split.withColumn("_prev_date", F.lag("label_date").over(w))
    tests = tagged.where(F.col("split") == "test")
    tests = tests.withColumn("_j", F.row_number().over(w) - 1)
    tests = tests.withColumn("fold", F.floor(F.col("_j") / F.lit(step)).cast("int"))
    return tests.groupBy(key, "fold").agg(
        F.min(F.struct("sample_index", "_prev_date")).alias("_first"),
        F.min("label_date").alias("test_start"), F.max("label_date").alias("test_end"),
        F.count(F.lit(1)).cast("long").alias("n_test"),
    ).select(key, "fold", F.col("_first.sample_index").cast("long").alias("n_train"),
             F.col("_first._prev_date").alias("train_end"), "test_start", "test_end", "n_test")


def eligible_series(df: DataFrame, features: Sequence[str], target: str = "close",
                    look_back: int = 60, horizon: int = 1, cutoff: str = "2021-01-01",
                    key: str = "symbol", ts: str = "date") -> DataFrame:
    """Which keys can be modelled, with the reason for each one skipped."""
    span = look_back + horizon
    cond: Column = F.lit(True)
    for c in list(features) + [target]:
        cond = cond & F.col(c).isNotNull()
    w = Window.partitionBy(key).orderBy(ts)
    marked = df.withColumn("_ok", cond).withColumn(
        "_idx", F.sum(F.col("_ok").cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1)
    is_label = F.col("_ok") & (F.col("_idx") >= span - 1)
    per = marked.groupBy(key).agg(
        F.count(F.when(F.col("_ok"), 1)).cast("long").alias("complete_rows"),
        F.count(F.when(is_label, 1)).cast("long").alias("n_samples"),
        F.count(F.when(is_label & (F.col(ts) >= F.to_date(F.lit(cutoff))), 1)).cast("long")
        .alias("n_test"))
    status = (F.when(F.col("complete_rows") == 0, F.lit("no_complete_rows"))
              .when(F.col("n_test") == 0, F.lit("no_test_samples"))
              .otherwise(F.lit("eligible")))
    return per.withColumn("status", status)
