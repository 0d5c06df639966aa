"""Scaled look-back windows for trainers that run outside of Spark."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import complete_rows

WINDOWS = "symbol string, label_date date, split string, x array<float>, label float"


def scalers(rows: DataFrame, features: Sequence[str], target: str, cutoff: str) -> DataFrame:
    """Per symbol, the least and the largest value of each feature and of the target, over its
    complete rows before ``cutoff``; NULL where there are none."""
    early = F.col("date") < F.to_date(F.lit(cutoff))

    def ends(c: str, end) -> Column:
        return end(F.when(early, F.col(c).cast("double")))

    return complete_rows(rows, [*features, target]).groupBy("symbol").agg(
        F.array(*[ends(c, F.min) for c in features]).alias("feature_min"),
        F.array(*[ends(c, F.max) for c in features]).alias("feature_max"),
        ends(target, F.min).alias("label_min"), ends(target, F.max).alias("label_max"))


def scaled_windows(rows: DataFrame, scaled_by: DataFrame, features: Sequence[str], target: str = "close",
                   look_back: int = 60, cutoff: str = "2021-01-01", split: str | None = None) -> DataFrame:
    """Every sample of each symbol, scaled by its row of :func:`scalers`; with ``split``, only its samples.

    ``x`` has the values of ``look_back`` complete rows, oldest first, and ``label`` the next
    row's target. What the scaler can't tell apart, or has no values for, becomes 0; values
    outside its range stay so. Samples labelled before ``cutoff`` are ``train``, others ``test``."""
    columns = list(dict.fromkeys([*features, target]))
    rows = complete_rows(rows, columns).select(
        "symbol", "date", *[F.col(c).cast("double").alias(c) for c in columns])

    def run(table, scaler):
        import pyarrow as pa
        table, scaler = table.sort_by("date"), scaler.to_pylist()[0]
        n = max(0, table.num_rows - look_back)
        data = np.column_stack([table[c].to_numpy() for c in [*features, target]])
        low, high = (np.array([*scaler[f"feature_{end}"], scaler[f"label_{end}"]], dtype=float)
                     for end in ("min", "max"))
        known = high > low
        scaled = np.where(known, (data - low) / np.where(known, high - low, 1), 0).astype(np.float32)
        size = look_back * len(features)
        labelled, labels = table.slice(table.num_rows - n), scaled[len(scaled) - n:, -1]
        is_train = labelled["date"].to_numpy() < np.datetime64(cutoff)
        first, last = {None: (0, n), "train": (0, is_train.sum()), "test": (is_train.sum(), n)}[split]
        x = np.zeros((0, size), np.float32)
        if first < last:
            x = np.lib.stride_tricks.sliding_window_view(scaled[:-1, :-1], look_back, axis=0)[first:last]
            x = x.transpose(0, 2, 1).reshape(last - first, size)
        labelled, labels, is_train = labelled.slice(first, last - first), labels[first:last], is_train[first:last]
        return pa.table({
            "symbol": labelled["symbol"], "label_date": labelled["date"],
            "split": pa.array(np.where(is_train, "train", "test").tolist(), pa.string()),
            "x": pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * size), pa.array(x.reshape(-1))),
            "label": pa.array(labels)})

    return rows.groupBy("symbol").cogroup(scaled_by.groupBy("symbol")).applyInArrow(run, WINDOWS)


def window_report(windows: DataFrame) -> DataFrame:
    """Per symbol and split: samples, their first and last label date, and mean input and label."""
    total = F.aggregate("x", F.lit(0.0), lambda total, value: total + value)
    return windows.groupBy("symbol", "split").agg(
        F.count("*").alias("n_samples"), F.min("label_date").alias("first_label_date"),
        F.max("label_date").alias("last_label_date"), F.avg(total / F.size("x")).alias("mean_input"),
        F.avg(F.col("label").cast("double")).alias("mean_label"))
