"""How far the values that a model meets have moved from those it was trained on."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import complete_rows

REPORT = ("symbol string, feature string, n_train long, n_test long, below_share double, "
          "above_share double, distance double")


def drift(train: np.ndarray, test: np.ndarray) -> tuple[float, float, float]:
    """Shares of test values below and above all training values, and the largest gap between
    both distribution functions."""
    train, test = np.sort(train), np.sort(test)
    values = np.concatenate([train, test])
    gap = np.abs(np.searchsorted(train, values, "right") / len(train)
                 - np.searchsorted(test, values, "right") / len(test))
    return float((test < train[0]).mean()), float((test > train[-1]).mean()), float(gap.max())


def feature_drift(rows: DataFrame, features: Sequence[str], cutoff: str) -> DataFrame:
    """Per symbol and feature, the drift from the rows dated before ``cutoff`` to the others.

    Only complete rows count, and values are rounded to six decimals first. Symbols that have
    rows on one side only are left out. A symbol's rows, one a day, are compared in one task."""
    rows = complete_rows(rows, features).select(
        "symbol", (F.col("date") >= F.to_date(F.lit(cutoff))).alias("is_test"),
        *[F.col(c).cast("double").alias(c) for c in features])

    def run(table):
        import pyarrow as pa
        is_test = table["is_test"].to_numpy()
        n = int(is_test.sum())
        names = list(features) if 0 < n < len(is_test) else []
        found = []
        for name in names:
            values = np.round(table[name].to_numpy(), 6)
            found.append(drift(values[~is_test], values[is_test]))
        below, above, distance = zip(*found) if found else ([], [], [])
        symbol, m = table["symbol"][0].as_py(), len(names)
        return pa.table({
            "symbol": pa.array([symbol] * m, pa.string()), "feature": pa.array(names, pa.string()),
            "n_train": pa.array([len(is_test) - n] * m, pa.int64()), "n_test": pa.array([n] * m, pa.int64()),
            "below_share": pa.array(below, pa.float64()), "above_share": pa.array(above, pa.float64()),
            "distance": pa.array(distance, pa.float64())})

    return rows.groupBy("symbol").applyInArrow(run, REPORT)
