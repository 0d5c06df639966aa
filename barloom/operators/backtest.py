"""Walk-forward backtests of a forecaster that the caller supplies.

Each key's rows go to one task, which cuts the look-back windows, fits the forecaster once per
fold on everything before it, and predicts the fold's samples from true inputs. What goes wrong
in one key's forecaster is reported in that key's rows and stops no other key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .metrics import regression_metrics
from .samples import complete_rows

PREDICTIONS = ("symbol string, fold int, label_date date, y_true double, y_pred double, "
               "status string, error string")


class Estimator(Protocol):
    """A forecaster; it is sent to the tasks, so it must be picklable.

    ``x`` is read-only and holds samples by look-back step (oldest first) and feature, unscaled;
    ``y`` holds the values to forecast. A fold without earlier samples passes none to ``fit``."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> Any:
        """What ``predict`` needs to know."""

    def predict(self, fitted: Any, x: np.ndarray) -> np.ndarray:
        """One forecast for each sample."""


class LastValueDrift:
    """The newest input of one feature, moved by its mean step over the training samples."""

    def __init__(self, feature: int = 0):
        self.feature = feature

    def fit(self, x: np.ndarray, y: np.ndarray) -> float:
        return float((y - x[:, -1, self.feature]).mean()) if len(y) else 0.0

    def predict(self, fitted: float, x: np.ndarray) -> np.ndarray:
        return x[:, -1, self.feature] + fitted


def _walk_forward(x: np.ndarray, y: np.ndarray, starts: Sequence[int], estimator: Estimator):
    """Forecasts of all samples from the first start on, refitted at each start."""
    out = []
    for begin, end in zip(starts, [*starts[1:], len(y)]):
        fitted = estimator.fit(x[:begin], y[:begin])
        found = np.asarray(estimator.predict(fitted, x[begin:end]), dtype=float)
        if found.shape != (end - begin,):
            raise ValueError(f"{end - begin} samples, but forecasts of shape {found.shape}")
        if not np.isfinite(found).all():
            raise ValueError("a forecast is not a finite number")
        out.append(found)
    return np.concatenate(out)


def walk_forward_predictions(rows: DataFrame, features: Sequence[str], estimator: Estimator,
                             step: int = 200, target: str = "close", look_back: int = 60,
                             cutoff: str = "2021-01-01") -> DataFrame:
    """One row per test sample: its fold, its true value and the forecast.

    ``rows`` needs symbol, date, the features and the target. A sample is ``look_back``
    consecutive complete rows and the next row's target. Those labelled on or after ``cutoff``
    are tests, ``step`` to a fold. If the estimator fails for a symbol, or its forecasts are not
    one finite number per sample, all forecasts of the symbol are NULL, with status ``error``
    and the message. Symbols without test samples have no rows."""
    columns = list(dict.fromkeys([*features, target]))
    rows = complete_rows(rows, columns).select(
        "symbol", "date", *[F.col(c).cast("double").alias(c) for c in columns])

    def run(table):
        import pyarrow as pa
        table = table.sort_by("date")
        days = table["date"].cast(pa.int32()).to_numpy()
        data = np.column_stack([table[c].to_numpy() for c in features])
        first = int(np.searchsorted(days, np.datetime64(cutoff, "D").astype(int)))
        n, begin = max(0, len(days) - look_back), max(0, first - look_back)
        m = max(0, n - begin)
        forecasts, error = pa.nulls(m, pa.float64()), None
        if m:
            x = np.lib.stride_tricks.sliding_window_view(data, look_back, axis=0)[:n].transpose(0, 2, 1)
            y = table[target].to_numpy()[look_back:]
            try:
                forecasts = pa.array(_walk_forward(x, y, range(begin, n, step), estimator))
            except Exception as problem:  # the caller's code; other symbols must finish
                error = f"{type(problem).__name__}: {problem}"
        tests = table.slice(len(days) - m)
        return pa.table({
            "symbol": tests["symbol"], "fold": pa.array((np.arange(m) // step).astype(np.int32)),
            "label_date": tests["date"], "y_true": tests[target], "y_pred": forecasts,
            "status": pa.array(["error" if error else "ok"] * m, pa.string()),
            "error": pa.array([error] * m, pa.string())})

    return rows.groupBy("symbol").applyInArrow(run, PREDICTIONS)


def backtest_errors(predictions: DataFrame) -> DataFrame:
    """Status, folds, test samples and errors per symbol; errors are NULL where it failed."""
    found = regression_metrics(predictions, ["symbol"], extra={
        "status": F.max("status"), "n_folds": F.count_distinct("fold").cast("int")})
    return found.select("symbol", "status", "n_folds", "n_test", "mse", "rmse", "mae", "r2")
