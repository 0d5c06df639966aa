"""Per-series forecasters fitted inside grouped passes.

The unit of work is one key (and, for a sweep, one retraining step): its
complete rows are shuffled to one task, where the look-back samples are cut
from a strided view and the model is fitted. Shuffling rows instead of samples
keeps the exchange ``look_back`` times smaller, and a key's rows are bounded by
the calendar. A key whose fit fails yields a row with status ``error`` while
the other keys finish.

The shipped estimator is ridge regression with an unpenalised intercept, the
closed-form stand-in for the neural forecasters: it only needs ``X'X`` and
``X'y``, which add up over samples, so the expanding folds of a walk-forward
backtest reuse one running sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .samples import complete_rows

RESULT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("label_date", T.DateType()),
    T.StructField("y_true", T.DoubleType()),
    T.StructField("y_pred", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("feature_min", T.ArrayType(T.DoubleType())),
    T.StructField("feature_max", T.ArrayType(T.DoubleType())),
    T.StructField("close_min", T.DoubleType()),
    T.StructField("close_max", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


@dataclass(frozen=True)
class RidgeConfig:
    """How samples, scalers and splits are formed for one family of fits.

    ``split`` is ``"date"`` (train: label date before ``cutoff``) or
    ``"fraction"`` (train: the first ``floor(train_fraction * m)`` samples).
    ``scale_on`` is ``"before_cutoff"`` (complete rows dated before the cutoff)
    or ``"train_rows"`` (the rows the training samples use).
    """
    features: tuple[str, ...]
    target: str = "close"
    look_back: int = 60
    penalty: float = 1.0
    split: str = "date"
    cutoff: str = "2021-01-01"
    train_fraction: float = 0.8
    scale_on: str = "before_cutoff"


def _days(table, name: str) -> np.ndarray:
    import pyarrow as pa
    import pyarrow.compute as pc
    return pc.cast(table.column(name), pa.int32()).to_numpy(zero_copy_only=False)


def _col(table, name: str) -> np.ndarray:
    return table.column(name).to_numpy(zero_copy_only=False).astype("float64")


def _scale(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    span = hi - lo
    ok = np.isfinite(span) & (span > 0)
    out = np.zeros_like(values)
    np.divide(values - lo, np.where(ok, span, 1.0), out=out, where=ok)
    return out


class _Samples:
    """Flattened look-back windows cut on demand from a scaled row matrix."""

    def __init__(self, rows: np.ndarray, look_back: int):
        from numpy.lib.stride_tricks import sliding_window_view
        self.k = rows.shape[1]
        self.look_back = look_back
        # (windows, k, L) view -> (windows, L, k): step-major, oldest step first.
        self.view = sliding_window_view(rows, look_back, axis=0).transpose(0, 2, 1)

    def block(self, start: int, stop: int) -> np.ndarray:
        return self.view[start:stop].reshape(stop - start, self.look_back * self.k)


class _RunningGram:
    """Sums of x x', x, x y, y and y^2 over the samples added so far."""

    def __init__(self, d: int):
        self.n = 0
        self.xx = np.zeros((d, d))
        self.x = np.zeros(d)
        self.xy = np.zeros(d)
        self.y = 0.0
        self.yy = 0.0

    def add(self, xb: np.ndarray, yb: np.ndarray) -> None:
        self.n += len(yb)
        self.xx += xb.T @ xb
        self.x += xb.sum(axis=0)
        self.xy += xb.T @ yb
        self.y += float(yb.sum())
        self.yy += float(yb @ yb)

    def solve(self, penalty: float) -> tuple[float, np.ndarray, float]:
        """Ridge with an unpenalised intercept; returns (b, w, training MSE)."""
        n = self.n
        mx, my = self.x / n, self.y / n
        a = self.xx - n * np.outer(mx, mx)
        a[np.diag_indices_from(a)] += penalty
        c = self.xy - n * mx * my
        w = np.linalg.solve(a, c)
        if not np.isfinite(w).all():
            raise ValueError("the weights are not finite")
        b = my - mx @ w
        sse = (self.yy - 2 * b * self.y - 2 * (w @ self.xy) + n * b * b
               + 2 * b * (w @ self.x) + w @ self.xx @ w)
        return float(b), w, float(max(sse, 0.0) / n)


def _arrow_schema():
    import pyarrow as pa
    numbers = pa.list_(pa.float64())
    return pa.schema([
        ("symbol", pa.string()), ("step", pa.int32()), ("fold", pa.int32()),
        ("kind", pa.string()), ("label_date", pa.date32()), ("y_true", pa.float64()),
        ("y_pred", pa.float64()), ("n_train", pa.int64()), ("intercept", pa.float64()),
        ("weights", numbers), ("feature_min", numbers), ("feature_max", numbers),
        ("close_min", pa.float64()), ("close_max", pa.float64()), ("loss", pa.float64()),
        ("status", pa.string()), ("error", pa.string())])


def _model_rows(rows: list[dict]):
    import pyarrow as pa
    return pa.Table.from_pylist(rows, schema=_arrow_schema())


def _prediction_rows(symbol: str, step: int | None, fold: int, days: np.ndarray,
                     truth: np.ndarray, pred: np.ndarray | None):
    """Prediction rows of one fold as Arrow columns; without a model ``y_pred`` is NULL."""
    import pyarrow as pa
    n = len(days)
    given = {"symbol": pa.repeat(pa.scalar(symbol), n), "kind": pa.repeat(pa.scalar("prediction"), n),
             "fold": pa.array(np.full(n, fold, dtype="int32")),
             "label_date": pa.array(days.astype("int32")).cast(pa.date32()),
             "y_true": pa.array(truth)}
    if step is not None:
        given["step"] = pa.array(np.full(n, step, dtype="int32"))
    if pred is not None:
        given["y_pred"] = pa.array(pred)
    schema = _arrow_schema()
    return pa.table([given.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)


def _fit_group(table, cfg: RidgeConfig, cfg_steps=None, chunk: int = 512, predict: bool = True):
    """All fits and predictions of one key, for every retraining step, as result rows.

    The expanding training sets of all steps are prefixes of one sample order,
    so one running Gram sum serves every fold of every step. Rows with a NULL among
    the features or the target are left out; a key without samples still gets its
    error row. A fold that has no model, or a key without rows to scale prices by,
    keeps its prediction rows, with NULL as the prediction.
    """
    import datetime as dt

    import pyarrow as pa
    symbol = table.column("symbol")[0].as_py()
    table = table.sort_by("date")
    days = _days(table, "date")
    feats = np.column_stack([_col(table, f) for f in cfg.features])
    target = _col(table, cfg.target)
    complete = ~(np.isnan(feats).any(axis=1) | np.isnan(target))
    days, feats, target = days[complete], feats[complete], target[complete]
    n, look_back = len(target), cfg.look_back
    m = n - look_back
    epoch = dt.date(1970, 1, 1)
    cutoff = (dt.date.fromisoformat(cfg.cutoff) - epoch).days
    if m <= 0:
        return _model_rows([{"symbol": symbol, "step": st, "fold": 0, "kind": "model",
                             "n_train": 0, "status": "error", "error": "no samples"}
                            for st in (cfg_steps or [None])])
    label_days = days[look_back:]
    if cfg.split == "date":
        is_train = label_days < cutoff
        m_train = int(is_train.sum())
    else:
        m_train = int(np.floor(cfg.train_fraction * m))
        is_train = np.arange(m) < m_train
    if cfg.scale_on == "before_cutoff":
        scale_rows = days < cutoff
    else:
        scale_rows = np.zeros(n, dtype=bool)
        scale_rows[:m_train + look_back] = m_train > 0
    if scale_rows.any():
        lo, hi = feats[scale_rows].min(axis=0), feats[scale_rows].max(axis=0)
        tlo, thi = float(target[scale_rows].min()), float(target[scale_rows].max())
    else:
        lo = hi = np.full(feats.shape[1], np.nan)
        tlo = thi = float("nan")
    scaled = _scale(feats, lo, hi)
    y_all = _scale(target[look_back:], np.array(tlo), np.array(thi))
    samples = _Samples(scaled[:-1] if m > 0 else scaled, look_back)
    has_scaler = bool(scale_rows.any())
    scaler = ({"feature_min": lo.tolist(), "feature_max": hi.tolist(),
               "close_min": tlo, "close_max": thi} if has_scaler else {})
    test_idx = np.flatnonzero(~is_train)
    first = int(test_idx[0]) if len(test_idx) else m_train
    steps = cfg_steps if cfg_steps else [None]
    # Fold plan per step: (start, stop) sample ranges; a fit without test samples
    # trains on every training sample and predicts nothing.
    plans: dict = {}
    for st in steps:
        if not len(test_idx):
            plans[st] = [(first, first)]
        else:
            size = (m - first) if st is None else int(st)
            plans[st] = [(a, min(a + size, m)) for a in range(first, m, size)]
    events = sorted({(a, st, f, z) for st, pl in plans.items() for f, (a, z) in enumerate(pl)},
                    key=lambda e: (e[0], -1 if e[1] is None else e[1]))
    gram = _RunningGram(samples.view.shape[1] * samples.view.shape[2])
    added = 0
    models: list[dict] = []
    predictions = []
    solved: dict[int, tuple[float, np.ndarray, float]] = {}
    for start, st, fold, stop in events:
        while added < start:
            nxt = min(added + chunk, start)
            gram.add(samples.block(added, nxt), y_all[added:nxt])
            added = nxt
        row = {"symbol": symbol, "step": st, "fold": fold, "kind": "model", "n_train": gram.n,
               **scaler}
        model = None
        if gram.n == 0:
            models.append({**row, "status": "error", "error": "no training samples"})
        else:
            try:
                if start not in solved:
                    solved[start] = gram.solve(cfg.penalty)
                model = solved[start]
                models.append({**row, "intercept": model[0], "weights": model[1].tolist(),
                               "loss": model[2], "status": "ok"})
            except Exception as exc:  # one key's failure must not stop the others
                models.append({**row, "status": "error", "error": f"fit failed: {exc}"})
        for a in range(start, stop if predict else start, chunk):
            z = min(a + chunk, stop)
            pred = None
            if model is not None and has_scaler:
                pred = (model[0] + samples.block(a, z) @ model[1]) * (thi - tlo) + tlo
            predictions.append(_prediction_rows(symbol, st, fold, label_days[a:z],
                                                target[look_back + a: look_back + z], pred))
    return pa.concat_tables([_model_rows(models), *predictions])


def model_input(panel: DataFrame, cfg: RidgeConfig) -> DataFrame:
    """What a fit reads: key, date and the feature and target columns.

    Incomplete rows stay in, so that a key without a complete row is reported too."""
    cols = list(dict.fromkeys(list(cfg.features) + [cfg.target]))
    return panel.select("symbol", "date", *[F.col(c).cast("double") for c in cols])


def ridge_pass(rows: DataFrame, cfg: RidgeConfig,
               steps: Sequence[int] | None = None, predict: bool = True) -> DataFrame:
    """Fit per key (and per retraining step) and, unless told not to, predict its test samples.

    Without ``steps`` one model per key is fitted on its training samples and
    scores every test sample. With ``steps`` each key is backtested once per
    step: fold f refits on every sample before its first test sample.
    Returns model rows (``kind = 'model'``) and prediction rows.
    """
    step_list = [int(s) for s in steps] if steps else None

    def run(table):
        return _fit_group(table, cfg, step_list, predict=predict)

    return rows.groupBy("symbol").applyInArrow(run, RESULT_SCHEMA)


def models_of(result: DataFrame) -> DataFrame:
    return result.where(F.col("kind") == "model").drop(
        "kind", "label_date", "y_true", "y_pred")


def predictions_of(result: DataFrame) -> DataFrame:
    return result.where(F.col("kind") == "prediction").select(
        "symbol", "step", "fold", "label_date", "y_true", "y_pred")


def newest_windows(panel: DataFrame, features: Sequence[str], target: str = "close",
                   look_back: int = 60) -> DataFrame:
    """Each key's newest ``look_back`` complete rows, as a sample whose label isn't known yet.

    ``label_date`` and ``y`` are the date and the target of its newest row. Keys with fewer
    complete rows have none."""
    latest = Window.partitionBy("symbol").orderBy(F.desc("date"))
    values = F.array(*[F.col(c).cast("double") for c in features])
    return (complete_rows(panel, [*features, target]).withColumn("_n", F.row_number().over(latest))
            .where(F.col("_n") <= look_back).groupBy("symbol")
            .agg(F.sort_array(F.collect_list(F.struct("date", values.alias("x")))).alias("rows"),
                 F.max(F.struct("date", F.col(target).cast("double").alias("y"))).alias("newest"))
            .where(F.size("rows") == look_back)
            .select("symbol", F.col("newest.date").alias("label_date"), F.col("rows.x").alias("x"),
                    F.array("newest.y").alias("y")))


def score_linear(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Predict samples with saved linear models, in price units, without refitting.

    ``samples`` holds ``x`` (look-back rows of unscaled features) and ``y``;
    ``models`` holds the weights, intercept and scalers. Scaling, the dot
    product and the inverse scaling are array expressions on the joined rows.
    """
    ok = models.where(F.col("status") == "ok").select(
        "symbol", "intercept", "weights", "feature_min", "feature_max", "close_min",
        "close_max")
    joined = samples.join(ok, "symbol")
    flat = F.flatten("x")
    k = F.size("feature_min")

    def scaled(v, i):
        lo = F.element_at("feature_min", (i % k) + 1)
        hi = F.element_at("feature_max", (i % k) + 1)
        return F.when(hi > lo, (v - lo) / (hi - lo)).otherwise(F.lit(0.0))

    xs = F.transform(flat, scaled)
    dot = F.aggregate(F.zip_with(xs, F.col("weights"), lambda a, b: a * b), F.lit(0.0),
                      lambda acc, v: acc + v)
    span = F.when(F.col("close_max") > F.col("close_min"),
                  F.col("close_max") - F.col("close_min")).otherwise(F.lit(0.0))
    return joined.select("symbol", "label_date", F.col("y")[0].alias("y_true"),
                         ((F.col("intercept") + dot) * span + F.col("close_min")).alias("y_pred"))
