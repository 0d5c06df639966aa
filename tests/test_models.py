"""Per-series ridge fits against brute-force NumPy, planted signals and backtest laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from barloom.operators import models as M
from barloom.operators.samples import make_sequences

START = dt.date(2020, 10, 1)


def series(spark, symbol, n, seed, planted=None, look_back=3, start=START):
    """Made-up rows: two random features and a close driven by the look-back window."""
    rng = np.random.default_rng(seed)
    f = rng.normal(size=(n, 2))
    close = rng.normal(size=n) + 10
    if planted is not None:
        b, w = planted
        for t in range(look_back, n):
            close[t] = b + float(np.sum(w * f[t - look_back:t]))
    rows = [(symbol, start + dt.timedelta(days=i), float(f[i, 0]), float(f[i, 1]), float(close[i]))
            for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, date date, f1 double, f2 double, close double")


def brute_force(pdf, cfg, cutoff):
    """The same fit written out directly: scale, cut samples, solve the normal equations."""
    pdf = pdf.sort_values("date")
    feats = pdf[list(cfg.features)].to_numpy()
    target = pdf["close"].to_numpy()
    before = (pdf["date"] < cutoff).to_numpy()
    lo, hi = feats[before].min(0), feats[before].max(0)
    tlo, thi = target[before].min(), target[before].max()
    xs = np.where(hi > lo, (feats - lo) / np.where(hi > lo, hi - lo, 1), 0)
    ys = (target - tlo) / (thi - tlo)
    L = cfg.look_back
    X = np.array([xs[i:i + L].reshape(-1) for i in range(len(ys) - L)])
    y = ys[L:]
    labels = pdf["date"].to_numpy()[L:]
    train = labels < cutoff
    A = np.column_stack([np.ones(train.sum()), X[train]])
    P = np.eye(A.shape[1]) * cfg.penalty
    P[0, 0] = 0
    sol = np.linalg.solve(A.T @ A + P, A.T @ y[train])
    pred = (sol[0] + X[~train] @ sol[1:]) * (thi - tlo) + tlo
    return sol[0], sol[1:], pred, target[L:][~train]


CFG = M.RidgeConfig(features=("f1", "f2"), look_back=3, penalty=1.0, cutoff="2021-01-01")


def test_ridge_matches_brute_force(spark):
    df = series(spark, "A", 200, 1)
    result = M.ridge_pass(df, CFG).persist()
    model = M.models_of(result).first()
    b, w, pred, truth = brute_force(df.toPandas(), CFG, dt.date(2021, 1, 1))
    assert model["status"] == "ok" and model["n_train"] == int((np.arange(3, 200) < 92).sum())
    assert abs(model["intercept"] - b) < 1e-8 and np.allclose(model["weights"], w, atol=1e-8)
    got = M.predictions_of(result).orderBy("label_date").collect()
    assert np.allclose([r["y_pred"] for r in got], pred, atol=1e-8)
    assert np.allclose([r["y_true"] for r in got], truth)


def test_failures_are_isolated(spark):
    ok = series(spark, "OK", 150, 3)
    late = series(spark, "LATE", 50, 4, start=dt.date(2021, 3, 1))
    short = series(spark, "SHORT", 3, 5)
    models = {r["symbol"]: r for r in M.models_of(
        M.ridge_pass(ok.unionByName(late).unionByName(short), CFG)).collect()}
    assert models["OK"]["status"] == "ok"
    assert models["LATE"]["status"] == "error" and models["LATE"]["weights"] is None
    assert models["SHORT"]["status"] == "error"


def test_walk_forward_with_a_long_step_equals_one_fit(spark):
    df = series(spark, "A", 300, 6)
    single = M.predictions_of(M.ridge_pass(df, CFG)).toPandas().sort_values("label_date")
    steps = M.predictions_of(M.ridge_pass(df, CFG, [1000, 50])).toPandas()
    long = steps[steps["step"] == 1000].sort_values("label_date")
    assert np.allclose(single["y_pred"].to_numpy(), long["y_pred"].to_numpy(), atol=1e-10)
    folds = steps[steps["step"] == 50].groupby("fold").size().tolist()
    assert sum(folds) == len(single) and all(n == 50 for n in folds[:-1])


def test_walk_forward_refits_on_all_earlier_samples(spark):
    df = series(spark, "A", 300, 7)
    result = M.ridge_pass(df, CFG, [40]).persist()
    models = M.models_of(result).orderBy("fold").collect()
    pdf = df.toPandas().sort_values("date")
    labels = pdf["date"].to_numpy()[3:]
    first_test = int(np.argmax(labels >= dt.date(2021, 1, 1)))
    assert [m["n_train"] for m in models] == [first_test + 40 * f for f in range(len(models))]


def test_scoring_saved_models_equals_fit_predictions(spark):
    df = series(spark, "A", 200, 8)
    result = M.ridge_pass(df, CFG).persist()
    samples = make_sequences(df, ["f1", "f2"], "close", 3, 1).where(
        F.col("label_date") >= F.lit(dt.date(2021, 1, 1)))
    scored = M.score_linear(samples, M.models_of(result)).toPandas().sort_values("label_date")
    fitted = M.predictions_of(result).toPandas().sort_values("label_date")
    assert np.allclose(scored["y_pred"].to_numpy(), fitted["y_pred"].to_numpy(), atol=1e-9)


def test_scoring_loads_models_and_never_fits(spark, small_dir, tmp_path, monkeypatch):
    from barloom.plans import modelling
    path = modelling.train_forecasters(spark, small_dir, str(tmp_path / "fit"))
    fitted = M.predictions_of(M.ridge_pass(
        M.model_input(modelling.top_panel(spark, small_dir), modelling.RIDGE_PANEL),
        modelling.RIDGE_PANEL)).where("y_pred IS NOT NULL").toPandas()

    def no_fit(*args):
        raise AssertionError("a model was fitted")

    monkeypatch.setattr(M, "ridge_pass", no_fit)
    scored = modelling.score_test_samples(spark, small_dir, path).toPandas()
    both = scored.merge(fitted, on=["symbol", "label_date"])
    assert len(both) == len(scored) == len(fitted)
    assert np.allclose(both["y_pred_x"], both["y_pred_y"], rtol=1e-6)


def test_forests_report_series_without_samples(spark):
    from barloom.plans import modelling
    symbols = spark.createDataFrame([("A",), ("SHORT",)], "symbol string")
    samples = spark.createDataFrame([("A", "train"), ("A", "test")], "symbol string, split string")
    status = spark.createDataFrame([("A", "ok")], "symbol string, status string")
    got = {r["symbol"]: r for r in modelling._forest_status(symbols, samples, None, status).collect()}
    assert got["A"]["status"] == "ok" and got["A"]["n_test"] == 1
    assert got["SHORT"]["status"] == "skipped" and got["SHORT"]["n_train"] == 0
