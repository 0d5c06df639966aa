"""Forecasters that callers supply, forecasts of the next close, and tables that are replaced."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from barloom.operators import backtest as B
from barloom.operators import models as M
from barloom.plans import features, indicators, modelling, profile

from .conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark


class LastClose:
    """Forecasts the newest input close; fails where the first close it is given is ``bad``."""

    def __init__(self, bad=None):
        self.bad = bad

    def fit(self, x, y):
        if len(y) and x[0, 0, 0] == self.bad:
            raise RuntimeError("made to fail")

    def predict(self, fitted, x):
        return x[:, -1, 0]


def closes(spark, **series):
    start = dt.date(2020, 12, 25)
    return spark.createDataFrame(
        [(s, start + dt.timedelta(days=i), c and float(c)) for s, values in series.items() for i, c in enumerate(values)],
        "symbol string, date date, close double")


def test_default_estimator_by_hand(spark):
    """Three inputs a sample, two samples a fold; the label of January 1st is the first test."""
    rows = closes(spark, A=[10.0, 11, 13, None, 16, 20, 21, 25, 24, 30], B=[1.0, 2], C=[5.0] * 7)
    got = B.walk_forward_predictions(rows, ["close"], B.LastValueDrift(), 2, look_back=3).collect()
    # A's complete rows: 10 11 13 16 20 21 | 25 24 30; steps before the folds: 3 4 1, then 3 4 1 4 -1
    assert [(r.fold, r.y_true, r.status) for r in sorted(got)] == [(0, 25.0, "ok"), (0, 24.0, "ok"), (1, 30.0, "ok")]
    assert [round(r.y_pred, 6) for r in sorted(got)] == [round(21 + 8 / 3, 6), round(25 + 8 / 3, 6), 24 + 11 / 5]


def test_failures_stay_with_their_symbol(spark):
    rows = closes(spark, A=[1.0 + i for i in range(12)], B=[2.0 + i for i in range(12)])
    found = B.walk_forward_predictions(rows, ["close"], LastClose(bad=1.0), 2, look_back=3)
    assert {r.error for r in found.collect()} == {"RuntimeError: made to fail", None}
    a, b = sorted(B.backtest_errors(found).collect())
    assert tuple(a) == ("A", "error", 3, 5, None, None, None, None)
    assert tuple(b)[:6] == ("B", "ok", 3, 5, 1.0, 1.0)

    class Short(LastClose):
        def predict(self, fitted, x):
            return x[1:, -1, 0]

    found = B.walk_forward_predictions(rows, ["close"], Short(), 2, look_back=3).collect()
    assert {r.status for r in found} == {"error"} and {r.y_pred for r in found} == {None}


def test_last_close_gives_the_naive_errors(spark, sf_dir):
    got = modelling.backtest_custom_estimator(spark, sf_dir, LastClose(), step=50)
    naive = modelling.last_value_backtest(spark, sf_dir).join(got, "symbol", "left_semi")
    assert got.count() > 0
    assert_same_rows(rows_of_spark(got.select(naive.columns)), rows_of_spark(naive), 1)


@pytest.mark.parametrize("query, sql", [
    (modelling.backtest_custom_estimator, modelling.BACKTEST_CUSTOM_ESTIMATOR_SQL),
    (features.write_training_table, features.WRITE_TRAINING_TABLE_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reference_sql(spark, query, sql, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(rows_of_spark(query(spark, data)), rows_of_duck(duck(data), sql), 2)


def test_forecast_uses_saved_models_only(spark, sf_dir, monkeypatch):
    """The forecast is that of the sample whose label would come next; nothing is trained."""
    models = modelling.train_forecasters(spark, sf_dir, tempfile.mkdtemp() + "/saved")

    def never(*_, **__):
        raise AssertionError("a model was trained")

    monkeypatch.setattr(M, "ridge_pass", never)
    got = {r.symbol: r for r in modelling.forecast_next_close(spark, sf_dir, models).collect()}
    assert modelling.feature_saliency(spark, sf_dir, models).count() == 21 * len(got)
    assert modelling.temporal_saliency(spark, sf_dir, models).count() == 60 * len(got)
    saved = {r.symbol: r for r in modelling.load_models(spark, models).where("status = 'ok'").collect()}
    assert got.keys() == saved.keys() and got
    panel = modelling.top_panel(spark, sf_dir).dropna(subset=modelling.MODEL_FEATURES).toPandas()
    for symbol, model in saved.items():
        rows = panel[panel.symbol == symbol].sort_values("date")[-60:]
        total, at = model.intercept, 0
        for row in rows[modelling.MODEL_FEATURES].astype(float).to_numpy():
            for value, low, high in zip(row, model.feature_min, model.feature_max):
                total += model.weights[at] * ((value - low) / (high - low) if high > low else 0)
                at += 1
        price = total * (model.close_max - model.close_min) + model.close_min
        assert got[symbol].as_of_date == rows.date.iloc[-1] and got[symbol].last_close == rows.close.iloc[-1]
        assert got[symbol].predicted_close == pytest.approx(price, rel=1e-9)


def test_fits_read_their_own_symbol(spark):
    """Symbols that look like numbers or hold odd characters come back, each from its own folder."""
    rows = spark.createDataFrame([("007", 1), ("A/B c", 2), ("1e5", 3)], "symbol string, x int")
    stored = modelling.stored_by_symbol(rows)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))
    one = stored.where("symbol = '007'")
    assert one.collect() == [("007", 1)] and "PartitionFilters: [isnotnull(symbol" in one._jdf.queryExecution().toString()


def test_short_views_skip_the_recurrences(spark, sf_dir):
    """Queries on a few columns don't run the panel's passes in Python."""
    for query in (profile.dataset_summary, indicators.log_volume_obv):
        assert "Arrow" not in query(spark, sf_dir)._jdf.queryExecution().toString()


def test_exported_windows(spark, sf_dir):
    """The files hold the samples of the models' own scalers, and a rerun replaces them."""
    folder = tempfile.mkdtemp() + "/windows"
    first = rows_of_spark(modelling.export_training_windows(spark, sf_dir, folder))
    assert_same_rows(rows_of_spark(modelling.export_training_windows(spark, sf_dir, folder)), first, 2)
    models = {r.symbol: r for r in modelling.fitted_forecasters(spark, sf_dir).collect()}
    panel = modelling.top_panel(spark, sf_dir).dropna(subset=modelling.MODEL_FEATURES).toPandas()
    assert {r[0] for r in first} <= set(models) and len(first) > 1
    for symbol, split, n, start, end, mean_input, mean_label in first:
        rows, model = panel[panel.symbol == symbol].sort_values("date"), models[symbol]
        low, high = np.array(model.feature_min), np.array(model.feature_max)
        x = (rows[modelling.MODEL_FEATURES].astype(float).to_numpy() - low) / (high - low)
        at = [i for i in range(60, len(rows)) if (rows.date.iloc[i] < dt.date(2021, 1, 1)) == (split == "train")]
        assert (n, start, end) == (len(at), rows.date.iloc[at[0]], rows.date.iloc[at[-1]])
        assert mean_input == pytest.approx(np.mean([x[i - 60:i].mean() for i in at]), abs=1e-5)
        assert mean_label == pytest.approx(x[at, 0].mean(), abs=1e-5)
