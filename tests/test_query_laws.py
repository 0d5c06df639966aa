"""What queries owe each other and their inputs, where no reference SQL states their results."""

from __future__ import annotations

import datetime as dt
import math
import random

from barloom.operators import profile as P
from barloom.operators import samples as S
from barloom.plans import features, modelling
from barloom.schema import MODEL_FEATURES

from .helpers import bars_frame

CUTOFF = dt.date(2021, 1, 1)


def test_flat_windows_begin_with_the_oldest_step(spark):
    df = bars_frame(spark, [1.0, 2.0, 3.0, 4.0], volumes=[10, 20, 30, 40])
    flat = S.flatten_sequences(S.make_sequences(df, ["close", "volume"], "close", 3, 1)).first()
    assert S.feature_names(["close", "volume"], 3) == [
        "close_t-2", "volume_t-2", "close_t-1", "volume_t-1", "close_t-0", "volume_t-0"]
    assert list(flat["features"]) == [1, 10, 2, 20, 3, 30] and flat["label"] == 4


def test_missing_ratios_get_the_training_mean(spark, sf_dir):
    rows = {(r.symbol, r.date): r for r in features.pca_price_components(spark, sf_dir).collect()}
    filled = {(r.symbol, r.date): r.volatility_ratio_filled
              for r in features.fill_missing_mean(spark, sf_dir).collect()}
    known = [r.volatility_ratio for (_, day), r in rows.items()
             if day < CUTOFF and r.volatility_ratio is not None]
    mean = math.fsum(known) / len(known)
    missing = [k for k, r in rows.items() if r.volatility_ratio is None]
    assert missing and filled.keys() == rows.keys()
    for key, r in rows.items():
        want = mean if r.volatility_ratio is None else r.volatility_ratio
        assert math.isclose(filled[key], want, rel_tol=1e-6, abs_tol=1e-9)


def test_each_tuned_setting_is_a_backtest_of_its_own(spark, sf_dir):
    swept = modelling.hyperparameter_sweep(spark, sf_dir).collect()
    assert {(r.hyperparam_set, r.batch_size, r.epochs, r.walkforward_retrain_step)
            for r in swept} == set(modelling.TUNED_GRID)
    alone = {r.symbol: r for r in modelling.walk_forward_backtest(spark, sf_dir, step=100).collect()}
    own = [r for r in swept if r.walkforward_retrain_step == 100]
    assert {r.symbol for r in own} == set(alone)
    for r in own:
        one = alone[r.symbol]
        assert (r.n_folds, r.n_test) == (one.n_folds, one.n_test)
        assert r.mse is one.mse is None or math.isclose(r.mse, one.mse, rel_tol=1e-6)


def test_approximate_quantiles_keep_their_error_bound(spark):
    values = list(range(20_000))
    random.Random(1).shuffle(values)
    df = spark.createDataFrame([(float(v), None) for v in values], "x double, none double").repartition(7)
    x, none = P.approx_quantiles(df, ["x", "none"], (0.1, 0.5, 0.9), accuracy=100).collect()
    assert x.n == 20_000 and tuple(none) == ("none", 0, None, None, None)
    for p, got in zip((0.1, 0.5, 0.9), (x.q10, x.q50, x.q90)):
        assert got in range(20_000) and abs(got - p * 20_000) <= 20_000 / 100
