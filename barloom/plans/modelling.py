"""Forecasting queries: per-symbol fits, backtests, scoring, errors and attributions.

The neural forecasters are represented by ridge regression on the same
samples (a closed-form stand-in fitted per symbol inside a grouped pass), and
the forest job by MLlib regression forests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import backtest as B
from ..operators import explain as E
from ..operators import forest as RF
from ..operators import models as M
from ..operators import risk, windows
from ..operators.bars import filter_universe, universe_symbols
from ..operators.drift import feature_drift
from ..operators.indicators import add_indicators
from ..operators.metrics import regression_metrics
from ..operators.samples import complete_rows, make_sequences
from ..schema import DEFAULT_CUTOFF, MODEL_FEATURES, OHLCV
from ..session import materialize, scratch_path
from ..sources.files import write_table
from ..sources.tables import read_constituents
from ..sources.versions import new_version, publish, published
from .common import COMPLETE_PANEL_ROWS_SQL, bars

RIDGE_PANEL = M.RidgeConfig(features=tuple(MODEL_FEATURES))
RIDGE_OHLCV = M.RidgeConfig(features=tuple(OHLCV), split="fraction", scale_on="train_rows")

# The tuned grid: (hyperparam_set, batch_size, epochs, walkforward_retrain_step).
TUNED_GRID = [(1, 128, 5, 200), (2, 256, 10, 100), (3, 256, 15, 50), (4, 128, 30, 50),
              (5, 64, 40, 25)]


def top_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the top-weight list's symbols."""
    symbols = universe_symbols(read_constituents(spark, data_dir), "top_weight")
    return filter_universe(bars(spark, data_dir), symbols)


def top_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator panel of the top-weight symbols (each from its full history)."""
    return add_indicators(top_bars(spark, data_dir))


def _ohlcv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    b = top_bars(spark, data_dir).select("symbol", "date", *OHLCV)
    cond = F.lit(True)
    for c in OHLCV:
        cond = cond & F.col(c).isNotNull()
    return b.where(cond)


def fitted_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows of one ridge forecaster per top-weight symbol, with scalers and loss."""
    return M.models_of(M.ridge_pass(M.model_input(top_panel(spark, data_dir), RIDGE_PANEL), RIDGE_PANEL,
                                    predict=False))


def fit_symbol_forecasters(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """One ridge autoregression per top-weight symbol on 60 rows of 21 scaled features.

    Saves each symbol's model with its scalers and one loss entry per fit.
    """
    root = out_dir or scratch_path(spark, "forecasters")
    models = load_models(spark, train_forecasters(spark, data_dir, root))
    return models.select("symbol", "status", "error", "n_train", "intercept", "weights")


def train_forecasters(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Fit and save the per-symbol models with their scalers and one loss entry per fit."""
    models = fitted_forecasters(spark, data_dir).persist()
    write_table(models.drop("step", "fold"), f"{out_dir}/models")
    write_table(models.select("symbol", "fold", F.lit(1).alias("epoch"), "loss"),
                f"{out_dir}/losses")
    models.unpersist()
    return f"{out_dir}/models"


def load_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _saved_models(spark: SparkSession, data_dir: str, models_path: str | None) -> DataFrame:
    """The models stored at the given path; without one, models are trained and stored first."""
    return load_models(spark, models_path or train_forecasters(
        spark, data_dir, scratch_path(spark, "forecasters")))


def score_saved(spark: SparkSession, data_dir: str, models: DataFrame,
                cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every test sample of the modelled symbols scored by its saved model.

    Samples are cut only from the test rows and the 60 complete rows before them."""
    ahead = Window.partitionBy("symbol").orderBy("date").rowsBetween(0, 60)
    rows = (complete_rows(top_panel(spark, data_dir), MODEL_FEATURES)
            .withColumn("_last", F.max("date").over(ahead))
            .where(F.col("_last") >= F.to_date(F.lit(cutoff))).drop("_last"))
    samples = make_sequences(rows, MODEL_FEATURES, "close", 60, 1)
    test = samples.where(F.col("label_date") >= F.to_date(F.lit(cutoff)))
    return M.score_linear(test, models)


def score_test_samples(spark: SparkSession, data_dir: str,
                       models_path: str | None = None) -> DataFrame:
    """Predictions and truths in price units from the saved per-symbol models.

    ``models_path`` is a table that :func:`train_forecasters` stored; nothing is
    trained then.
    """
    return score_saved(spark, data_dir, _saved_models(spark, data_dir, models_path))


def evaluate_saved_models(spark: SparkSession, data_dir: str,
                          out_path: str | None = None,
                          models_path: str | None = None) -> DataFrame:
    """Errors per symbol of the saved models (see :func:`score_test_samples`) on their test
    samples; writes the metrics table."""
    scored = score_test_samples(spark, data_dir, models_path)
    return materialize(spark, regression_metrics(scored, ["symbol"]), "saved_model_metrics",
                       out_path)


def feature_saliency(spark: SparkSession, data_dir: str, models_path: str | None = None) -> DataFrame:
    """Mean absolute gradient per symbol and feature of the linear stand-in.

    ``models_path`` is a table that :func:`train_forecasters` stored; nothing is trained then."""
    models = load_models(spark, models_path) if models_path else fitted_forecasters(spark, data_dir)
    return E.linear_feature_saliency(models, MODEL_FEATURES)


def temporal_saliency(spark: SparkSession, data_dir: str, models_path: str | None = None) -> DataFrame:
    """Absolute gradient per symbol and look-back step, averaged over features; models as in
    :func:`feature_saliency`."""
    models = load_models(spark, models_path) if models_path else fitted_forecasters(spark, data_dir)
    return E.linear_temporal_saliency(models, MODEL_FEATURES)


def backtest(spark: SparkSession, data_dir: str, steps: list[int]) -> DataFrame:
    """Walk-forward backtest results (models and predictions) for each retraining step."""
    rows = M.model_input(top_panel(spark, data_dir), RIDGE_PANEL)
    return M.ridge_pass(rows, RIDGE_PANEL, steps)


def _backtest_metrics(result: DataFrame) -> DataFrame:
    pred = M.predictions_of(result)
    return regression_metrics(pred, ["symbol", "step"], extra={
        "n_folds": F.count_distinct("fold").cast("int")})


def walk_forward_backtest(spark: SparkSession, data_dir: str, step: int = 200,
                          out_dir: str | None = None) -> DataFrame:
    """Refit per fold on all earlier samples, predict one step ahead, errors per symbol.

    Writes per-fold predictions, per-symbol metrics, one loss entry per fit and
    the feature saliency of each symbol's last model.
    """
    root = out_dir or scratch_path(spark, "backtest")
    run_backtest_job(spark, data_dir, root, step)
    return spark.read.parquet(f"{root}/metrics").select(
        "symbol", "n_folds", "n_test", "mse", "rmse", "mae", "r2")


def run_backtest_job(spark: SparkSession, data_dir: str, out_dir: str,
                     step: int = 200) -> None:
    """Write per-fold predictions, per-symbol metrics, losses and last-model saliency."""
    result = backtest(spark, data_dir, [step]).persist()
    write_table(M.predictions_of(result), f"{out_dir}/predictions")
    write_table(_backtest_metrics(result), f"{out_dir}/metrics")
    models = M.models_of(result)
    write_table(models.select("symbol", "fold", F.lit(1).alias("epoch"), "loss"),
                f"{out_dir}/losses")
    last = models.groupBy("symbol").agg(F.max(F.struct("fold", "status", "weights")).alias("m"))
    last = last.select("symbol", "m.status", "m.weights")
    write_table(E.linear_feature_saliency(last, MODEL_FEATURES), f"{out_dir}/saliency")
    result.unpersist()


def hyperparameter_sweep(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The walk-forward backtest for each tuned setting, tagged with the setting.

    Writes the tagged metrics and, per set, the unweighted means over symbols.
    """
    steps = sorted({s for *_, s in TUNED_GRID})
    m = _backtest_metrics(backtest(spark, data_dir, steps))
    grid = spark.createDataFrame(
        TUNED_GRID, "hyperparam_set int, batch_size int, epochs int, walkforward_retrain_step int")
    # The grid is the fixed list of tuned settings (a handful of rows), so it is
    # broadcast; the per-symbol metrics stay where they are.
    tagged = (F.broadcast(grid).join(m, grid["walkforward_retrain_step"] == m["step"])
              .select("hyperparam_set", "batch_size", "epochs", "walkforward_retrain_step",
                      "symbol", "n_folds", "n_test", "mse", "rmse", "mae", "r2"))
    root = out_dir or scratch_path(spark, "sweep")
    tagged = materialize(spark, tagged, "sweep", f"{root}/metrics")
    from ..operators.runs import summarize_metrics
    write_table(summarize_metrics(tagged, ["hyperparam_set", "batch_size", "epochs",
                                           "walkforward_retrain_step"]), f"{root}/summary")
    return tagged


def backtest_custom_estimator(spark: SparkSession, data_dir: str,
                              estimator: B.Estimator | None = None, step: int = 200,
                              out_dir: str | None = None) -> DataFrame:
    """Walk-forward errors per top-weight symbol of the caller's forecaster.

    ``estimator`` is any object with the two methods of :class:`barloom.operators.backtest.Estimator`;
    the close is its first feature. The default moves the last close by its mean step. Writes each
    fold's predictions and the metrics, with status ``error`` for symbols where it failed."""
    root = out_dir or scratch_path(spark, "custom_backtest")
    found = B.walk_forward_predictions(top_panel(spark, data_dir), MODEL_FEATURES,
                                       estimator or B.LastValueDrift(), step, cutoff=DEFAULT_CUTOFF)
    found = materialize(spark, found, "predictions", f"{root}/predictions")
    return materialize(spark, B.backtest_errors(found), "metrics", f"{root}/metrics")


BACKTEST_CUSTOM_ESTIMATOR_SQL = f"""
WITH listed AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol
  FROM constituents WHERE list_name = 'top_weight'),
c AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY idx) AS newest
      FROM ({COMPLETE_PANEL_ROWS_SQL}) r WHERE symbol IN (SELECT symbol FROM listed)),
s AS (SELECT *, avg(close - newest) OVER (PARTITION BY symbol ORDER BY idx
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS drift
      FROM c WHERE idx >= 60),
t AS (SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY idx) - 1) // 200 AS fold
      FROM s WHERE date >= DATE '2021-01-01'),
p AS (SELECT *, newest + coalesce(first(drift) OVER (PARTITION BY symbol, fold ORDER BY idx), 0)
             AS forecast FROM t),
m AS (SELECT symbol, count(DISTINCT fold) AS n_folds, count(*) AS n_test,
             avg((forecast - close) ^ 2) AS mse, avg(abs(forecast - close)) AS mae,
             sum((forecast - close) ^ 2) AS sse, var_pop(close) * count(*) AS sst
      FROM p GROUP BY symbol)
SELECT symbol, 'ok' AS status, CAST(n_folds AS INTEGER) AS n_folds, CAST(n_test AS BIGINT) AS n_test,
       mse, sqrt(mse) AS rmse, mae,
       CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM m
"""


def forecast_next_close(spark: SparkSession, data_dir: str, models_path: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Each modelled symbol's next, still unknown close, by its saved model.

    The input is the symbol's newest 60 complete panel rows. ``models_path`` is a table that
    :func:`train_forecasters` stored; nothing is trained then. Writes the forecasts."""
    models = _saved_models(spark, data_dir, models_path)
    newest = M.newest_windows(top_panel(spark, data_dir), MODEL_FEATURES, "close", 60)
    found = M.score_linear(newest, models).select(
        "symbol", F.col("label_date").alias("as_of_date"), F.col("y_true").alias("last_close"),
        F.col("y_pred").alias("predicted_close"))
    return materialize(spark, found, "forecasts", out_path)


def simulate_forecast_trading(spark: SparkSession, data_dir: str, step: int = 200,
                              out_dir: str | None = None) -> DataFrame:
    """Per symbol, what holding it only on days with a rising forecast would have returned.

    Uses the predictions of the walk-forward backtest. Writes each day's position and the results."""
    root = out_dir or scratch_path(spark, "trading")
    panel = materialize(spark, top_panel(spark, data_dir), "panel")
    found = M.predictions_of(M.ridge_pass(M.model_input(panel, RIDGE_PANEL), RIDGE_PANEL, [step]))
    series = Window.partitionBy("symbol").orderBy("date")
    closes = complete_rows(panel, MODEL_FEATURES).select(
        "symbol", F.col("date").alias("label_date"), F.lag("close").over(series).alias("last_close"))
    days = materialize(spark, risk.trading_days(found.join(closes, ["symbol", "label_date"])),
                       "positions", f"{root}/positions")
    return materialize(spark, risk.trading_results(days), "results", f"{root}/results")


def feature_drift_report(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """How far each modelled symbol's features have left the range and distribution of training."""
    return feature_drift(top_panel(spark, data_dir), MODEL_FEATURES, cutoff)


def export_training_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each modelled symbol's scaled windows as files for outside trainers; reports what they hold.

    A run stores ``windows`` and ``scalers`` together as the newest version in ``out_dir``; the last
    of :func:`barloom.sources.versions.published` is the folder to train from."""
    root = out_dir or scratch_path(spark, "training_windows")
    version = new_version(spark, root)
    panel = materialize(spark, top_panel(spark, data_dir), "panel")
    fitted = materialize(spark, windows.scalers(panel, MODEL_FEATURES, "close", cutoff), "scalers",
                         f"{version}/scalers")
    # A folder per split, written one by one: a partitioned write would sort the wide windows.
    for split in ("train", "test"):
        write_table(windows.scaled_windows(panel, fitted, MODEL_FEATURES, cutoff=cutoff, split=split).drop("split"),
                    f"{version}/windows/split={split}")
    publish(spark, version)
    stored = spark.read.schema(windows.WINDOWS).parquet(f"{published(spark, root)[-1]}/windows")
    return windows.window_report(stored)


def last_value_backtest(spark: SparkSession, data_dir: str,
                        cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Naive baseline: the next close predicted as the last input close."""
    from .common import panel
    rows = complete_rows(panel(spark, data_dir), MODEL_FEATURES).select("symbol", "date", "close")
    w = Window.partitionBy("symbol").orderBy("date")
    labelled = rows.select("symbol", F.col("date").alias("label_date"),
                           F.col("close").alias("y_true"),
                           F.lag("close", 1).over(w).alias("y_pred"),
                           (F.row_number().over(w) - 1).alias("_idx"))
    test = labelled.where((F.col("_idx") >= 60) & (F.col("label_date") >= F.to_date(F.lit(cutoff))))
    return regression_metrics(test, ["symbol"])


def chronological_split_forecast(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """60 OHLCV rows predict the next close, 80/20 split, ridge stand-in, errors per symbol.

    Saves each model with its scalers, the metrics table and per-feature saliency.
    """
    root = out_dir or scratch_path(spark, "chronological_split")
    result = materialize(spark, M.ridge_pass(_ohlcv_rows(spark, data_dir), RIDGE_OHLCV),
                         "ridge", f"{root}/fits")
    models = M.models_of(result)
    write_table(models.drop("step", "fold"), f"{root}/models")
    write_table(E.linear_feature_saliency(models, OHLCV), f"{root}/saliency")
    metrics = regression_metrics(M.predictions_of(result), ["symbol"])
    out = models.select("symbol", "n_train").join(metrics, "symbol").select(
        "symbol", "n_train", "n_test", "mse", "rmse", "mae", "r2")
    return materialize(spark, out, "metrics", f"{root}/metrics")


def chronological_split_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature saliency of each symbol's OHLCV model."""
    result = M.ridge_pass(_ohlcv_rows(spark, data_dir), RIDGE_OHLCV, predict=False)
    return E.linear_feature_saliency(M.models_of(result), OHLCV)


def _forest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.forest_samples(_ohlcv_rows(spark, data_dir), OHLCV, 60, 0.8)


def stored_by_symbol(samples: DataFrame) -> DataFrame:
    """The samples as a table with a folder for each symbol, so that each fit reads only its own."""
    path = scratch_path(samples.sparkSession, "samples")
    write_table(samples, path, partition_by=["symbol"])
    return samples.sparkSession.read.schema(samples.schema).parquet(path).select(samples.columns)


def _forest_status(symbols: DataFrame, samples: DataFrame, pred: DataFrame | None,
                   status: DataFrame) -> DataFrame:
    """One row per symbol, also for those whose series is too short for a sample."""
    counts = samples.groupBy("symbol").agg(
        F.count(F.when(F.col("split") == "train", 1)).cast("long").alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).cast("long").alias("n_test"))
    out = (symbols.join(counts, "symbol", "left").fillna(0, ["n_train", "n_test"])
           .join(status, "symbol", "left")
           .withColumn("status", F.coalesce("status", F.lit("skipped"))))
    if pred is not None:
        metrics = regression_metrics(pred, ["symbol"]).drop("n_test")
        out = out.join(metrics, "symbol", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(c)
                                for c in ("mse", "rmse", "mae", "r2")])
    return out.select("symbol", "status", "n_train", "n_test", "mse", "rmse", "mae", "r2")


def _top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_bars(spark, data_dir).select("symbol").distinct()


def _save_scalers(samples: DataFrame, path: str) -> None:
    write_table(samples.select("symbol", "close_min", "close_max").distinct(), path)


def forest_forecast_per_symbol(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """A 100-tree forest per top-weight symbol on 60 OHLCV rows; held-out errors.

    Saves one model and scaler per symbol, the metrics table and the
    per-symbol feature importances.
    """
    root = out_dir or scratch_path(spark, "forests")
    samples = stored_by_symbol(_forest_samples(spark, data_dir))
    keys = [r["symbol"] for r in samples.select("symbol").distinct().collect()]
    pred, imps, status = RF.fit_per_key(samples, sorted(keys), model_dir=f"{root}/models")
    _save_scalers(samples, f"{root}/scalers")
    write_table(RF.importance_names(imps, OHLCV, 60), f"{root}/importances")
    return materialize(spark, _forest_status(_top_symbols(spark, data_dir), samples, pred, status), "metrics",
                       f"{root}/metrics")


def forest_importance(spark: SparkSession, data_dir: str, importances_path: str | None = None) -> DataFrame:
    """Impurity importance of each lagged OHLCV input, averaged over per-symbol forests.

    ``importances_path`` is the table ``importances`` that :func:`forest_forecast_per_symbol`
    stored; no forest is fitted then."""
    if importances_path:
        return E.mean_importance(spark.read.parquet(importances_path))
    samples = stored_by_symbol(_forest_samples(spark, data_dir))
    keys = [r["symbol"] for r in samples.select("symbol").distinct().collect()]
    _, imps, _ = RF.fit_per_key(samples, sorted(keys), predict=False)
    named = RF.importance_names(imps, OHLCV, 60)
    return E.mean_importance(named)


def pooled_forest_forecast(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """One forest on all top-weight symbols' training samples, scored per symbol.

    Saves the pooled model and the per-symbol scalers.
    """
    root = out_dir or scratch_path(spark, "pooled_forest")
    samples = materialize(spark, _forest_samples(spark, data_dir), "samples")
    _save_scalers(samples, f"{root}/scalers")
    pred = RF.fit_pooled(samples, model_dir=f"{root}/model")
    keys = samples.where(F.col("split") == "test").select("symbol").distinct().withColumn(
        "status", F.lit("ok"))
    return _forest_status(_top_symbols(spark, data_dir), samples, pred, keys)



LAST_VALUE_BACKTEST_SQL = f"""
WITH c AS ({COMPLETE_PANEL_ROWS_SQL}),
l AS (SELECT symbol, date, idx, close AS y_true,
             lag(close) OVER (PARTITION BY symbol ORDER BY date) AS y_pred FROM c),
t AS (SELECT * FROM l WHERE idx >= 60 AND date >= DATE '2021-01-01'),
m AS (SELECT symbol, count(*) AS n_test, avg((y_pred - y_true) ^ 2) AS mse,
             avg(abs(y_pred - y_true)) AS mae, sum((y_pred - y_true) ^ 2) AS sse,
             var_pop(y_true) * count(*) AS sst
      FROM t GROUP BY symbol)
SELECT symbol, CAST(n_test AS BIGINT) AS n_test, mse, sqrt(mse) AS rmse, mae,
       CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM m
"""
