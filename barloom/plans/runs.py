"""Queries over recorded forecasting runs: errors, losses, attributions, arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import runs as R
from ..schema import DEFAULT_CUTOFF
from .common import table
from .modelling import LAST_VALUE_BACKTEST_SQL, last_value_backtest

SALIENCY_MODEL_TYPES = ["transformer_base", "transformer_lstm", "cnn_transformer"]


def summarize_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the unweighted mean of each error metric over its symbols."""
    return R.summarize_metrics(table(spark, data_dir, "run_metrics"))


_NN = "CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END"


def _nn(c: str) -> str:
    return _NN.format(c=c)


SUMMARIZE_RUN_METRICS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM run_metrics)
SELECT run_id, CAST(count(DISTINCT symbol) AS BIGINT) AS n_symbols,
       CAST(count(DISTINCT CASE WHEN {_nn('mse')} IS NOT NULL THEN symbol END) AS BIGINT)
         AS n_scored,
       avg({_nn('mse')}) AS mean_mse, avg({_nn('rmse')}) AS mean_rmse,
       avg({_nn('mae')}) AS mean_mae, avg({_nn('r2')}) AS mean_r2
FROM m GROUP BY run_id
"""


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All finished runs with settings and mean errors, ranked by mean RMSE in price units."""
    summary = summarize_run_metrics(spark, data_dir)
    return R.leaderboard(table(spark, data_dir, "model_runs"), summary)


LEADERBOARD_SQL = f"""
WITH s AS ({SUMMARIZE_RUN_METRICS_SQL}),
j AS (SELECT r.run_id, model_type, hyperparam_set, batch_size, epochs,
             walkforward_retrain_step, units, mean_mse, mean_rmse, mean_mae, mean_r2
      FROM model_runs r LEFT JOIN s ON r.run_id = s.run_id WHERE r.status = 'finished')
SELECT *, CASE WHEN units = 'price' AND mean_rmse IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY units = 'price' AND mean_rmse IS NOT NULL
         ORDER BY mean_rmse, run_id) AS INTEGER) END AS rank_rmse
FROM j
"""


def champion_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol the recorded run with the smallest error, and whether it beats the last close."""
    best = R.champions(table(spark, data_dir, "model_runs"), table(spark, data_dir, "run_metrics"),
                       DEFAULT_CUTOFF)
    naive = last_value_backtest(spark, data_dir).select("symbol", F.col("rmse").alias("naive_rmse"))
    return best.join(naive, "symbol", "left").withColumn("beats_naive", F.col("rmse") < F.col("naive_rmse"))


CHAMPION_MODELS_SQL = f"""
WITH c AS (
  SELECT DISTINCT m.symbol, m.run_id, r.model_type, r.hyperparam_set, m.rmse
  FROM run_metrics m JOIN model_runs r ON m.run_id = r.run_id
  WHERE r.status = 'finished' AND r.units = 'price' AND r.test_start = DATE '2021-01-01'
    AND (isfinite(m.rmse) OR isinf(m.rmse))),
b AS (SELECT *, count(*) OVER (PARTITION BY symbol) AS n_candidates FROM c
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY rmse, run_id) = 1)
SELECT b.symbol, n_candidates, run_id, model_type, hyperparam_set, b.rmse, n.rmse AS naive_rmse,
       b.rmse < n.rmse AS beats_naive
FROM b LEFT JOIN ({LAST_VALUE_BACKTEST_SQL}) n ON b.symbol = n.symbol
"""


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training loss per run and epoch over all symbols and fits."""
    return R.training_history(table(spark, data_dir, "run_losses"))


TRAINING_HISTORY_SQL = f"""
SELECT run_id, epoch, CAST(count(*) AS BIGINT) AS n_fits,
       CAST(count(*) FILTER (WHERE {_nn('loss')} IS NULL) AS BIGINT) AS n_nan,
       avg({_nn('loss')}) AS mean_loss, min({_nn('loss')}) AS min_loss,
       max({_nn('loss')}) AS max_loss
FROM run_losses GROUP BY run_id, epoch
"""


def combine_feature_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean feature attribution per run over its symbols."""
    return R.combine_saliency(table(spark, data_dir, "run_saliency"), "feature")


def _combine_sql(axis: str) -> str:
    return f"""
SELECT run_id, {axis},
       CAST(count(DISTINCT CASE WHEN {_nn('value')} IS NOT NULL THEN symbol END) AS BIGINT)
         AS n_symbols,
       avg({_nn('value')}) AS mean_saliency
FROM run_saliency WHERE {axis} IS NOT NULL GROUP BY run_id, {axis}
"""


COMBINE_FEATURE_SALIENCY_SQL = _combine_sql("feature")


def combine_temporal_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean attribution per run and look-back step over its symbols."""
    return R.combine_saliency(table(spark, data_dir, "run_saliency"), "step")


COMBINE_TEMPORAL_SALIENCY_SQL = _combine_sql("step")


def compare_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean saliency per model type and feature over tuned runs, features ranked."""
    fs = combine_feature_saliency(spark, data_dir)
    return R.compare_attributions(fs, table(spark, data_dir, "model_runs"))


COMPARE_ATTRIBUTIONS_SQL = f"""
WITH fs AS ({COMBINE_FEATURE_SALIENCY_SQL}),
t AS (SELECT model_type, feature, CAST(count(mean_saliency) AS BIGINT) AS n_runs,
             avg(mean_saliency) AS mean_saliency
      FROM fs JOIN model_runs r ON fs.run_id = r.run_id
      WHERE r.status = 'finished' AND r.hyperparam_set IS NOT NULL
      GROUP BY model_type, feature),
f AS (SELECT feature, avg(mean_saliency) AS feature_mean FROM t GROUP BY feature),
rk AS (SELECT feature, feature_mean, CAST(row_number() OVER (
         ORDER BY feature_mean DESC NULLS LAST, feature) AS INTEGER) AS feature_rank FROM f)
SELECT model_type, t.feature, n_runs, mean_saliency, feature_mean, feature_rank
FROM t JOIN rk ON t.feature = rk.feature
"""


def summarize_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise means of emitted arrays per run, symbol, layer and position."""
    return R.summarize_activations(table(spark, data_dir, "run_activations"))


SUMMARIZE_ACTIVATIONS_SQL = f"""
WITH e AS (
  SELECT run_id, symbol, layer, CAST(generate_subscripts(units, 1) - 1 AS INTEGER) AS unit,
         unnest(units) AS v
  FROM run_activations WHERE units IS NOT NULL)
SELECT run_id, symbol, layer, unit,
       CAST(count({_nn('v')}) AS BIGINT) AS n_samples, avg({_nn('v')}) AS mean_value
FROM e GROUP BY run_id, symbol, layer, unit
"""


def failed_fits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the symbols that failed or are missing, to plan reruns."""
    return R.failed_fits(table(spark, data_dir, "model_runs"), table(spark, data_dir, "run_metrics"))


FAILED_FITS_REPORT_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM run_metrics),
syms AS (SELECT DISTINCT symbol FROM m),
flags AS (SELECT run_id, symbol, max(CASE WHEN {_nn('mse')} IS NULL THEN 1 ELSE 0 END) AS failed
          FROM m GROUP BY run_id, symbol)
SELECT r.run_id, s.symbol,
       CASE WHEN f.failed IS NULL THEN 'missing' ELSE 'failed' END AS reason, r.status
FROM model_runs r CROSS JOIN syms s
LEFT JOIN flags f ON f.run_id = r.run_id AND f.symbol = s.symbol
WHERE f.failed IS NULL OR f.failed = 1
"""


def saliency_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-by-model-type table of mean attributions."""
    return R.pivot_by_type(compare_attributions(spark, data_dir), SALIENCY_MODEL_TYPES)


SALIENCY_PIVOT_SQL = f"""
WITH c AS ({COMPARE_ATTRIBUTIONS_SQL})
SELECT feature,
       max(CASE WHEN model_type = 'transformer_base' THEN mean_saliency END) AS transformer_base,
       max(CASE WHEN model_type = 'transformer_lstm' THEN mean_saliency END) AS transformer_lstm,
       max(CASE WHEN model_type = 'cnn_transformer' THEN mean_saliency END) AS cnn_transformer,
       max(feature_rank) AS feature_rank
FROM c WHERE model_type IN ('transformer_base', 'transformer_lstm', 'cnn_transformer')
GROUP BY feature
"""
