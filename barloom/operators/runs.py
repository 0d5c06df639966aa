"""Summaries over the recorded outputs of forecasting runs.

Runs, their per-symbol errors, losses, attributions and emitted arrays are
small per run but grow with the modelled symbols; every summary is a grouped
aggregate, and NaN (a failed fit) is treated like NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null

METRICS = ["mse", "rmse", "mae", "r2"]


def _valid(c: str):
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x)


def summarize_metrics(run_metrics: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Unweighted mean of each metric over a run's symbols (exact repeats count once)."""
    by = by or ["run_id"]
    rows = run_metrics.distinct()
    return rows.groupBy(*by).agg(
        F.count_distinct("symbol").cast("long").alias("n_symbols"),
        F.count_distinct(F.when(_valid("mse"), F.col("symbol"))).cast("long").alias("n_scored"),
        *[F.avg(nan_to_null(m)).alias(f"mean_{m}") for m in METRICS])


def leaderboard(model_runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Finished runs with settings and mean errors; RMSE rank among price-unit runs."""
    runs = model_runs.where(F.col("status") == "finished")
    joined = runs.join(summary, "run_id", "left")
    eligible = (F.col("units") == "price") & F.col("mean_rmse").isNotNull()
    w = Window.partitionBy(eligible).orderBy(F.col("mean_rmse").asc(), F.col("run_id").asc())
    return joined.select(
        "run_id", "model_type", "hyperparam_set", "batch_size", "epochs",
        "walkforward_retrain_step", "units", "mean_mse", "mean_rmse", "mean_mae", "mean_r2",
        F.when(eligible, F.row_number().over(w)).cast("int").alias("rank_rmse"))


def training_history(run_losses: DataFrame) -> DataFrame:
    """Loss per run and epoch over all symbols and walk-forward fits."""
    loss = nan_to_null("loss")
    return run_losses.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).cast("long").alias("n_fits"),
        F.count(F.when(~_valid("loss"), 1)).cast("long").alias("n_nan"),
        F.avg(loss).alias("mean_loss"), F.min(loss).alias("min_loss"),
        F.max(loss).alias("max_loss"))


def combine_saliency(run_saliency: DataFrame, axis: str) -> DataFrame:
    """Mean attribution per run over its symbols, by ``feature`` or by ``step``."""
    rows = run_saliency.where(F.col(axis).isNotNull())
    return rows.groupBy("run_id", axis).agg(
        F.count_distinct(F.when(_valid("value"), F.col("symbol"))).cast("long")
        .alias("n_symbols"),
        F.avg(nan_to_null("value")).alias("mean_saliency"))


def compare_attributions(feature_saliency: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Mean saliency per model type and feature over tuned finished runs, ranked by feature."""
    tuned = model_runs.where((F.col("status") == "finished") & F.col("hyperparam_set").isNotNull())
    per_type = (feature_saliency.join(tuned.select("run_id", "model_type"), "run_id")
                .groupBy("model_type", "feature").agg(
                    F.count("mean_saliency").cast("long").alias("n_runs"),
                    F.avg("mean_saliency").alias("mean_saliency")))
    by_feature = per_type.groupBy("feature").agg(F.avg("mean_saliency").alias("feature_mean"))
    ranks = by_feature.select(
        "feature", "feature_mean",
        F.row_number().over(Window.orderBy(F.col("feature_mean").desc_nulls_last(),
                                           F.col("feature").asc())).cast("int")
        .alias("feature_rank"))
    return per_type.join(ranks, "feature").select(
        "model_type", "feature", "n_runs", "mean_saliency", "feature_mean", "feature_rank")


def summarize_activations(run_activations: DataFrame) -> DataFrame:
    """Element-wise means of emitted arrays per run, symbol, layer and position."""
    exploded = run_activations.select(
        "run_id", "symbol", "layer", F.posexplode("units").alias("unit", "v"))
    return exploded.groupBy("run_id", "symbol", "layer", "unit").agg(
        F.count(F.when(_valid("v"), 1)).cast("long").alias("n_samples"),
        F.avg(nan_to_null("v")).alias("mean_value")).withColumn(
        "unit", F.col("unit").cast("int"))


def failed_fits(model_runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Per run, the symbols that failed (NaN or NULL error) or are missing."""
    metrics = run_metrics.distinct()
    # The run list is a small dimension (one row per recorded run); it is
    # attached to every symbol as a literal array.
    runs = [(r["run_id"], r["status"]) for r in model_runs.select("run_id", "status").collect()]
    run_array = F.array(*[F.struct(F.lit(i).cast("long").alias("run_id"),
                                   F.lit(st).alias("status")) for i, st in runs])
    expected = (metrics.select("symbol").distinct()
                .select("symbol", F.explode(run_array).alias("_r"))
                .select(F.col("_r.run_id").alias("run_id"), "symbol",
                        F.col("_r.status").alias("status")))
    flags = metrics.groupBy("run_id", "symbol").agg(
        F.max(F.when(~_valid("mse"), 1).otherwise(0)).alias("_failed"))
    joined = expected.join(flags, ["run_id", "symbol"], "left")
    reason = F.when(F.col("_failed").isNull(), F.lit("missing")).when(
        F.col("_failed") == 1, F.lit("failed"))
    return (joined.select("run_id", "symbol", reason.alias("reason"), "status")
            .where(F.col("reason").isNotNull()))


def pivot_by_type(attributions: DataFrame, types: list[str]) -> DataFrame:
    """Feature-by-model-type table of mean saliency, one column per type."""
    chosen = attributions.where(F.col("model_type").isin(types))
    wide = chosen.groupBy("feature").pivot("model_type", types).agg(F.first("mean_saliency"))
    ranks = chosen.groupBy("feature").agg(F.max("feature_rank").alias("feature_rank"))
    return wide.join(ranks, "feature").select("feature", *types, "feature_rank")


def champions(runs: DataFrame, metrics: DataFrame, test_start: str) -> DataFrame:
    """Per symbol, its best run by RMSE among the finished ones that can be compared.

    These report errors in price units on the test samples from ``test_start`` on. Ties go to the
    smaller run_id; errors that are NULL or NaN don't compete."""
    comparable = runs.where((F.col("status") == "finished") & (F.col("units") == "price")
                            & (F.col("test_start") == F.to_date(F.lit(test_start))))
    found = (metrics.where(nan_to_null("rmse").isNotNull()).select("run_id", "symbol", "rmse").distinct()
             .join(comparable.select("run_id", "model_type", "hyperparam_set"), "run_id"))
    best = F.min(F.struct("rmse", "run_id", "model_type", "hyperparam_set"))
    return (found.groupBy("symbol")
            .agg(F.count_distinct("run_id").alias("n_candidates"), best.alias("best"))
            .select("symbol", "n_candidates", "best.run_id", "best.model_type", "best.hyperparam_set",
                    "best.rmse"))
