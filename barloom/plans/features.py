"""Feature-preparation queries: scaling, encoding, reduction, pruning, clamping.

Every fit learns from panel rows dated before the cutoff (all symbols
together unless stated), and is applied to every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clip, log1p_safe, safe_ratio
from ..operators import features as FT
from ..operators.indicators import forward_fill, with_daily_return, with_diff, with_rsi
from ..operators.profile import null_counts
from ..schema import DEFAULT_CUTOFF, PANEL_NUMERIC, PCA_PRICE_COLUMNS
from ..session import materialize, report, scratch_path
from ..sources.versions import replace_table
from .common import PANEL_SQL, PANEL_WITHOUT_RECURRENCES_SQL, bars, correlation_sql, panel


def _train(df: DataFrame, cutoff: str) -> DataFrame:
    return df.where(F.col("date") < F.to_date(F.lit(cutoff)))


def _split(cutoff: str):
    return F.when(F.col("date") < F.to_date(F.lit(cutoff)), F.lit("train")).otherwise(
        F.lit("test"))


def standardize_features(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                         params_path: str | None = None) -> DataFrame:
    """Z-scores of the 25 numeric panel columns, fitted on the training period."""
    p = materialize(spark, panel(spark, data_dir), "panel")
    scaler = FT.Standardizer.fit(_train(p, cutoff), PANEL_NUMERIC)
    scaler.save(spark, params_path or scratch_path(spark, "standardizer"))
    return scaler.transform(p.withColumn("split", _split(cutoff))).select(
        "symbol", "date", "split", *[f"z_{c}" for c in PANEL_NUMERIC])


def minmax_scale_global(spark: SparkSession, data_dir: str,
                        cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """RSI and daily return scaled to [0, 1] with training-period min and max."""
    p = with_daily_return(with_rsi(bars(spark, data_dir).select("symbol", "date", "close")))
    p = materialize(spark, p, "rsi-and-returns")
    scaler = FT.MinMaxScaler.fit(_train(p, cutoff), ["rsi_14", "daily_return"])
    return scaler.transform(p).select("symbol", "date", "rsi_14_scaled", "daily_return_scaled")


def minmax_by_symbol(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                     scaler_path: str | None = None) -> DataFrame:
    """Each symbol's close scaled with its own training-period min and max."""
    p = materialize(spark, bars(spark, data_dir).select("symbol", "date", "close"), "closes")
    scalers = FT.fit_minmax_by_key(_train(p, cutoff), "close")
    path = scaler_path or scratch_path(spark, "close_scalers")
    scalers.write.mode("errorifexists").parquet(path)
    return FT.apply_minmax_by_key(p, spark.read.parquet(path), "close").select(
        "symbol", "date", "close_min", "close_max", "close_scaled")


def one_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per distinct symbol, sorted, none dropped, keeping the symbol."""
    p = bars(spark, data_dir).select("symbol", "date")
    return FT.OneHot.fit(p, "symbol").transform(p)


def _pca(spark: SparkSession, p: DataFrame, cutoff: str, path: str | None = None):
    model = FT.PrincipalComponents.fit(_train(p, cutoff), PCA_PRICE_COLUMNS, 3)
    model.save(spark, path or scratch_path(spark, "pca"))
    out = model.transform(p)
    return out.withColumn("volatility_ratio", safe_ratio("volatility_20", "pc1"))


def pca_price_components(spark: SparkSession, data_dir: str,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Three principal components of eleven standardized price columns, and the volatility ratio."""
    p = materialize(spark, panel(spark, data_dir), "panel")
    return _pca(spark, p, cutoff).select("symbol", "date", "pc1", "pc2", "pc3",
                                         "volatility_ratio")


def prune_correlated_features(spark: SparkSession, data_dir: str,
                              cutoff: str = DEFAULT_CUTOFF, threshold: float = 0.95) -> DataFrame:
    """Which panel columns to keep after dropping highly correlated later columns."""
    return FT.prune_correlated(_train(panel(spark, data_dir), cutoff), PANEL_NUMERIC, threshold)


def winsorize_features(spark: SparkSession, data_dir: str,
                       cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """MACD, ATR and daily return clamped to their 1st and 99th training order statistics."""
    p = materialize(spark, panel(spark, data_dir), "panel")
    cols = ["macd", "atr_14", "daily_return"]
    bounds = FT.fit_winsor_bounds(_train(p, cutoff), cols)
    rows = [(c, lo, hi) for c, (lo, hi) in bounds.items()]
    spark.createDataFrame(rows, "column string, lower double, upper double").write.mode(
        "errorifexists").parquet(scratch_path(spark, "winsor_bounds"))
    return FT.apply_winsor(p, bounds).select("symbol", "date", "macd_w", "atr_14_w",
                                             "daily_return_w")


def fill_missing_mean(spark: SparkSession, data_dir: str,
                      cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Missing volatility ratios replaced by the training-period mean ratio."""
    p = materialize(spark, panel(spark, data_dir), "panel")
    ratios = materialize(
        spark, _pca(spark, p, cutoff).select("symbol", "date", "volatility_ratio"), "ratios")
    mean = _train(ratios, cutoff).agg(F.avg("volatility_ratio")).first()[0]
    filled = F.col("volatility_ratio") if mean is None else F.coalesce(
        "volatility_ratio", F.lit(float(mean)))
    return ratios.select("symbol", "date", filled.alias("volatility_ratio_filled"))


def preprocess_panel(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                     threshold: float = 0.95) -> DataFrame:
    """The whole preprocessing job: a model-ready table with a split marker.

    Forward-fills every numeric column, labels each row with the next close, drops the
    rows before a symbol's indicators begin and its last one, then (fitting on the training period only) adds log volume and OBV,
    clipped returns, the trend flag and RSI change on unscaled values,
    z-scores, [0, 1] scaling of RSI and return, symbol indicators, three price
    components with the volatility ratio (missing ratios filled with the
    training mean), winsorized MACD, ATR and return, and calendar features, and
    finally drops the columns the correlation pruning rejects, and the prices that
    the components stand for. Keys and the label are never pruned.
    """
    from ..operators.indicators import next_value
    p = next_value(forward_fill(panel(spark, data_dir), PANEL_NUMERIC), "close", "next_close")
    cond = F.col("next_close").isNotNull()
    for c in PANEL_NUMERIC:
        cond = cond & F.col(c).isNotNull()
    p = with_diff(p.where(cond), "rsi_14", "rsi_14_change", fill=0.0)
    p = materialize(spark, p.withColumns({
        "split": _split(cutoff),
        "log_volume": log1p_safe("volume"),
        "log_abs_obv": log1p_safe(F.abs(F.col("obv"))),
        "daily_return_clipped": clip("daily_return", -0.3, 0.3),
        "trend": F.when(F.col("macd_hist_slope") > 0, 1).otherwise(0),
        "day_of_week": F.weekday("date"), "month": F.month("date"), "year": F.year("date"),
    }), "labelled-panel")
    train = _train(p, cutoff)
    p = FT.Standardizer.fit(train, PANEL_NUMERIC).transform(p)
    p = FT.MinMaxScaler.fit(train, ["rsi_14", "daily_return"]).transform(p)
    p = FT.OneHot.fit(p, "symbol").transform(p)
    p = _pca(spark, p, cutoff)
    mean = _train(p, cutoff).agg(F.avg("volatility_ratio")).first()[0]
    if mean is not None:
        p = p.withColumn("volatility_ratio", F.coalesce("volatility_ratio", F.lit(float(mean))))
    p = FT.apply_winsor(p, FT.fit_winsor_bounds(train, ["macd", "atr_14", "daily_return"]))
    keep = FT.prune_correlated(train, PANEL_NUMERIC, threshold).collect()
    dropped = {r["column"] for r in keep if not r["kept"]} | set(PCA_PRICE_COLUMNS)
    return p.drop(*dropped, *[f"z_{c}" for c in dropped])


def write_training_table(spark: SparkSession, data_dir: str, table_path: str | None = None,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Stores the model-ready table of :func:`preprocess_panel`; returns what it holds.

    A table of an earlier run at ``table_path`` is replaced: readers that open it by
    :func:`barloom.sources.versions.read_current` see the old table until the new one is whole.
    One row per symbol and split: rows, first and last date, and the mean of the label. Missing
    values per stored column are logged."""
    path = table_path or scratch_path(spark, "training_table")
    stored = replace_table(preprocess_panel(spark, data_dir, cutoff), path)
    missing = {r["column"]: r["null_count"] for r in null_counts(stored).collect()}
    report("stored the training table", path=path, missing=missing or "none")
    return stored.groupBy("symbol", "split").agg(
        F.count("*").alias("n_rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.avg("next_close").alias("mean_next_close"))


WRITE_TRAINING_TABLE_SQL = f"""
WITH filled AS (
  SELECT symbol, date, {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in PANEL_NUMERIC)}
  FROM ({PANEL_SQL}) p
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
labelled AS (
  SELECT symbol, date, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS next_close
  FROM filled WHERE {" AND ".join(f"{c} IS NOT NULL" for c in PANEL_NUMERIC)})
SELECT symbol, CASE WHEN date < DATE '2021-01-01' THEN 'train' ELSE 'test' END AS split,
       CAST(count(*) AS BIGINT) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       avg(next_close) AS mean_next_close
FROM labelled WHERE next_close IS NOT NULL GROUP BY ALL
"""


_PANEL = f"WITH p AS ({PANEL_WITHOUT_RECURRENCES_SQL})\n"


def _scaled_sql(col: str, lo: str, hi: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR {lo} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.0 "
            f"ELSE ({col} - {lo}) / ({hi} - {lo}) END")


MINMAX_SCALE_GLOBAL_SQL = _PANEL + f"""
, f AS (SELECT min(rsi_14) AS rlo, max(rsi_14) AS rhi, min(daily_return) AS dlo,
               max(daily_return) AS dhi FROM p WHERE date < DATE '2021-01-01')
SELECT symbol, date, {_scaled_sql('rsi_14', 'rlo', 'rhi')} AS rsi_14_scaled,
       {_scaled_sql('daily_return', 'dlo', 'dhi')} AS daily_return_scaled
FROM p, f
"""

MINMAX_BY_SYMBOL_SQL = _PANEL + f"""
, f AS (SELECT symbol, min(close) AS close_min, max(close) AS close_max FROM p
        WHERE date < DATE '2021-01-01' GROUP BY symbol)
SELECT p.symbol, date, close_min, close_max,
       {_scaled_sql('close', 'close_min', 'close_max')} AS close_scaled
FROM p LEFT JOIN f ON p.symbol = f.symbol
"""



def _z_sql(c: str) -> str:
    return (f"CASE WHEN p.{c} IS NULL OR f.m_{c} IS NULL THEN NULL WHEN f.s_{c} = 0 THEN 0.0 "
            f"ELSE (CAST(p.{c} AS DOUBLE) - f.m_{c}) / f.s_{c} END AS z_{c}")


STANDARDIZE_FEATURES_SQL = (
    f"WITH p AS ({PANEL_SQL}),\nf AS (SELECT "
    + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}"
                for c in PANEL_NUMERIC)
    + " FROM p WHERE date < DATE '2021-01-01')\nSELECT p.symbol, p.date, "
    "CASE WHEN p.date < DATE '2021-01-01' THEN 'train' ELSE 'test' END AS split, "
    + ", ".join(_z_sql(c) for c in PANEL_NUMERIC) + "\nFROM p, f")


def _bound_sql(c: str) -> str:
    return f"""
b_{c} AS (
  SELECT max(CASE WHEN ra = k + 1 THEN v END) AS lo_{c}, max(CASE WHEN rd = k + 1 THEN v END)
         AS hi_{c}
  FROM (SELECT v, row_number() OVER (ORDER BY v) AS ra, row_number() OVER (ORDER BY v DESC) AS rd,
               floor(0.01 * count(*) OVER ()) AS k
        FROM (SELECT CAST({c} AS DOUBLE) AS v FROM p
              WHERE date < DATE '2021-01-01' AND {c} IS NOT NULL) t) r)"""


def _clamp_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN lo_{c} IS NULL THEN {c} "
            f"WHEN {c} < lo_{c} THEN lo_{c} WHEN {c} > hi_{c} THEN hi_{c} ELSE {c} END AS {c}_w")


_WCOLS = ["macd", "atr_14", "daily_return"]
WINSORIZE_FEATURES_SQL = (
    f"WITH p AS ({PANEL_SQL}),"
    + ",".join(_bound_sql(c) for c in _WCOLS)
    + "\nSELECT symbol, date, " + ", ".join(_clamp_sql(c) for c in _WCOLS)
    + "\nFROM p, " + ", ".join(f"b_{c}" for c in _WCOLS))

_TRAIN_PANEL_SQL = f"SELECT * FROM ({PANEL_SQL}) tp WHERE date < DATE '2021-01-01'"

PRUNE_CORRELATED_FEATURES_SQL = f"""
WITH c AS ({correlation_sql(_TRAIN_PANEL_SQL, PANEL_NUMERIC)}),
best AS (SELECT col_b, max(abs(r)) AS max_abs_r_earlier,
                first(col_a ORDER BY abs(r) DESC, pos_a) AS most
         FROM c WHERE r IS NOT NULL GROUP BY col_b),
cols AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i + 1})" for i, c in enumerate(PANEL_NUMERIC))})
         AS t("column", position))
SELECT "column", CAST(position AS INTEGER) AS position,
       max_abs_r_earlier IS NULL OR max_abs_r_earlier <= 0.95 AS kept, max_abs_r_earlier,
       most AS most_correlated_earlier
FROM cols LEFT JOIN best ON cols."column" = best.col_b
"""
