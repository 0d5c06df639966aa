"""Declared schemas and column lists shared by the whole library.

Tables are always read with these schemas, never inferred, so a changed file
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

KEY = "symbol"
TS = "date"

LANDING_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
])

CONSTITUENTS_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("security", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("weight_text", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("as_of", T.DateType()),
])

MODEL_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("hyperparam_set", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("walkforward_retrain_step", T.IntegerType()),
    T.StructField("look_back", T.IntegerType()),
    T.StructField("train_fraction", T.DoubleType()),
    T.StructField("test_start", T.DateType()),
    T.StructField("units", T.StringType()),
    T.StructField("workers", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

RUN_METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("n_test", T.LongType()),
])

RUN_LOSSES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
])

RUN_SALIENCY_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

RUN_ACTIVATIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("sample_date", T.DateType()),
    T.StructField("layer", T.StringType()),
    T.StructField("units", T.ArrayType(T.DoubleType())),
])

TABLE_SCHEMAS = {
    "bar_landing": LANDING_SCHEMA,
    "constituents": CONSTITUENTS_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "run_metrics": RUN_METRICS_SCHEMA,
    "run_losses": RUN_LOSSES_SCHEMA,
    "run_saliency": RUN_SALIENCY_SCHEMA,
    "run_activations": RUN_ACTIVATIONS_SCHEMA,
}

# Columns of the canonical bar table, in order.
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume",
               "dividends", "stock_splits", "batch_id", "fetched_at"]

OHLCV = ["open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]

# The 25 numeric columns of the indicator panel, in panel order.
PANEL_NUMERIC = [
    "open", "high", "low", "close", "volume", "sma_20", "rsi_14", "macd",
    "macd_signal", "macd_hist", "bb_upper", "bb_lower", "atr_14", "obv",
    "close_lag_1", "close_lag_2", "close_lag_3", "close_lag_5",
    "volume_lag_1", "volume_lag_3", "daily_return", "volatility_20",
    "high_low_range", "open_close_range", "macd_hist_slope",
]
PANEL_COLUMNS = ["symbol", "date"] + PANEL_NUMERIC

# The 21 model features: close and the 20 derived panel columns, in order.
MODEL_FEATURES = [
    "close", "sma_20", "rsi_14", "macd", "macd_signal", "macd_hist",
    "bb_upper", "bb_lower", "atr_14", "obv", "close_lag_1", "close_lag_2",
    "close_lag_3", "close_lag_5", "volume_lag_1", "volume_lag_3",
    "daily_return", "volatility_20", "high_low_range", "open_close_range",
    "macd_hist_slope",
]

# The eleven price-level columns that the principal components replace.
PCA_PRICE_COLUMNS = ["open", "high", "low", "close", "sma_20", "bb_upper",
                     "bb_lower", "close_lag_1", "close_lag_2", "close_lag_3",
                     "close_lag_5"]

# Exchange time zone: a bar's trading day is its New York calendar date.
EXCHANGE_TZ = "America/New_York"

# Default train/test cutoff on label dates.
DEFAULT_CUTOFF = "2021-01-01"
