"""Indicator queries: single indicators, the 27-column panel and chart views.

Each single-indicator query computes only its own columns from the bar table,
so it plans one exchange on the symbol and carries no unused windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clip, log1p_safe
from ..operators import indicators as I
from ..operators.bars import slice_series as slice_bars
from ..operators.profile import first_keys
from .common import PANEL_SQL, PANEL_WITHOUT_RECURRENCES_SQL, _ema_sql, bars, panel, with_bars


def _bars(spark, data_dir):
    return bars(spark, data_dir).select("symbol", "date", "open", "high", "low",
                                        "close", "volume")


def sma_20(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Trailing 20-row mean of the close per symbol."""
    return I.with_sma(_bars(spark, data_dir), "close", n, "sma_20").select(
        "symbol", "date", "sma_20")


def _trailing_sql(stat: str, col: str, n: int) -> str:
    frame = (f"OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING "
             "AND CURRENT ROW)")
    return f"CASE WHEN count({col}) {frame} = {n} THEN {stat}({col}) {frame} END"


SMA_20_SQL = with_bars(f"SELECT symbol, date, {_trailing_sql('avg', 'close', 20)} AS sma_20 "
                       "FROM bars")


def rolling_std_20(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Trailing 20-row sample deviation of the close (price volatility)."""
    return I.with_rolling_std(_bars(spark, data_dir), "close", n, "volatility_20").select(
        "symbol", "date", "volatility_20")


ROLLING_STD_20_SQL = with_bars(
    f"SELECT symbol, date, {_trailing_sql('stddev_samp', 'close', 20)} AS volatility_20 "
    "FROM bars")


def bollinger_bands(spark: SparkSession, data_dir: str, k: float = 2.0) -> DataFrame:
    """20-row mean of the close plus and minus k sample deviations."""
    return I.with_bollinger(_bars(spark, data_dir), "close", 20, k).select(
        "symbol", "date", "bb_middle", "bb_upper", "bb_lower")


BOLLINGER_BANDS_SQL = with_bars(f"""
SELECT symbol, date, m AS bb_middle, m + 2 * s AS bb_upper, m - 2 * s AS bb_lower FROM (
  SELECT symbol, date, {_trailing_sql('avg', 'close', 20)} AS m,
         {_trailing_sql('stddev_samp', 'close', 20)} AS s FROM bars) t
""")


def rsi_14(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    """RSI from simple 14-row means of gains and losses."""
    return I.with_rsi(_bars(spark, data_dir), "close", n, "rsi_14").select(
        "symbol", "date", "rsi_14")


RSI_14_SQL = with_bars(f"""
, d AS (
  SELECT symbol, date,
         CASE WHEN lag(1) OVER w IS NULL THEN CASE WHEN close IS NOT NULL THEN 0.0 END
              ELSE close - lag(close) OVER w END AS delta
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)),
gl AS (
  SELECT symbol, date, delta,
         CASE WHEN delta > 0 THEN delta WHEN delta IS NOT NULL THEN 0.0 END AS gain,
         CASE WHEN delta < 0 THEN -delta WHEN delta IS NOT NULL THEN 0.0 END AS loss
  FROM d),
m AS (
  SELECT symbol, date, {_trailing_sql('avg', 'gain', 14).replace('count(gain)', 'count(delta)')} AS g,
         {_trailing_sql('avg', 'loss', 14).replace('count(loss)', 'count(delta)')} AS l
  FROM gl)
SELECT symbol, date, CASE WHEN g + l <> 0 THEN 100.0 * g / (g + l) END AS rsi_14 FROM m
""")


def true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest of the day's range and the gaps from the previous close."""
    return I.with_true_range(_bars(spark, data_dir)).select("symbol", "date", "true_range")


_TR_SQL = ("list_max([high - low, abs(high - lag(close) OVER w), "
           "abs(low - lag(close) OVER w)])")

TRUE_RANGE_SQL = with_bars(f"""
SELECT symbol, date, {_TR_SQL} AS true_range
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
""")


def atr_14(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    """Simple 14-row mean of the true range."""
    return I.with_atr(_bars(spark, data_dir), n).select("symbol", "date", "atr_14")


ATR_14_SQL = with_bars(f"""
, t AS (SELECT symbol, date, {_TR_SQL} AS tr
        FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, {_trailing_sql('avg', 'tr', 14)} AS atr_14 FROM t
""")


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of volume signed by the direction of the close."""
    return I.with_obv(_bars(spark, data_dir)).select("symbol", "date", "obv")


ON_BALANCE_VOLUME_SQL = with_bars("""
, s AS (
  SELECT symbol, date,
         coalesce(CASE WHEN close > lag(close) OVER w THEN volume
                       WHEN close < lag(close) OVER w THEN -volume END, 0) AS sv
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, CAST(sum(sv) OVER (PARTITION BY symbol ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS obv FROM s
""")


def price_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close 1, 2, 3 and 5 rows back and volume 1 and 3 rows back."""
    df = I.with_lags(_bars(spark, data_dir), "close", [1, 2, 3, 5])
    df = I.with_lags(df, "volume", [1, 3])
    return df.select("symbol", "date", "close_lag_1", "close_lag_2", "close_lag_3",
                     "close_lag_5", "volume_lag_1", "volume_lag_3")


PRICE_LAGS_SQL = with_bars("""
SELECT symbol, date, lag(close, 1) OVER w AS close_lag_1, lag(close, 2) OVER w AS close_lag_2,
       lag(close, 3) OVER w AS close_lag_3, lag(close, 5) OVER w AS close_lag_5,
       lag(volume, 1) OVER w AS volume_lag_1, lag(volume, 3) OVER w AS volume_lag_3
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
""")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close over the previous close, minus 1."""
    return I.with_daily_return(_bars(spark, data_dir)).select("symbol", "date", "daily_return")


_RET_SQL = ("CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END")

DAILY_RETURN_SQL = with_bars(f"""
SELECT symbol, date, {_RET_SQL} AS daily_return
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
""")


def return_volatility_20(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Trailing 20-row sample deviation of daily returns, not annualised."""
    return I.with_return_volatility(_bars(spark, data_dir), n).select(
        "symbol", "date", "return_volatility_20")


RETURN_VOLATILITY_20_SQL = with_bars(f"""
, r AS (SELECT symbol, date, {_RET_SQL} AS ret
        FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, {_trailing_sql('stddev_samp', 'ret', 20)} AS return_volatility_20 FROM r
""")


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """High minus low, and the signed close-minus-open move."""
    return I.with_price_ranges(_bars(spark, data_dir)).select(
        "symbol", "date", "high_low_range", "open_close_range")


PRICE_RANGES_SQL = with_bars(
    "SELECT symbol, date, high - low AS high_low_range, close - open AS open_close_range "
    "FROM bars")


def ema_close(spark: SparkSession, data_dir: str, span: int = 12) -> DataFrame:
    """EMA of the forward-filled close, seeded with the first close."""
    return I.with_ema(_bars(spark, data_dir).select("symbol", "date", "close"), span).select(
        "symbol", "date", "ema")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, signal and histogram per symbol (spans 12, 26 and 9)."""
    return I.with_macd(_bars(spark, data_dir).select("symbol", "date", "close"),
                       slope=False).select("symbol", "date", "macd", "macd_signal", "macd_hist")


def macd_hist_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """First difference of the MACD histogram per symbol."""
    return I.with_macd(_bars(spark, data_dir).select("symbol", "date", "close")).select(
        "symbol", "date", "macd_hist_slope")


def macd_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD with SMA-seeded averages, the optional indicator library's definition."""
    return I.with_macd_seeded(_bars(spark, data_dir).select("symbol", "date", "close")).select(
        "symbol", "date", "macd", "macd_signal", "macd_hist")


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder RSI and ATR, population-deviation bands and OBV seeded with the first volume."""
    return I.with_smoothed_indicators(_bars(spark, data_dir)).select(
        "symbol", "date", "rsi_wilder", "atr_wilder", "bb_upper_pop", "bb_lower_pop",
        "obv_seeded")


def forward_fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing prices and volume replaced by the symbol's last known value."""
    return I.forward_fill(_bars(spark, data_dir), ["open", "high", "low", "close", "volume"])


FORWARD_FILL_PRICES_SQL = with_bars("""
SELECT symbol, date,
  last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
  last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
  last_value(volume IGNORE NULLS) OVER w AS volume
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")


def build_indicator_panel(spark: SparkSession, data_dir: str,
                          out_path: str | None = None) -> DataFrame:
    """The 27-column technical-indicator panel, one row per bar; writes the panel table."""
    from ..session import materialize
    return materialize(spark, panel(spark, data_dir), "panel", out_path)


def next_close_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row with the next row's close; rows without one are dropped."""
    p = bars(spark, data_dir).select("symbol", "date", "close")
    return I.next_value(p, "close", "next_close")


NEXT_CLOSE_LABEL_SQL = with_bars("""
SELECT symbol, date, close, next_close FROM (
  SELECT symbol, date, close, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS next_close
  FROM bars) t WHERE next_close IS NOT NULL
""")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week (Monday 0), month and year of every bar."""
    return bars(spark, data_dir).select(
        "symbol", "date", F.weekday("date").cast("int").alias("day_of_week"),
        F.month("date").cast("int").alias("month"), F.year("date").cast("int").alias("year"))


CALENDAR_FEATURES_SQL = with_bars("""
SELECT symbol, date, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year FROM bars
""")


def log_volume_obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """log(1 + volume) and log(1 + |obv|) on unscaled values."""
    p = I.with_obv(_bars(spark, data_dir))
    return p.select("symbol", "date", log1p_safe("volume").alias("log_volume"),
                    log1p_safe(F.abs(F.col("obv"))).alias("log_abs_obv"))


def clip_returns(spark: SparkSession, data_dir: str, lo: float = -0.3,
                 hi: float = 0.3) -> DataFrame:
    """Daily returns clamped to [lo, hi]; NULL stays NULL."""
    p = I.with_daily_return(_bars(spark, data_dir))
    return p.select("symbol", "date", clip("daily_return", lo, hi).alias("daily_return_clipped"))


CLIP_RETURNS_SQL = with_bars(f"""
SELECT symbol, date, CASE WHEN r < -0.3 THEN -0.3 WHEN r > 0.3 THEN 0.3 ELSE r END
       AS daily_return_clipped
FROM (SELECT symbol, date, {_RET_SQL} AS r
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)) t
""")


def trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the MACD histogram rose from the previous row, else 0."""
    p = macd_hist_slope(spark, data_dir)
    return p.select("symbol", "date",
                    F.when(F.col("macd_hist_slope") > 0, 1).otherwise(0).cast("int")
                    .alias("trend"))


def rsi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the 14-row RSI within each symbol; missing changes are 0."""
    p = I.with_rsi(_bars(spark, data_dir))
    return I.with_diff(p, "rsi_14", "rsi_change", fill=0.0).select(
        "symbol", "date", "rsi_change")


def price_band_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: close, its 20-row mean and a one-deviation band."""
    b = I.with_bollinger(_bars(spark, data_dir), "close", 20, 1.0, prefix="band")
    return b.select("symbol", "date", "close", F.col("band_middle").alias("band_mid"),
                    "band_upper", "band_lower")


PRICE_BAND_VIEW_SQL = with_bars(f"""
SELECT symbol, date, close, m AS band_mid, m + s AS band_upper, m - s AS band_lower FROM (
  SELECT symbol, date, close, {_trailing_sql('avg', 'close', 20)} AS m,
         {_trailing_sql('stddev_samp', 'close', 20)} AS s FROM bars) t
""")


def macd_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: close with MACD line, signal and histogram per bar."""
    return I.with_macd(_bars(spark, data_dir).select("symbol", "date", "close"),
                       slope=False).select("symbol", "date", "close", "macd",
                                           "macd_signal", "macd_hist")


def chart_rolling_stats(spark: SparkSession, data_dir: str, symbol: str = "ZXI") -> DataFrame:
    """Chart data for one symbol: close, 20-row mean, one-deviation band, return volatility."""
    b = slice_bars(_bars(spark, data_dir), symbol=symbol)
    b = I.with_bollinger(b, "close", 20, 1.0, prefix="band")
    b = I.with_return_volatility(b, 20)
    return b.select("date", "close", F.col("band_middle").alias("rolling_mean"),
                    "band_upper", "band_lower", "return_volatility_20")


CHART_ROLLING_STATS_SQL = with_bars(f"""
, one AS (SELECT * FROM bars WHERE symbol = 'ZXI'),
r AS (SELECT symbol, date, close, {_RET_SQL} AS ret
      FROM one WINDOW w AS (PARTITION BY symbol ORDER BY date)),
s AS (SELECT date, close, {_trailing_sql('avg', 'close', 20)} AS m,
             {_trailing_sql('stddev_samp', 'close', 20)} AS sd,
             {_trailing_sql('stddev_samp', 'ret', 20)} AS rv FROM r)
SELECT date, close, m AS rolling_mean, m + sd AS band_upper, m - sd AS band_lower,
       rv AS return_volatility_20 FROM s
""")


def slice_series(spark: SparkSession, data_dir: str, symbol: str = "ZXI",
                 start: str | None = "2021-01-01", end: str | None = None) -> DataFrame:
    """Bars of one symbol within an inclusive date range."""
    return slice_bars(_bars(spark, data_dir), symbol=symbol, start=start, end=end)


SLICE_SERIES_SQL = with_bars("""
SELECT symbol, date, open, high, low, close, volume FROM bars
WHERE symbol = 'ZXI' AND date >= DATE '2021-01-01'
""")


def distinct_symbols(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n symbols by name with their bar counts."""
    return first_keys(bars(spark, data_dir), n)


DISTINCT_SYMBOLS_SQL = with_bars("""
SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS position, symbol, bar_rows
FROM (SELECT symbol, count(*) AS bar_rows FROM bars GROUP BY symbol ORDER BY symbol LIMIT 5) t
""")


LOG_VOLUME_OBV_SQL = f"""
SELECT symbol, date, CASE WHEN volume > -1 THEN ln(1 + volume) END AS log_volume,
       ln(1 + abs(obv)) AS log_abs_obv
FROM ({PANEL_WITHOUT_RECURRENCES_SQL}) p
"""

RSI_CHANGE_SQL = f"""
SELECT symbol, date,
       coalesce(rsi_14 - lag(rsi_14) OVER (PARTITION BY symbol ORDER BY date), 0.0) AS rsi_change
FROM ({PANEL_WITHOUT_RECURRENCES_SQL}) p
"""


EMA_CLOSE_SQL = with_bars(f"""
, f AS (SELECT symbol, date, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol
               ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xf FROM bars)
SELECT symbol, date, {_ema_sql('xf', 12)} AS ema
FROM f WINDOW hist AS (PARTITION BY symbol ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

BUILD_INDICATOR_PANEL_SQL = PANEL_SQL
MACD_SQL = f"SELECT symbol, date, macd, macd_signal, macd_hist FROM ({PANEL_SQL}) p"
MACD_VIEW_SQL = f"SELECT symbol, date, close, macd, macd_signal, macd_hist FROM ({PANEL_SQL}) p"
MACD_HIST_SLOPE_SQL = f"SELECT symbol, date, macd_hist_slope FROM ({PANEL_SQL}) p"
TREND_DIRECTION_SQL = (f"SELECT symbol, date, CAST(CASE WHEN macd_hist_slope > 0 THEN 1 ELSE 0 "
                       f"END AS INTEGER) AS trend FROM ({PANEL_SQL}) p")
