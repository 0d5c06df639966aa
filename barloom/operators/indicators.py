"""Technical indicators over keyed daily series.

Every indicator treats each key as its own series ordered by ``ts``, and
windows count rows, not calendar days. Window indicators are built-in window
expressions over one ``Window.partitionBy(key).orderBy(ts)`` spec, so a whole
panel plans a single exchange on the key. The exponential recurrences (EMA,
MACD, Wilder smoothing) are not window aggregates; they run in one grouped
Arrow pass per key on the same partitioning, so no second exchange is added.

A key's bar series is bounded by the calendar (one row per day at most), so a
grouped pass never holds more than a few thousand rows, whatever the table size.

Warm-up rule: a trailing n-row statistic is NULL unless the row has at least
n-1 earlier rows and all n inputs are non-NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import PANEL_COLUMNS


def series_window(key: str = "symbol", ts: str = "date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(ts)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(1 - n, 0)


def _full(x: Column, n: int, stat: Column, w: WindowSpec) -> Column:
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, stat.over(frame))


def sma_expr(col: str, n: int, w: WindowSpec) -> Column:
    x = F.col(col)
    return _full(x, n, F.avg(x), w)


def rolling_std_expr(col: str, n: int, w: WindowSpec, population: bool = False) -> Column:
    x = F.col(col)
    stat = F.stddev_pop(x) if population else F.stddev_samp(x)
    return _full(x, n, stat, w)


def prev_expr(col: str, w: WindowSpec, k: int = 1) -> Column:
    return F.lag(F.col(col), k).over(w)


def is_first_row(w: WindowSpec) -> Column:
    return F.lag(F.lit(1), 1).over(w).isNull()


def true_range_expr(w: WindowSpec) -> Column:
    """Largest of high-low and the gaps to the previous close, ignoring NULL terms."""
    prev = prev_expr("close", w)
    return F.greatest(F.col("high") - F.col("low"),
                      F.abs(F.col("high") - prev), F.abs(F.col("low") - prev))


def signed_volume_expr(w: WindowSpec) -> Column:
    """+volume on an up close, -volume on a down close, 0 otherwise (first row, flat, NULL)."""
    prev = prev_expr("close", w)
    close, vol = F.col("close"), F.col("volume").cast("long")
    signed = F.when(close > prev, vol).when(close < prev, -vol)
    return F.coalesce(signed, F.lit(0).cast("long"))


def daily_return_expr(w: WindowSpec, col: str = "close") -> Column:
    """x / previous x - 1; NULL on the first row, for NULLs and a zero previous value."""
    return F.try_divide(F.col(col), prev_expr(col, w)) - F.lit(1.0)


def with_sma(df: DataFrame, col: str = "close", n: int = 20, out: str = "sma_20",
             key: str = "symbol", ts: str = "date") -> DataFrame:
    return df.withColumn(out, sma_expr(col, n, series_window(key, ts)))


def with_rolling_std(df: DataFrame, col: str = "close", n: int = 20,
                     out: str = "volatility_20", key: str = "symbol",
                     ts: str = "date") -> DataFrame:
    return df.withColumn(out, rolling_std_expr(col, n, series_window(key, ts)))


def with_bollinger(df: DataFrame, col: str = "close", n: int = 20, k: float = 2.0,
                   prefix: str = "bb", key: str = "symbol", ts: str = "date") -> DataFrame:
    """Middle band (SMA) and bands k sample deviations above and below it."""
    w = series_window(key, ts)
    mid, sd = sma_expr(col, n, w), rolling_std_expr(col, n, w)
    return (df.withColumn(f"{prefix}_middle", mid).withColumn("_bb_sd", sd)
            .withColumn(f"{prefix}_upper", F.col(f"{prefix}_middle") + F.lit(k) * F.col("_bb_sd"))
            .withColumn(f"{prefix}_lower", F.col(f"{prefix}_middle") - F.lit(k) * F.col("_bb_sd"))
            .drop("_bb_sd"))


def with_rsi(df: DataFrame, col: str = "close", n: int = 14, out: str = "rsi_14",
             key: str = "symbol", ts: str = "date") -> DataFrame:
    """RSI from simple n-row means of gains and losses.

    The first row's change counts as 0, so a complete series has n-1 leading
    NULLs. Only losses of 0 give 100; no gains and no losses give NULL.
    """
    w = series_window(key, ts)
    x = F.col(col)
    delta = F.when(is_first_row(w), F.when(x.isNotNull(), F.lit(0.0))).otherwise(
        x - prev_expr(col, w))
    d = F.col("_rsi_delta")
    gain = F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0))
    loss = F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0))
    g, l_ = _full(d, n, F.avg(gain), w), _full(d, n, F.avg(loss), w)
    return (df.withColumn("_rsi_delta", delta)
            .withColumn(out, F.try_divide(F.lit(100.0) * g, g + l_))
            .drop("_rsi_delta"))


def with_true_range(df: DataFrame, out: str = "true_range", key: str = "symbol",
                    ts: str = "date") -> DataFrame:
    return df.withColumn(out, true_range_expr(series_window(key, ts)))


def with_atr(df: DataFrame, n: int = 14, out: str = "atr_14", key: str = "symbol",
             ts: str = "date") -> DataFrame:
    """Simple n-row mean of the true range."""
    w = series_window(key, ts)
    return (df.withColumn("_tr", true_range_expr(w))
            .withColumn(out, sma_expr("_tr", n, w)).drop("_tr"))


def with_obv(df: DataFrame, out: str = "obv", key: str = "symbol",
             ts: str = "date") -> DataFrame:
    """Running sum of volume signed by the direction of the close; never NULL."""
    w = series_window(key, ts)
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (df.withColumn("_sv", signed_volume_expr(w))
            .withColumn(out, F.sum("_sv").over(cum).cast("long")).drop("_sv"))


def with_lags(df: DataFrame, col: str, offsets: Sequence[int], prefix: str | None = None,
              key: str = "symbol", ts: str = "date") -> DataFrame:
    w = series_window(key, ts)
    name = prefix or f"{col}_lag"
    return df.withColumns({f"{name}_{k}": prev_expr(col, w, k) for k in offsets})


def with_daily_return(df: DataFrame, col: str = "close", out: str = "daily_return",
                      key: str = "symbol", ts: str = "date") -> DataFrame:
    return df.withColumn(out, daily_return_expr(series_window(key, ts), col))


def with_diff(df: DataFrame, col: str, out: str, fill: float | None = None,
              key: str = "symbol", ts: str = "date") -> DataFrame:
    """First difference within the key; optionally fill missing changes."""
    d = F.col(col) - prev_expr(col, series_window(key, ts))
    if fill is not None:
        d = F.coalesce(d, F.lit(float(fill)))
    return df.withColumn(out, d)


def with_return_volatility(df: DataFrame, n: int = 20, out: str = "return_volatility_20",
                           col: str = "close", key: str = "symbol",
                           ts: str = "date") -> DataFrame:
    """Sample deviation of the n latest daily returns (not annualised)."""
    w = series_window(key, ts)
    return (df.withColumn("_ret", daily_return_expr(w, col))
            .withColumn(out, rolling_std_expr("_ret", n, w)).drop("_ret"))


def with_price_ranges(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "high_low_range": F.col("high") - F.col("low"),
        "open_close_range": F.col("close") - F.col("open"),
    })


def forward_fill(df: DataFrame, cols: Sequence[str], key: str = "symbol",
                 ts: str = "date") -> DataFrame:
    """Replace NULLs by the last earlier non-NULL value of the key; leading gaps stay."""
    cum = series_window(key, ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(cum) for c in cols})


def next_value(df: DataFrame, col: str = "close", out: str = "next_close",
               key: str = "symbol", ts: str = "date") -> DataFrame:
    """Label each row with the next row's value; rows without one are dropped."""
    w = series_window(key, ts)
    return df.withColumn(out, F.lead(F.col(col), 1).over(w)).where(F.col(out).isNotNull())


# ---------------------------------------------------------------------------
# Recurrences: one grouped Arrow pass per key.

def _ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """e[first] = x[first], e[t] = (1-alpha)*e[t-1] + alpha*x[t]; NaN before the first value."""
    import pandas as pd
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _ffill(values: np.ndarray) -> np.ndarray:
    import pandas as pd
    return pd.Series(values).ffill().to_numpy()


def _wilder(values: np.ndarray, n: int, first: int) -> np.ndarray:
    """Wilder smoothing: seed at index ``first + n - 1`` with the mean of ``values[first:first+n]``."""
    out = np.full(len(values), np.nan)
    seed_at = first + n - 1
    if seed_at >= len(values):
        return out
    window = values[first:seed_at + 1]
    if np.isnan(window).any():
        return out
    out[seed_at] = window.mean()
    rest = values[seed_at + 1:]
    if len(rest):
        seq = np.concatenate([[out[seed_at]], rest])
        out[seed_at:] = _ema(seq, 1.0 / n)
    return out


def _sma_seeded_ema(values: np.ndarray, span: int, first: int) -> np.ndarray:
    """EMA seeded with the simple mean of the first ``span`` values from ``first``."""
    out = np.full(len(values), np.nan)
    seed_at = first + span - 1
    if first < 0 or seed_at >= len(values):
        return out
    out[seed_at] = values[first:seed_at + 1].mean()
    rest = values[seed_at + 1:]
    if len(rest):
        out[seed_at:] = _ema(np.concatenate([[out[seed_at]], rest]), 2.0 / (span + 1))
    return out


def _as_float(table, name: str) -> np.ndarray:
    return table.column(name).to_numpy(zero_copy_only=False).astype("float64")


def _grouped_arrow(df: DataFrame, key: str, ts: str, new_fields: list[T.StructField],
                   compute) -> DataFrame:
    """Apply ``compute(sorted_table) -> {name: ndarray}`` to each key's rows."""
    import pyarrow as pa

    out_schema = T.StructType(list(df.schema.fields) + new_fields)
    kinds = {f.name: f.dataType for f in new_fields}

    def run(table):
        table = table.sort_by(ts)
        cols = compute(table)
        for name, values in cols.items():
            if isinstance(kinds[name], T.LongType):
                arr = pa.array(values, type=pa.float64(), from_pandas=True)
                arr = arr.cast(pa.int64(), safe=False)
            else:
                arr = pa.array(values, type=pa.float64(), from_pandas=True)
            table = table.append_column(name, arr)
        return table

    return df.groupBy(key).applyInArrow(run, out_schema)


def with_ema(df: DataFrame, span: int = 12, col: str = "close", out: str = "ema",
             key: str = "symbol", ts: str = "date") -> DataFrame:
    """EMA of the forward-filled column, seeded with its first value, no warm-up NULLs."""
    alpha = 2.0 / (span + 1)

    def compute(table):
        return {out: _ema(_ffill(_as_float(table, col)), alpha)}

    return _grouped_arrow(df, key, ts, [T.StructField(out, T.DoubleType())], compute)


def with_macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
              col: str = "close", slope: bool = True, key: str = "symbol",
              ts: str = "date") -> DataFrame:
    """MACD line, signal and histogram (and the histogram's first difference).

    EMAs of the forward-filled close, each seeded with its first value, so all
    three start at 0 and are NULL only before the first close.
    """
    def compute(table):
        x = _ffill(_as_float(table, col))
        line = _ema(x, 2.0 / (fast + 1)) - _ema(x, 2.0 / (slow + 1))
        sig = _ema(line, 2.0 / (signal + 1))
        hist = line - sig
        cols = {"macd": line, "macd_signal": sig, "macd_hist": hist}
        if slope:
            d = np.full(len(hist), np.nan)
            d[1:] = hist[1:] - hist[:-1]
            cols["macd_hist_slope"] = d
        return cols

    names = ["macd", "macd_signal", "macd_hist"] + (["macd_hist_slope"] if slope else [])
    return _grouped_arrow(df, key, ts, [T.StructField(n, T.DoubleType()) for n in names],
                          compute)


def with_macd_seeded(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
                     col: str = "close", key: str = "symbol", ts: str = "date") -> DataFrame:
    """MACD with every average seeded by a simple mean, the optional library's form.

    Both price EMAs start where the slow one can (row ``slow - 1`` of the
    forward-filled close), the signal is seeded with the mean of the first
    ``signal`` MACD values, so signal and histogram have ``slow + signal - 2``
    leading NULLs (33 with the defaults).
    """
    def compute(table):
        x = _ffill(_as_float(table, col))
        valid = np.flatnonzero(~np.isnan(x))
        n = len(x)
        line = np.full(n, np.nan)
        sig = np.full(n, np.nan)
        if len(valid):
            first = int(valid[0])
            ef = _sma_seeded_ema(x, fast, first + slow - fast)
            es = _sma_seeded_ema(x, slow, first)
            line = ef - es
            start = first + slow - 1
            if start < n:
                sig = _sma_seeded_ema(line, signal, start)
        return {"macd": line, "macd_signal": sig, "macd_hist": line - sig}

    return _grouped_arrow(df, key, ts,
                          [T.StructField(n, T.DoubleType())
                           for n in ("macd", "macd_signal", "macd_hist")], compute)


def with_smoothed_indicators(df: DataFrame, n: int = 14, band_n: int = 20,
                             band_k: float = 2.0, key: str = "symbol",
                             ts: str = "date") -> DataFrame:
    """The optional smoothed definitions: Wilder RSI and ATR, population bands, seeded OBV.

    Prices and volume are forward-filled first; each key's series starts at its
    first complete bar, and rows before it are NULL.
    """
    def compute(table):
        o, h, lo, c, v = (_ffill(_as_float(table, name))
                          for name in ("open", "high", "low", "close", "volume"))
        size = len(c)
        complete = ~(np.isnan(o) | np.isnan(h) | np.isnan(lo) | np.isnan(c) | np.isnan(v))
        idx = np.flatnonzero(complete)
        res = {name: np.full(size, np.nan) for name in
               ("rsi_wilder", "atr_wilder", "bb_upper_pop", "bb_lower_pop", "obv_seeded")}
        if not len(idx):
            return res
        s = int(idx[0])
        change = np.full(size, np.nan)
        change[s + 1:] = c[s + 1:] - c[s:-1]
        gain = np.where(change > 0, change, 0.0)
        loss = np.where(change < 0, -change, 0.0)
        gain[np.isnan(change)] = np.nan
        loss[np.isnan(change)] = np.nan
        g = _wilder(gain, n, s + 1)
        l_ = _wilder(loss, n, s + 1)
        with np.errstate(invalid="ignore", divide="ignore"):
            rsi = np.where(g + l_ > 0, 100.0 * g / (g + l_), np.nan)
        rsi[np.isnan(g)] = np.nan
        tr = np.full(size, np.nan)
        prev = np.full(size, np.nan)
        prev[s + 1:] = c[s:-1]
        tr[s + 1:] = np.nanmax(np.vstack([h - lo, np.abs(h - prev), np.abs(lo - prev)]),
                               axis=0)[s + 1:]
        atr = _wilder(tr, n, s + 1)
        upper = np.full(size, np.nan)
        lower = np.full(size, np.nan)
        if size - s >= band_n:
            from numpy.lib.stride_tricks import sliding_window_view
            win = sliding_window_view(c[s:], band_n)
            mean, sd = win.mean(axis=1), win.std(axis=1)
            upper[s + band_n - 1:] = mean + band_k * sd
            lower[s + band_n - 1:] = mean - band_k * sd
        step = np.zeros(size)
        step[s + 1:] = np.sign(c[s + 1:] - c[s:-1]) * v[s + 1:]
        obv = np.full(size, np.nan)
        obv[s:] = v[s] + np.cumsum(step[s:])
        res.update(rsi_wilder=rsi, atr_wilder=atr, bb_upper_pop=upper,
                   bb_lower_pop=lower, obv_seeded=obv)
        return res

    fields = [T.StructField(nm, T.DoubleType()) for nm in
              ("rsi_wilder", "atr_wilder", "bb_upper_pop", "bb_lower_pop")]
    fields.append(T.StructField("obv_seeded", T.LongType()))
    return _grouped_arrow(df, key, ts, fields, compute)


# ---------------------------------------------------------------------------
# The indicator panel.

def add_indicators(bars: DataFrame, key: str = "symbol", ts: str = "date") -> DataFrame:
    """The 27-column technical-indicator panel, one row per bar.

    Window columns first (one exchange on the key, one sort), then the MACD
    recurrences in a grouped pass over the same partitioning.
    """
    w = series_window(key, ts)
    base = bars.select(key, ts, "open", "high", "low", "close", "volume")
    prev_close = prev_expr("close", w)
    x = F.col("close")
    delta = F.when(is_first_row(w), F.when(x.isNotNull(), F.lit(0.0))).otherwise(x - prev_close)
    step1 = base.withColumns({
        "_delta": delta,
        "_tr": true_range_expr(w),
        "_sv": signed_volume_expr(w),
        "sma_20": sma_expr("close", 20, w),
        "volatility_20": rolling_std_expr("close", 20, w),
        "close_lag_1": prev_expr("close", w, 1),
        "close_lag_2": prev_expr("close", w, 2),
        "close_lag_3": prev_expr("close", w, 3),
        "close_lag_5": prev_expr("close", w, 5),
        "volume_lag_1": prev_expr("volume", w, 1),
        "volume_lag_3": prev_expr("volume", w, 3),
        "daily_return": daily_return_expr(w),
        "high_low_range": F.col("high") - F.col("low"),
        "open_close_range": F.col("close") - F.col("open"),
    })
    d = F.col("_delta")
    gain = F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0))
    loss = F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0))
    g, l_ = _full(d, 14, F.avg(gain), w), _full(d, 14, F.avg(loss), w)
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step2 = step1.withColumns({
        "rsi_14": F.try_divide(F.lit(100.0) * g, g + l_),
        "atr_14": sma_expr("_tr", 14, w),
        "obv": F.sum("_sv").over(cum).cast("long"),
        "bb_upper": F.col("sma_20") + F.lit(2.0) * F.col("volatility_20"),
        "bb_lower": F.col("sma_20") - F.lit(2.0) * F.col("volatility_20"),
    }).drop("_delta", "_tr", "_sv")
    panel = with_macd(step2, key=key, ts=ts)
    return panel.select(*PANEL_COLUMNS)
