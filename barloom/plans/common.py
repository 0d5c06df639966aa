"""Shared inputs of the queries: the bar table and the indicator panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.bars import normalize_bars
from ..operators.indicators import add_indicators
from ..sources.tables import read_landing, read_table


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical bar table of the landing in ``data_dir``."""
    return normalize_bars(read_landing(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-column indicator panel over the bar table."""
    return add_indicators(bars(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Reference SQL (DuckDB) for the canonical bar table, shared by the reference
# SQL of the queries built on it. NaN is detected as "neither finite nor
# infinite", which holds for every NaN bit pattern.
LANDED_ROWS_SQL = """
SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
       CAST(timezone('America/New_York', date) AS DATE) AS date,
       CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
       CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
       CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
       CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
       volume, dividends, stock_splits, batch_id, fetched_at,
       symbol AS landed_symbol, date AS landed_ts
FROM bar_landing
"""

NORMALIZED_BARS_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits,
       batch_id, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
                               ORDER BY fetched_at, batch_id, landed_symbol, landed_ts) AS rn
  FROM ({LANDED_ROWS_SQL}) landed
  WHERE symbol <> ''
) ranked
WHERE rn = 1
"""


def with_bars(select_sql: str) -> str:
    """Reference SQL over a ``bars`` CTE holding the canonical bar table."""
    return f"WITH bars AS ({NORMALIZED_BARS_SQL})\n{select_sql}"


def _trail(stat: str, col: str, n: int) -> str:
    frame = (f"OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING "
             "AND CURRENT ROW)")
    return f"CASE WHEN count({col}) {frame} = {n} THEN {stat}({col}) {frame} END"


def _ema_sql(col: str, span: int) -> str:
    """Reference SQL of an EMA seeded with the first value: a fold over the row's history.

    Quadratic in the series length; meant for checking small inputs only.
    """
    a = f"(2.0 / {span + 1})"
    return (f"list_reduce(list_filter(list({col}) OVER hist, lambda v: v IS NOT NULL), "
            f"lambda acc, v: acc * (1 - {a}) + v * {a})")


def panel_sql(bars_sql: str) -> str:
    """Reference SQL of the 27-column panel over a bar table given as SQL."""
    base = PANEL_WITHOUT_RECURRENCES_SQL.replace(f"WITH bars AS ({NORMALIZED_BARS_SQL}),",
                                                 f"WITH bars AS ({bars_sql}),", 1)
    return f"""
WITH b AS ({base}),
f AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xf FROM b),
e AS (SELECT *, {_ema_sql('xf', 12)} - {_ema_sql('xf', 26)} AS macd
      FROM f WINDOW hist AS (PARTITION BY symbol ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (SELECT *, {_ema_sql('macd', 9)} AS macd_signal
      FROM e WINDOW hist AS (PARTITION BY symbol ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
h AS (SELECT *, macd - macd_signal AS macd_hist FROM s)
SELECT symbol, date, open, high, low, close, volume, sma_20, rsi_14, macd, macd_signal,
       macd_hist, bb_upper, bb_lower, atr_14, obv, close_lag_1, close_lag_2, close_lag_3,
       close_lag_5, volume_lag_1, volume_lag_3, daily_return, volatility_20, high_low_range,
       open_close_range,
       macd_hist - lag(macd_hist) OVER (PARTITION BY symbol ORDER BY date) AS macd_hist_slope
FROM h
"""


# Reference SQL for the panel columns that need no exponential recurrence, plus
# the NULL pattern of the recurrence columns: MACD, signal and histogram are NULL
# exactly on rows before the symbol's first close, and the histogram's slope also
# on the first row after them.
PANEL_WITHOUT_RECURRENCES_SQL = f"""
WITH bars AS ({NORMALIZED_BARS_SQL}),
s1 AS (
  SELECT symbol, date, open, high, low, close, volume,
    CASE WHEN lag(1) OVER w IS NULL THEN CASE WHEN close IS NOT NULL THEN 0.0 END
         ELSE close - lag(close) OVER w END AS delta,
    list_max([high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)]) AS tr,
    coalesce(CASE WHEN close > lag(close) OVER w THEN volume
                  WHEN close < lag(close) OVER w THEN -volume END, 0) AS sv,
    lag(close, 1) OVER w AS close_lag_1, lag(close, 2) OVER w AS close_lag_2,
    lag(close, 3) OVER w AS close_lag_3, lag(close, 5) OVER w AS close_lag_5,
    lag(volume, 1) OVER w AS volume_lag_1, lag(volume, 3) OVER w AS volume_lag_3,
    CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return,
    high - low AS high_low_range, close - open AS open_close_range,
    count(close) OVER (PARTITION BY symbol ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closes_so_far,
    count(close) OVER (PARTITION BY symbol ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closes_before
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)),
s2 AS (
  SELECT *,
    CASE WHEN delta > 0 THEN delta WHEN delta IS NOT NULL THEN 0.0 END AS gain,
    CASE WHEN delta < 0 THEN -delta WHEN delta IS NOT NULL THEN 0.0 END AS loss,
    {_trail('avg', 'close', 20)} AS sma_20,
    {_trail('stddev_samp', 'close', 20)} AS volatility_20,
    {_trail('avg', 'tr', 14)} AS atr_14,
    CAST(sum(sv) OVER (PARTITION BY symbol ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS obv
  FROM s1),
s3 AS (
  SELECT *,
    {_trail('avg', 'gain', 14).replace('count(gain)', 'count(delta)')} AS g14,
    {_trail('avg', 'loss', 14).replace('count(loss)', 'count(delta)')} AS l14
  FROM s2)
SELECT symbol, date, open, high, low, close, volume, sma_20,
  CASE WHEN g14 + l14 <> 0 THEN 100.0 * g14 / (g14 + l14) END AS rsi_14,
  closes_so_far > 0 AS has_macd, closes_before > 0 AS has_slope,
  sma_20 + 2 * volatility_20 AS bb_upper, sma_20 - 2 * volatility_20 AS bb_lower, atr_14, obv,
  close_lag_1, close_lag_2, close_lag_3, close_lag_5, volume_lag_1, volume_lag_3,
  daily_return, volatility_20, high_low_range, open_close_range
FROM s3
"""

# Panel rows whose 21 model features are all present (the recurrence columns by
# their NULL pattern), numbered per symbol in date order from 0.
COMPLETE_PANEL_ROWS_SQL = f"""
SELECT symbol, date, close,
       row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS idx
FROM ({PANEL_WITHOUT_RECURRENCES_SQL}) p
WHERE close IS NOT NULL AND sma_20 IS NOT NULL AND rsi_14 IS NOT NULL AND has_macd
  AND bb_upper IS NOT NULL AND bb_lower IS NOT NULL AND atr_14 IS NOT NULL AND obv IS NOT NULL
  AND close_lag_1 IS NOT NULL AND close_lag_2 IS NOT NULL AND close_lag_3 IS NOT NULL
  AND close_lag_5 IS NOT NULL AND volume_lag_1 IS NOT NULL AND volume_lag_3 IS NOT NULL
  AND daily_return IS NOT NULL AND volatility_20 IS NOT NULL AND high_low_range IS NOT NULL
  AND open_close_range IS NOT NULL AND has_slope
"""

# One row per sample (look-back 60, horizon 1): its index and label date.
SAMPLE_INDEX_SQL = f"""
SELECT symbol, idx - 60 AS sample_index, date AS label_date, close
FROM ({COMPLETE_PANEL_ROWS_SQL}) c WHERE idx >= 60
"""

# Reference SQL of the 27-column indicator panel.
PANEL_SQL = panel_sql(NORMALIZED_BARS_SQL)


def pair_list_sql(cols: list[str]) -> str:
    """A VALUES table of every column pair a < b with their positions."""
    rows = [f"('{a}', '{b}', {i}, {j})" for i, a in enumerate(cols)
            for j, b in enumerate(cols) if i < j]
    return "(VALUES " + ", ".join(rows) + ") AS pairs(col_a, col_b, pos_a, pos_b)"


def correlation_sql(panel: str, cols: list[str], by: str | None = None) -> str:
    """Reference SQL of pairwise-complete Pearson r for every column pair (a < b)."""
    key = f"{by}, " if by else ""
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    names = ", ".join(cols)
    keys = f"(SELECT DISTINCT {by} FROM src) k JOIN " if by else ""
    grid_on = " ON TRUE" if by else ""
    on_key = f"k.{by} = m.{by} AND " if by else ""
    sel_key = f"k.{by}, " if by else ""
    return f"""
WITH src AS (SELECT {key}row_number() OVER () AS rid, {casts} FROM ({panel}) p),
long AS (UNPIVOT src ON {names} INTO NAME col VALUE v),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(cols))}) AS t(col, i)),
lp AS (SELECT long.*, pos.i FROM long JOIN pos ON long.col = pos.col),
m AS (
  SELECT {('x.' + by + ', ') if by else ''}x.col AS col_a, y.col AS col_b, count(*) AS n,
         covar_pop(x.v, y.v) AS cxy, var_pop(x.v) AS vx, var_pop(y.v) AS vy,
         min(x.v) AS min_a, max(x.v) AS max_a, min(y.v) AS min_b, max(y.v) AS max_b
  FROM lp x JOIN lp y ON x.rid = y.rid AND x.i < y.i
  GROUP BY {('x.' + by + ', ') if by else ''}x.col, y.col)
SELECT {sel_key}pairs.col_a, pairs.col_b, CAST(coalesce(m.n, 0) AS BIGINT) AS n_pairs,
       CASE WHEN m.n >= 2 AND m.min_a < m.max_a AND m.min_b < m.max_b
            THEN greatest(-1.0, least(1.0, m.cxy / sqrt(m.vx * m.vy))) END AS r,
       pairs.pos_a, pairs.pos_b
FROM {keys}{pair_list_sql(cols)}{grid_on}
LEFT JOIN m ON {on_key}m.col_a = pairs.col_a AND m.col_b = pairs.col_b
"""
