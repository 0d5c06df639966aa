"""Exploratory profile queries over the indicator panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile as P
from ..operators.bars import symbol_sectors
from ..operators.indicators import (with_bollinger, with_daily_return, with_return_volatility,
                                    with_rolling_std, with_rsi)
from ..schema import PANEL_COLUMNS, PANEL_NUMERIC
from ..session import materialize, scratch_path
from ..sources.files import write_table
from ..sources.tables import read_constituents
from .common import PANEL_SQL, PANEL_WITHOUT_RECURRENCES_SQL, bars, correlation_sql, panel

_PANEL = f"WITH p AS ({PANEL_WITHOUT_RECURRENCES_SQL})\n"


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row shape of the panel: rows, columns, symbols and date range."""
    return P.dataset_summary(bars(spark, data_dir), len(PANEL_COLUMNS))  # a panel row per bar


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per panel column, only columns that have some."""
    return P.null_counts(panel(spark, data_dir), PANEL_COLUMNS)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric column."""
    return P.describe(materialize(spark, panel(spark, data_dir), "panel"), PANEL_NUMERIC)


def symbol_close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: non-NULL closes, their mean, sample std, min and max."""
    return P.group_stats(bars(spark, data_dir), "close", "symbol", "close")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every pair of numeric panel columns over all symbols."""
    return P.correlation_pairs(panel(spark, data_dir), PANEL_NUMERIC).select(
        "col_a", "col_b", "n_pairs", "r")


def correlation_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every pair of numeric panel columns within each symbol."""
    return P.correlation_pairs(panel(spark, data_dir), PANEL_NUMERIC, ["symbol"]).select(
        "symbol", "col_a", "col_b", "n_pairs", "r")


def top_correlations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most positive and five most negative column correlations."""
    pairs = materialize(
        spark, P.correlation_pairs(panel(spark, data_dir), PANEL_NUMERIC), "correlations")
    return P.top_correlations(pairs, k)


def return_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Daily returns over all symbols in 100 equal-width bins."""
    return P.histogram(materialize(
        spark, with_daily_return(bars(spark, data_dir).select("symbol", "date", "close"))
        .select("daily_return"), "returns"), "daily_return", bins)


def rsi_histogram_by_symbol(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """RSI per symbol in 20 equal-width bins over the symbol's own range."""
    return P.histogram(materialize(
        spark, with_rsi(bars(spark, data_dir).select("symbol", "date", "close"))
        .select("symbol", "rsi_14"), "rsi"), "rsi_14", bins, ["symbol"])


def indicator_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of RSI, MACD and ATR over the whole panel."""
    cols = ["rsi_14", "macd", "atr_14"]
    return P.box_stats(materialize(
        spark, panel(spark, data_dir).select(*cols), "panel"), cols)


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 20-row price volatility per symbol, ranked from the calmest."""
    vol = with_rolling_std(bars(spark, data_dir).select("symbol", "date", "close"))
    return P.mean_ranking(vol, "volatility_20", "symbol", "mean_volatility")


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, RSI and volatility per sector of the membership lists; NULL for symbols without one."""
    rows = with_rolling_std(with_rsi(with_daily_return(
        bars(spark, data_dir).select("symbol", "date", "close"))))
    found = rows.join(symbol_sectors(read_constituents(spark, data_dir)), "symbol", "left")
    return found.groupBy("sector").agg(
        F.count_distinct("symbol").alias("n_symbols"), F.count("*").alias("n_rows"),
        F.avg("daily_return").alias("mean_return"), F.stddev_samp("daily_return").alias("std_return"),
        F.avg("rsi_14").alias("mean_rsi"), F.avg("volatility_20").alias("mean_volatility"))


SECTOR_SUMMARY_SQL = _PANEL + """
, s AS (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
               arg_min(regexp_replace(sector, '^\\s+|\\s+$', '', 'g'), entry_id) AS sector
        FROM constituents WHERE regexp_replace(sector, '^\\s+|\\s+$', '', 'g') <> '' AND symbol IS NOT NULL
        GROUP BY 1)
SELECT sector, count(DISTINCT p.symbol) AS n_symbols, count(*) AS n_rows, avg(daily_return) AS mean_return,
       stddev_samp(daily_return) AS std_return, avg(rsi_14) AS mean_rsi, avg(volatility_20) AS mean_volatility
FROM p LEFT JOIN s ON p.symbol = s.symbol GROUP BY sector
"""


def approx_panel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every numeric panel column."""
    return P.approx_quantiles(panel(spark, data_dir), PANEL_NUMERIC)


def eda_profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole exploratory profile in one run: every summary table and chart table.

    The panel is built and stored once, and each part reads only its own columns;
    each part is written under ``out_dir`` (a new folder in the work folder by
    default). Returns an index of the parts with their row counts and paths.
    """
    root = out_dir or scratch_path(spark, "eda_profile")
    p = materialize(spark, panel(spark, data_dir), "panel")
    pairs = materialize(spark, P.correlation_pairs(p, PANEL_NUMERIC), "correlations")
    described = materialize(spark, P.describe(p, PANEL_NUMERIC), "described")
    bands = with_bollinger(p.select("symbol", "date", "close"), "close", 20, 1.0, prefix="band")
    parts = {
        "dataset_summary": P.dataset_summary(p),
        "null_counts": P.null_counts(p, PANEL_COLUMNS),
        "describe_columns": described,
        "symbol_close_stats": P.group_stats(p, "close"),
        "correlation_matrix": pairs.select("col_a", "col_b", "n_pairs", "r"),
        "correlation_by_symbol": P.correlation_pairs(p, PANEL_NUMERIC, ["symbol"]).select(
            "symbol", "col_a", "col_b", "n_pairs", "r"),
        "top_correlations": P.top_correlations(pairs, 5),
        "return_histogram": P.histogram(p, "daily_return", 100),
        "rsi_histogram_by_symbol": P.histogram(p, "rsi_14", 20, ["symbol"]),
        "indicator_box_stats": P.box_stats(p, ["rsi_14", "macd", "atr_14"], described=described),
        "volatility_ranking": P.mean_ranking(p, "volatility_20"),
        "price_band_view": bands.select("symbol", "date", "close",
                                        F.col("band_middle").alias("band_mid"),
                                        "band_upper", "band_lower"),
        "macd_view": p.select("symbol", "date", "close", "macd", "macd_signal", "macd_hist"),
        "return_volatility": with_return_volatility(p.select("symbol", "date", "close")),
        "first_symbols": P.first_keys(p, 5),
    }
    rows = []
    for name, df in parts.items():
        path = f"{root}/{name}"
        write_table(df, path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "part string, rows long, path string")


DATASET_SUMMARY_SQL = _PANEL + """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(27 AS INTEGER) AS n_columns,
       CAST(count(DISTINCT symbol) AS BIGINT) AS n_symbols, min(date) AS first_date,
       max(date) AS last_date
FROM p
"""


def _null_count(col: str, cond: str | None = None) -> str:
    where = cond or f"{col} IS NULL"
    return f"SELECT '{col}' AS \"column\", CAST(count(*) FILTER (WHERE {where}) AS BIGINT) AS null_count FROM p"


_RECURRENT = {"macd": "NOT has_macd", "macd_signal": "NOT has_macd", "macd_hist": "NOT has_macd",
              "macd_hist_slope": "NOT has_slope"}

NULL_COUNTS_SQL = _PANEL + "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    _null_count(c, _RECURRENT.get(c)) for c in PANEL_COLUMNS) + "\n) t WHERE null_count > 0"

SYMBOL_CLOSE_STATS_SQL = _PANEL + """
SELECT symbol, CAST(count(close) AS BIGINT) AS n_close, avg(close) AS close_mean,
       stddev_samp(close) AS close_std, min(close) AS close_min, max(close) AS close_max
FROM p GROUP BY symbol
"""

VOLATILITY_RANKING_SQL = _PANEL + """
SELECT symbol, mean_volatility,
       CAST(row_number() OVER (ORDER BY mean_volatility, symbol) AS INTEGER) AS rank
FROM (SELECT symbol, avg(volatility_20) AS mean_volatility FROM p GROUP BY symbol) t
WHERE mean_volatility IS NOT NULL
"""


def _histogram_sql(col: str, bins: int, by: str | None) -> str:
    keys = f"{by}, " if by else ""
    on = f"b.{by} = v.{by} AND " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return _PANEL + f"""
, v AS (SELECT {keys}{col} AS x FROM p WHERE {col} IS NOT NULL),
b AS (SELECT {keys}min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins}.0 AS w FROM v {group}),
binned AS (
  SELECT {('v.' + by + ', ') if by else ''}CAST(CASE WHEN w = 0 THEN 0
         ELSE least(floor((x - lo) / w), {bins - 1}) END AS INTEGER) AS bin
  FROM v JOIN b ON {on}TRUE),
counts AS (SELECT {keys}bin, count(*) AS n FROM binned GROUP BY {keys}bin),
grid AS (SELECT {keys}lo, w, CAST(unnest(range(0, {bins})) AS INTEGER) AS bin FROM b)
SELECT {('g.' + by + ', ') if by else ''}g.bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON {('c.' + by + ' = g.' + by + ' AND ') if by else ''}c.bin = g.bin
"""


RETURN_HISTOGRAM_SQL = _histogram_sql("daily_return", 100, None)
RSI_HISTOGRAM_BY_SYMBOL_SQL = _histogram_sql("rsi_14", 20, "symbol")



def _describe_sql(col: str, i: int) -> str:
    x = f"CAST({col} AS DOUBLE)"
    return (f"SELECT '{col}' AS \"column\", {i} AS position, CAST(count({x}) AS BIGINT) AS n, "
            f"avg({x}) AS mean, CASE WHEN count({x}) >= 2 THEN stddev_samp({x}) END AS std, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, "
            f"quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM p")


DESCRIBE_COLUMNS_SQL = (f"WITH p AS ({PANEL_SQL})\nSELECT \"column\", n, mean, std, min, p25, p50, "
                        "p75, max FROM (\n" + "\nUNION ALL\n".join(
                            _describe_sql(c, i) for i, c in enumerate(PANEL_NUMERIC))
                        + "\n) t")

CORRELATION_MATRIX_SQL = (f"SELECT col_a, col_b, n_pairs, r FROM "
                          f"({correlation_sql(PANEL_SQL, PANEL_NUMERIC)}) c")
CORRELATION_BY_SYMBOL_SQL = (f"SELECT symbol, col_a, col_b, n_pairs, r FROM "
                             f"({correlation_sql(PANEL_SQL, PANEL_NUMERIC, 'symbol')}) c")

TOP_CORRELATIONS_SQL = f"""
WITH c AS ({correlation_sql(PANEL_SQL, PANEL_NUMERIC)}),
hi AS (SELECT 'highest' AS direction, col_a, col_b, r,
              row_number() OVER (ORDER BY r DESC, pos_a, pos_b) AS rk
       FROM c WHERE r IS NOT NULL AND r < 1),
lo AS (SELECT 'lowest' AS direction, col_a, col_b, r,
              row_number() OVER (ORDER BY r ASC, pos_a, pos_b) AS rk
       FROM c WHERE r IS NOT NULL AND r > -1)
SELECT direction, CAST(rk AS INTEGER) AS rank, col_a, col_b, r
FROM (SELECT * FROM hi UNION ALL SELECT * FROM lo) t WHERE rk <= 5
"""


def _box_sql(col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    return f"""
SELECT '{col}' AS indicator, n, q1, median, q3, q3 - q1 AS iqr,
       (SELECT min({x}) FROM p WHERE {x} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max({x}) FROM p WHERE {x} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CASE WHEN n > 0 THEN (SELECT CAST(count(*) AS BIGINT) FROM p
            WHERE {x} < q1 - 1.5 * (q3 - q1) OR {x} > q3 + 1.5 * (q3 - q1)) END AS outliers
FROM (SELECT CAST(count({x}) AS BIGINT) AS n, quantile_cont({x}, 0.25) AS q1,
             quantile_cont({x}, 0.5) AS median, quantile_cont({x}, 0.75) AS q3 FROM p) s"""


INDICATOR_BOX_STATS_SQL = (f"WITH p AS ({PANEL_SQL})\n"
                           + "\nUNION ALL\n".join(_box_sql(c) for c in ["rsi_14", "macd", "atr_14"]))
