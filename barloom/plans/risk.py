"""Risk queries over the bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import risk
from ..operators.bars import filter_universe, universe_symbols
from ..operators.profile import correlation_pairs
from ..session import materialize
from ..sources.tables import read_constituents
from .common import bars, with_bars
from .indicators import DAILY_RETURN_SQL, daily_return


def drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the maximum drawdown of the close with its start, trough and recovery."""
    return risk.drawdowns(bars(spark, data_dir))


DRAWDOWN_REPORT_SQL = with_bars("""
, b AS (SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak
        FROM bars WHERE close > 0),
t AS (SELECT *, close / peak - 1 AS fall FROM b
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY close / peak - 1, date) = 1)
SELECT s.symbol, t.fall AS max_drawdown,
       CASE WHEN fall < 0 THEN (SELECT max(date) FROM b WHERE b.symbol = t.symbol AND b.date < t.date
                                AND b.close = t.peak) END AS start_date,
       CASE WHEN fall < 0 THEN t.date END AS trough_date,
       CASE WHEN fall < 0 THEN (SELECT min(date) FROM b WHERE b.symbol = t.symbol AND b.date > t.date
                                AND b.close >= t.peak) END AS recovery_date
FROM (SELECT DISTINCT symbol FROM bars) s LEFT JOIN t ON s.symbol = t.symbol
""")


def rolling_beta(spark: SparkSession, data_dir: str, proxy: str = "ZXI") -> DataFrame:
    """Rolling 60-row beta of each symbol's daily returns against the index proxy's."""
    return risk.rolling_beta(materialize(spark, daily_return(spark, data_dir), "returns"), proxy)


ROLLING_BETA_SQL = f"""
WITH r AS ({DAILY_RETURN_SQL}),
j AS (SELECT r.*, i.daily_return AS index_return,
             r.daily_return IS NOT NULL AND i.daily_return IS NOT NULL AS paired
      FROM r LEFT JOIN r i ON i.symbol = 'ZXI' AND i.date = r.date)
SELECT symbol, date, daily_return, index_return,
       CASE WHEN paired AND count(*) OVER w = 60 AND min(index_return) OVER w < max(index_return) OVER w
            THEN covar_samp(daily_return, index_return) OVER w / var_samp(index_return) OVER w END AS beta_60
FROM j WINDOW w AS (PARTITION BY symbol, paired ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""


def symbol_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation of daily returns for every pair of top-weight symbols.

    Returns are laid out by date, a column per symbol, so no pair of rows is ever built; the
    columns are as many as the list has symbols."""
    listed = universe_symbols(read_constituents(spark, data_dir), "top_weight")
    returns = materialize(spark, filter_universe(daily_return(spark, data_dir), listed), "returns")
    # the order of Spark's strings is that of their bytes
    symbols = [r.symbol for r in returns.select("symbol").distinct().orderBy("symbol").collect()]
    names = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(symbols)], "name string, symbol string")
    columns = [f"s{i}" for i in range(len(symbols))]
    if len(columns) < 2:
        return spark.createDataFrame([], "symbol_a string, symbol_b string, n_common long, r double")
    wide = (returns.join(F.broadcast(names), "symbol").groupBy("date")
            .pivot("name", columns).agg(F.first("daily_return")))
    pairs = correlation_pairs(wide, columns)
    a, b = (F.broadcast(names.select(F.col("name").alias(f"col_{x}"), F.col("symbol").alias(f"symbol_{x}")))
            for x in "ab")
    return pairs.join(a, "col_a").join(b, "col_b").select(
        "symbol_a", "symbol_b", F.col("n_pairs").alias("n_common"), "r")


SYMBOL_CORRELATION_SQL = f"""
WITH listed AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol
                FROM constituents WHERE list_name = 'top_weight'),
r AS (SELECT * FROM ({DAILY_RETURN_SQL}) d WHERE symbol IN (SELECT symbol FROM listed)),
s AS (SELECT DISTINCT symbol FROM r),
p AS (SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, x.daily_return AS u, y.daily_return AS v
      FROM r x JOIN r y ON x.date = y.date AND x.symbol < y.symbol
      WHERE x.daily_return IS NOT NULL AND y.daily_return IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(u) AS n_common,
       CASE WHEN count(u) > 1 AND min(u) < max(u) AND min(v) < max(v) THEN corr(u, v) END AS r
FROM s a JOIN s b ON a.symbol < b.symbol
LEFT JOIN p ON p.symbol_a = a.symbol AND p.symbol_b = b.symbol GROUP BY ALL
"""
