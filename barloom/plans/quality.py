"""Data-quality queries over the raw landing and the bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clean_symbol
from ..operators import quality as Q
from ..session import materialize
from ..sources.tables import read_constituents, read_landing
from .common import bars, with_bars


def audit_landed_bars(spark: SparkSession, data_dir: str,
                      out_path: str | None = None) -> DataFrame:
    """Per symbol: landed, repeated and restated rows, missing or impossible prices; written."""
    return materialize(spark, Q.audit_landing(read_landing(spark, data_dir)), "landing_audit",
                       out_path)


_CLEAN = "upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))"
_DAY = "CAST(timezone('America/New_York', date) AS DATE)"


def _present(c: str) -> str:
    return f"coalesce(isfinite({c}) OR isinf({c}), false)"


AUDIT_LANDED_BARS_SQL = f"""
WITH copies AS (
  SELECT batch_id, fetched_at, symbol, date, open, high, low, close, volume, dividends,
         stock_splits, count(*) AS n
  FROM bar_landing GROUP BY ALL),
rows AS (
  SELECT {_CLEAN} AS symbol, {_DAY} AS day, n, open, high, low, close, volume,
         dividends, stock_splits,
         {_present('open')} AND {_present('high')} AND {_present('low')} AND {_present('close')}
           AS all_present
  FROM copies),
flags AS (
  SELECT *,
    all_present AND (high < low OR open < low OR open > high OR close < low OR close > high)
      AS bad_range,
    ({_present('open')} AND open <= 0) OR ({_present('high')} AND high <= 0)
      OR ({_present('low')} AND low <= 0) OR ({_present('close')} AND close <= 0) AS nonpos,
    isodow(day) >= 6 AS weekend
  FROM rows),
per_symbol AS (
  SELECT symbol, sum(n) AS landed_rows, sum(n - 1) AS repeated_rows,
         sum(CASE WHEN NOT all_present THEN n ELSE 0 END) AS null_price_rows,
         sum(CASE WHEN bad_range THEN n ELSE 0 END) AS bad_range_rows,
         sum(CASE WHEN nonpos THEN n ELSE 0 END) AS nonpositive_rows,
         sum(CASE WHEN weekend THEN n ELSE 0 END) AS weekend_rows
  FROM flags GROUP BY symbol),
versions AS (
  SELECT symbol, day, count(*) AS v FROM (
    SELECT DISTINCT symbol, day, open, high, low, close, volume, dividends, stock_splits
    FROM rows) d GROUP BY symbol, day),
restated AS (SELECT symbol, count(*) FILTER (WHERE v > 1) AS restated_days
             FROM versions GROUP BY symbol)
SELECT p.symbol, CAST(landed_rows AS BIGINT) AS landed_rows,
       CAST(repeated_rows AS BIGINT) AS repeated_rows,
       CAST(coalesce(restated_days, 0) AS BIGINT) AS restated_days,
       CAST(null_price_rows AS BIGINT) AS null_price_rows,
       CAST(bad_range_rows AS BIGINT) AS bad_range_rows,
       CAST(nonpositive_rows AS BIGINT) AS nonpositive_rows,
       CAST(weekend_rows AS BIGINT) AS weekend_rows
FROM per_symbol p LEFT JOIN restated r ON p.symbol = r.symbol
"""


def bar_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days delivered with differing values, with the first and latest close."""
    return Q.restatements(read_landing(spark, data_dir))


BAR_RESTATEMENTS_SQL = f"""
WITH rows AS (
  SELECT {_CLEAN} AS symbol, {_DAY} AS date, open, high, low, close, volume, dividends,
         stock_splits, fetched_at, batch_id, symbol AS landed_symbol, date AS landed_ts
  FROM bar_landing),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
                               ORDER BY fetched_at, batch_id, landed_symbol, landed_ts) AS rn,
            row_number() OVER (PARTITION BY symbol, date
                               ORDER BY fetched_at DESC, batch_id DESC, landed_symbol DESC,
                                        landed_ts DESC) AS rd
  FROM rows),
v AS (SELECT symbol, date, count(*) AS versions FROM (
        SELECT DISTINCT symbol, date, open, high, low, close, volume, dividends, stock_splits
        FROM rows) d GROUP BY symbol, date)
SELECT v.symbol, v.date, CAST(v.versions AS BIGINT) AS versions,
       f.fetched_at AS first_fetched_at,
       CASE WHEN isfinite(f.close) OR isinf(f.close) THEN f.close END AS first_close,
       l.fetched_at AS last_fetched_at,
       CASE WHEN isfinite(l.close) OR isinf(l.close) THEN l.close END AS last_close
FROM v JOIN ordered f ON f.symbol = v.symbol AND f.date = v.date AND f.rn = 1
       JOIN ordered l ON l.symbol = v.symbol AND l.date = v.date AND l.rd = 1
WHERE v.versions > 1
"""


def compare_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broad-index lines and bars per symbol side by side; a missing side is 0."""
    listed = (read_constituents(spark, data_dir).where(F.col("list_name") == "broad_index")
              .select(clean_symbol("symbol").alias("symbol"))
              .where(F.col("symbol").isNotNull() & (F.col("symbol") != "")))
    return Q.compare_counts(listed, bars(spark, data_dir), "listed_lines", "bar_rows")


COMPARE_ROW_COUNTS_SQL = with_bars(f"""
, listed AS (
  SELECT {_CLEAN} AS symbol, count(*) AS listed_lines FROM constituents
  WHERE list_name = 'broad_index' AND {_CLEAN} IS NOT NULL AND {_CLEAN} <> ''
  GROUP BY 1),
counted AS (SELECT symbol, count(*) AS bar_rows FROM bars GROUP BY symbol)
SELECT coalesce(l.symbol, c.symbol) AS symbol,
       CAST(coalesce(listed_lines, 0) AS BIGINT) AS listed_lines,
       CAST(coalesce(bar_rows, 0) AS BIGINT) AS bar_rows
FROM listed l FULL OUTER JOIN counted c ON l.symbol = c.symbol
""")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows and how many repeat another row in every column."""
    return Q.duplicate_count(read_landing(spark, data_dir))


DUPLICATE_COUNT_SQL = """
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT batch_id, fetched_at, symbol, date, open, high, low, close, volume, dividends,
             stock_splits, count(*) AS n
      FROM bar_landing GROUP BY ALL) t
"""


def coverage_audit(spark: SparkSession, data_dir: str,
                   out_path: str | None = None) -> DataFrame:
    """Per symbol: first and last bar, bar count and the weekdays without a bar; written."""
    return materialize(spark, Q.coverage(bars(spark, data_dir)), "coverage", out_path)


COVERAGE_AUDIT_SQL = with_bars("""
, spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date,
                   count(*) AS bar_rows FROM bars GROUP BY symbol),
days AS (SELECT symbol, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))
                AS DATE) AS d FROM spans),
missing AS (SELECT symbol, d FROM days WHERE isodow(d) <= 5
            AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = days.symbol AND b.date = days.d)),
lists AS (SELECT symbol, list(d ORDER BY d) AS dates FROM missing GROUP BY symbol)
SELECT s.symbol, first_date, last_date, CAST(bar_rows AS BIGINT) AS bar_rows,
       CAST(coalesce(len(dates), 0) AS BIGINT) AS missing_weekdays,
       coalesce(dates, []::DATE[]) AS missing_dates
FROM spans s LEFT JOIN lists l ON s.symbol = l.symbol
""")


def missing_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per symbol and weekday without a bar inside the symbol's span."""
    return Q.missing_business_days(bars(spark, data_dir))


MISSING_BUSINESS_DAYS_SQL = with_bars("""
, spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date
            FROM bars GROUP BY symbol),
days AS (SELECT symbol, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))
                AS DATE) AS d FROM spans)
SELECT symbol, d AS date, CAST(isodow(d) - 1 AS INTEGER) AS weekday FROM days
WHERE isodow(d) <= 5
  AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = days.symbol AND b.date = days.d)
""")
