"""Ingest queries: landed rows to the bar table, batch by batch or all at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import bars as B
from ..operators import deliveries as D
from ..operators.quality import checked_rows
from ..schema import BAR_COLUMNS
from ..session import materialize, report, scratch_path
from ..sources.files import table_exists, write_table
from ..sources.tables import read_constituents, read_landing
from .common import LANDED_ROWS_SQL, NORMALIZED_BARS_SQL, with_bars


def normalize_landed_bars(spark: SparkSession, data_dir: str,
                          out_path: str | None = None) -> DataFrame:
    """One canonical bar per (symbol, trading day), the first delivery winning; writes the bar table."""
    return materialize(spark, B.normalize_bars(read_landing(spark, data_dir)), "bars", out_path)


NORMALIZE_LANDED_BARS_SQL = NORMALIZED_BARS_SQL


def ingest_landed_bars(spark: SparkSession, data_dir: str,
                       out_path: str | None = None) -> DataFrame:
    """The bar table after appending every landing batch in ascending batch order.

    Writes the table, and how many rows each batch added to ``<table>_batches``. If
    the table exists, only keys that it lacks are appended.
    """
    path = out_path or scratch_path(spark, "bars")
    backfill_bar_table(read_landing(spark, data_dir), path)
    return spark.read.parquet(path)


INGEST_LANDED_BARS_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits,
       batch_id, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
                               ORDER BY batch_id, fetched_at, landed_symbol, landed_ts) AS rn
  FROM ({LANDED_ROWS_SQL}) landed
  WHERE symbol <> ''
) ranked
WHERE rn = 1
"""


def latest_batch_id(landing: DataFrame) -> int | None:
    row = landing.agg(F.max("batch_id").alias("b")).first()
    return None if row is None else row["b"]


def append_new_bars(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                    table_path: str | None = None) -> DataFrame:
    """Append batch B (default: the newest) to the bar table; returns the rows added.

    ``table_path`` names the stored table. Without it, or where there is none yet, the
    table is first built from the batches before B.
    """
    landing = read_landing(spark, data_dir)
    b = latest_batch_id(landing) if batch_id is None else batch_id
    path = table_path or scratch_path(spark, "bars")
    if not table_exists(spark, path):
        write_table(B.bars_from_batches(landing.where(F.col("batch_id") < F.lit(b))), path)
    added = append_rows(landing, b, path)
    report("appended landing batch", batch_id=b, rows_added=added.count())
    return added


APPEND_NEW_BARS_SQL = f"""
WITH landed AS ({LANDED_ROWS_SQL}),
newest AS (SELECT max(batch_id) AS b FROM bar_landing),
batch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
                                 ORDER BY fetched_at, landed_symbol, landed_ts) AS rn
    FROM landed WHERE symbol <> '' AND batch_id = (SELECT b FROM newest)
  ) r WHERE rn = 1
),
stored AS (SELECT DISTINCT symbol, date FROM landed
           WHERE symbol <> '' AND batch_id < (SELECT b FROM newest))
SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits,
       batch_id, fetched_at
FROM batch
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.symbol = batch.symbol AND s.date = batch.date)
"""


def plan_incremental_fetch(spark: SparkSession, data_dir: str,
                           as_of: str = "2026-01-01") -> DataFrame:
    """Per broad-index symbol, the date range the next incremental fetch must request."""
    universe = B.universe_symbols(read_constituents(spark, data_dir), "broad_index")
    bars = B.normalize_bars(read_landing(spark, data_dir))
    return B.plan_incremental(bars, universe, as_of)


PLAN_INCREMENTAL_FETCH_SQL = with_bars("""
, universe AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol
  FROM constituents WHERE list_name = 'broad_index'
), u AS (SELECT symbol FROM universe WHERE symbol IS NOT NULL AND symbol <> ''),
last AS (SELECT symbol, max(date) AS last_date FROM bars GROUP BY symbol),
planned AS (
  SELECT u.symbol, last.last_date, CAST(last.last_date + INTERVAL 1 DAY AS DATE) AS start_date,
         CAST(DATE '2026-01-01' - INTERVAL 1 DAY AS DATE) AS end_date
  FROM u LEFT JOIN last ON u.symbol = last.symbol)
SELECT * FROM planned WHERE start_date IS NULL OR start_date <= end_date
""")


def bar_version_history(spark: SparkSession, data_dir: str,
                        out_path: str | None = None) -> DataFrame:
    """Every delivered version of each bar with the time it was valid; writes the version table."""
    return materialize(spark, D.bar_versions(read_landing(spark, data_dir)), "bar_versions", out_path)


BAR_VERSION_HISTORY_SQL = f"""
WITH landed AS (
  SELECT *, {{'a': open, 'b': high, 'c': low, 'd': close, 'e': volume, 'f': dividends,
              'g': stock_splits}} AS v
  FROM ({LANDED_ROWS_SQL}) l WHERE symbol <> ''),
marked AS (
  SELECT *, row_number() OVER w AS n, lag(v) OVER w IS DISTINCT FROM v AS differs
  FROM landed
  WINDOW w AS (PARTITION BY symbol, date ORDER BY fetched_at, batch_id, landed_symbol, landed_ts))
SELECT symbol, date, CAST(row_number() OVER w AS BIGINT) AS version, open, high, low, close, volume,
       dividends, stock_splits, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM marked WHERE n = 1 OR differs
WINDOW w AS (PARTITION BY symbol, date ORDER BY n)
"""


def plan_history_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose stored prices a later dividend or split has made stale."""
    return D.stale_histories(B.normalize_bars(read_landing(spark, data_dir)))


PLAN_HISTORY_REFETCH_SQL = with_bars("""
, actions AS (
  SELECT symbol, max(date) AS last_action_date FROM bars
  WHERE (dividends > 0 AND (isfinite(dividends) OR isinf(dividends)))
     OR (stock_splits > 0 AND (isfinite(stock_splits) OR isinf(stock_splits)))
  GROUP BY symbol)
SELECT symbol, last_action_date, CAST(count(*) AS BIGINT) AS stale_bars,
       min(date) AS first_stale_date, max(date) AS last_stale_date
FROM bars JOIN actions USING (symbol)
WHERE date < last_action_date
  AND CAST(timezone('America/New_York', fetched_at) AS DATE) < last_action_date
GROUP BY ALL
""")


ACTIONS_SQL = """
, priced AS (
  SELECT *, CASE WHEN dividends > 0 AND (isfinite(dividends) OR isinf(dividends)) THEN dividends END AS paid,
         CASE WHEN stock_splits > 0 AND (isfinite(stock_splits) OR isinf(stock_splits))
              THEN stock_splits END AS ratio,
         last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER (
           PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM bars),
actions AS (
  SELECT symbol, date, ratio, CASE WHEN 1 - paid / p > 0 AND 1 - paid / p < 1 THEN 1 - paid / p ELSE 1 END
         / coalesce(ratio, 1) AS factor
  FROM priced WHERE paid IS NOT NULL OR ratio IS NOT NULL)
"""


def adjust_bar_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """All bars on one price basis, whenever they were fetched; writes the adjusted table."""
    stored = materialize(spark, B.normalize_bars(read_landing(spark, data_dir)), "bars")
    return materialize(spark, D.adjusted_bars(stored), "adjusted_bars", out_path)


ADJUST_BAR_HISTORY_SQL = with_bars(ACTIONS_SQL + """
, f AS (
  SELECT b.symbol, b.date, coalesce(product(a.factor), 1) AS factor, coalesce(product(a.ratio), 1) AS ratio
  FROM bars b LEFT JOIN actions a ON a.symbol = b.symbol AND a.date > b.date
       AND a.date > CAST(timezone('America/New_York', b.fetched_at) AS DATE)
  GROUP BY b.symbol, b.date)
SELECT symbol, date, factor, open * factor AS open, high * factor AS high, low * factor AS low,
       close * factor AS close, volume * ratio AS volume
FROM bars JOIN f USING (symbol, date)
""")


def classify_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each restated bar changed: a dividend or split, or a correction by the vendor."""
    landing = read_landing(spark, data_dir)
    return D.classified_restatements(D.bar_versions(landing), B.normalize_bars(landing))


CLASSIFY_RESTATEMENTS_SQL = with_bars(ACTIONS_SQL + f"""
, versions AS ({BAR_VERSION_HISTORY_SQL}),
pairs AS (
  SELECT n.*, o.open AS o, o.high AS h, o.low AS l, o.close AS c, o.volume AS v,
         greatest(n.date, CAST(timezone('America/New_York', o.valid_from) AS DATE)) AS after,
         CAST(timezone('America/New_York', n.valid_from) AS DATE) AS until
  FROM versions n JOIN versions o ON n.symbol = o.symbol AND n.date = o.date AND n.version = o.version + 1),
counted AS (
  SELECT *, (SELECT count(*) FROM actions a WHERE a.symbol = pairs.symbol AND a.date > after
             AND a.date <= until) AS n_actions,
         (SELECT count(ratio) FROM actions a WHERE a.symbol = pairs.symbol AND a.date > after
             AND a.date <= until) AS n_splits
  FROM pairs)
SELECT symbol, date, version, CASE WHEN c <> 0 THEN close / c END AS close_ratio,
       CASE WHEN n_actions > 0 AND least(open, high, low, close) > 0 AND least(o, h, l, c) > 0
             AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
             AND o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
             AND (open <> o OR high <> h OR low <> l OR close <> c)
             AND greatest(open / o, high / h, low / l, close / c)
                 - least(open / o, high / h, low / l, close / c) <= 0.001
             AND (volume IS NOT DISTINCT FROM v OR n_splits > 0)
            THEN 'adjustment' ELSE 'correction' END AS cause
FROM counted
""")


def publish_valid_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each symbol and day the first delivery without a fault; writes the published bars.

    All faulty rows go to a quarantine table beside them, as landed, with their reasons."""
    root = out_dir or scratch_path(spark, "published")
    rows = checked_rows(read_landing(spark, data_dir))
    write_table(rows.where(F.size("reasons") > 0), f"{root}/quarantine")
    good = rows.where(F.size("reasons") == 0).drop("reasons")
    return materialize(spark, B.normalize_bars(good), "bars", f"{root}/bars")


PUBLISH_VALID_BARS_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits, batch_id, fetched_at
FROM ({LANDED_ROWS_SQL}) landed
WHERE symbol <> '' AND least(open, high, low, close) > 0 AND isodow(date) < 6
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND high >= low AND open BETWEEN low AND high AND close BETWEEN low AND high
QUALIFY row_number() OVER (PARTITION BY symbol, date
                           ORDER BY fetched_at, batch_id, landed_symbol, landed_ts) = 1
"""


def filter_top_universe(spark: SparkSession, data_dir: str,
                        out_path: str | None = None) -> DataFrame:
    """Bars of the top-weight list's symbols, the modelling universe.

    Writes the filtered table and logs the row counts before and after the filter.
    """
    path = out_path or scratch_path(spark, "top_bars")
    counts = run_filter_job(spark, data_dir, path)
    report("filtered bars to the top-weight list", **counts)
    return spark.read.parquet(path)


FILTER_TOP_UNIVERSE_SQL = with_bars("""
, listed AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol
  FROM constituents WHERE list_name = 'top_weight')
SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits
FROM bars WHERE symbol IN (SELECT symbol FROM listed WHERE symbol IS NOT NULL AND symbol <> '')
""")


def parse_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean membership rows, one per list and symbol, with numeric weights."""
    return B.parse_universe(read_constituents(spark, data_dir))


PARSE_UNIVERSE_SQL = """
WITH rows AS (
  SELECT entry_id, list_name, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
         security, sector, weight_text, rank, as_of
  FROM constituents),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY list_name, symbol ORDER BY entry_id) AS rn
  FROM rows WHERE symbol IS NOT NULL AND symbol <> ''),
parsed AS (
  SELECT *, regexp_replace(regexp_replace(weight_text, '\\s+', '', 'g'), '%$', '') AS body
  FROM firsts WHERE rn = 1)
SELECT list_name, symbol, security, sector,
       CASE WHEN regexp_full_match(body, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(body AS DOUBLE) END AS weight_pct,
       rank, as_of
FROM parsed
"""


# ---------------------------------------------------------------------------
# Jobs that write tables.

def write_bar_table(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Normalize the whole landing and write the bar table."""
    write_table(normalize_landed_bars(spark, data_dir), out_path)


def backfill_bar_table(landing: DataFrame, out_path: str) -> DataFrame:
    """Write the bar table of all landing batches at once; returns rows added per batch.

    A rerun on an existing table appends the keys that it lacks. The rows added per
    batch are stored in ``<out_path>_batches``.
    """
    spark = landing.sparkSession
    table = B.bars_from_batches(landing)
    if table_exists(spark, out_path):
        stored = spark.read.schema(table.schema).parquet(out_path).select("symbol", "date")
        added = materialize(spark, table.join(stored, ["symbol", "date"], "left_anti")
                            .select(*BAR_COLUMNS), "new_bars")
        write_table(added, out_path, mode="append")
    else:
        added = materialize(spark, table, "bars", out_path)
    counts = materialize(spark, B.rows_added_per_batch(added), "batches")
    write_table(counts, f"{out_path}_batches", mode="append")
    return counts


def append_rows(landing: DataFrame, batch_id: int, table_path: str) -> DataFrame:
    """Append one landing batch's unseen keys to the bar table; returns the rows added.

    The new rows are stored in the shared work folder before the append, so the job
    never reads files it is writing. Of the stored table only the batch's range of
    dates is read. Applying a batch twice adds nothing the second time.
    """
    spark = landing.sparkSession
    new = materialize(spark, B.reduce_batch(landing.where(F.col("batch_id") == F.lit(batch_id)))
                      .select(*BAR_COLUMNS), "batch")
    if table_exists(spark, table_path):
        first, last = new.agg(F.min("date"), F.max("date")).first()
        stored = spark.read.schema(new.schema).parquet(table_path).where(
            F.col("date").between(F.lit(first), F.lit(last)))
        new = materialize(spark, new.join(stored.select("symbol", "date"), ["symbol", "date"],
                                          "left_anti").select(*BAR_COLUMNS), "new_bars")
    write_table(new, table_path, mode="append")
    return new


def append_batch(landing: DataFrame, batch_id: int, table_path: str) -> int:
    """Append one landing batch's unseen keys to the bar table; returns how many."""
    return append_rows(landing, batch_id, table_path).count()


def ingest_batches(landing: DataFrame, table_path: str,
                   batch_ids: list[int] | None = None) -> list[tuple[int, int]]:
    """Append landing batches in ascending order; returns (batch_id, rows added).

    Meant for the daily run, where only the newest few batches are pending; a
    full rebuild uses :func:`backfill_bar_table`, which gives the same table in
    one job. Stopping after any batch and rerunning gives the same final table.
    """
    if batch_ids is None:
        batch_ids = [r["batch_id"] for r in
                     landing.select("batch_id").distinct().orderBy("batch_id").collect()]
    return [(b, append_batch(landing, b, table_path)) for b in sorted(batch_ids)]


def run_filter_job(spark: SparkSession, data_dir: str, out_path: str) -> dict[str, int]:
    """Write the top-weight bars and report row counts before and after the filter."""
    before, after = Observation("before"), Observation("after")
    symbols = B.universe_symbols(read_constituents(spark, data_dir), "top_weight")
    bars = B.normalize_bars(read_landing(spark, data_dir)).observe(
        before, F.count(F.lit(1)).alias("rows"))
    kept = B.filter_universe(bars, symbols).drop("batch_id", "fetched_at").observe(
        after, F.count(F.lit(1)).alias("rows"))
    write_table(kept, out_path)
    return {"rows_before": before.get["rows"], "rows_after": after.get["rows"]}


def daily_bar_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly refresh: merge the newest batch, rebuild the panel and the coverage audit.

    Writes the bar table of all earlier batches, appends the newest batch's
    unseen keys to it, recomputes the panel from the full history and writes
    the panel and the coverage audit; returns the written panel.
    """
    from ..operators.indicators import add_indicators
    from ..operators.quality import coverage

    landing = read_landing(spark, data_dir)
    newest = latest_batch_id(landing)
    root = scratch_path(spark, "daily_refresh")
    table_path, panel_path, audit_path = f"{root}/bars", f"{root}/panel", f"{root}/coverage"
    write_table(B.bars_from_batches(landing.where(F.col("batch_id") < F.lit(newest))),
                table_path)
    append_batch(landing, newest, table_path)
    stored = spark.read.parquet(table_path)
    write_table(add_indicators(stored), panel_path)
    write_table(coverage(stored), audit_path)
    return spark.read.parquet(panel_path)


def ingest_bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed bar file(s) into the bar table and return the resulting table.

    Runs the ingest stream until every landed file is processed, with its
    checkpoint and table in a new folder of the shared work folder.
    """
    from ..streaming.ingest import read_bar_table, start_ingest
    root = scratch_path(spark, "bar_stream")
    # The landing is one file or a folder of files. Streams read a single file only by a pattern.
    query = start_ingest(spark, f"{data_dir}/{{bar_landing.parquet}}", f"{root}/table",
                         f"{root}/checkpoint", glob="*")
    query.awaitTermination()
    return read_bar_table(spark, f"{root}/table")


def _refresh_sql() -> str:
    from .common import panel_sql
    return panel_sql(INGEST_LANDED_BARS_SQL)


DAILY_BAR_REFRESH_SQL = _refresh_sql()
