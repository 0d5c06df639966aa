"""From landed vendor rows to the canonical bar table.

The landing holds every delivery as it arrived: repeated deliveries, restated
prices, case and white-space variants of tickers, NaN prices. The bar table
holds one row per (symbol, trading day). Which delivery wins is decided by a
single ``min(struct(order keys..., values...))`` per key, an aggregate with a
map-side partial step, so a ticker whose history is re-delivered every day is
reduced before the shuffle instead of being collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_symbol, exchange_date, nan_to_null, parse_weight_pct
from ..schema import BAR_COLUMNS, PRICES

# Delivery order for the bar table: first landed wins.
FIRST_DELIVERY = ("fetched_at", "batch_id", "landed_symbol", "landed_ts")
# Order inside one landing batch (the batch id is fixed there).
WITHIN_BATCH = ("fetched_at", "landed_symbol", "landed_ts")


def landed_rows(landing: DataFrame) -> DataFrame:
    """Landed rows with a clean ticker, the New York trading day and NaN prices as NULL.

    Keeps the landed ticker text and timestamp as ``landed_symbol`` and
    ``landed_ts`` for tie-breaking. Rows whose ticker is empty are dropped.
    """
    return (
        landing.select(
            clean_symbol("symbol").alias("symbol"),
            exchange_date("date").alias("date"),
            *[nan_to_null(c).alias(c) for c in PRICES],
            "volume", "dividends", "stock_splits", "batch_id", "fetched_at",
            F.col("symbol").alias("landed_symbol"),
            F.col("date").alias("landed_ts"),
        )
        .where(F.col("symbol") != "")
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                  keep: Sequence[str]) -> DataFrame:
    """The row that sorts first by ``order`` within each ``keys`` group.

    One aggregate over a struct whose leading fields are the order keys: ties
    beyond them are exact copies, so the result is deterministic.
    """
    payload = [c for c in keep if c not in keys]
    fields = list(order) + [c for c in payload if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    return (rows.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload]))


def normalize_bars(landing: DataFrame) -> DataFrame:
    """Canonical bars: one row per (symbol, date), the first delivered row winning.

    Order: ``fetched_at``, then ``batch_id``, then the landed ticker text in byte
    order, then the landed timestamp. Nothing else is filtered or corrected.
    """
    return first_per_key(landed_rows(landing), ["symbol", "date"], FIRST_DELIVERY,
                         BAR_COLUMNS)


def bars_from_batches(landing: DataFrame) -> DataFrame:
    """The bar table that appending every batch in ascending ``batch_id`` produces.

    Appending batch after batch with "first write wins" stores, for each key,
    the row of the smallest batch that carried it (reduced inside that batch by
    ``fetched_at``, ticker text and timestamp). That is one aggregate over the
    whole landing, so a backfill of thousands of batches is a single job; the
    incremental path (:func:`new_bars_of_batch`) gives the same table.
    """
    order = ("batch_id",) + WITHIN_BATCH
    return first_per_key(landed_rows(landing), ["symbol", "date"], order, BAR_COLUMNS)


def reduce_batch(batch_rows: DataFrame) -> DataFrame:
    """One row per (symbol, date) of a single landing batch."""
    return first_per_key(landed_rows(batch_rows), ["symbol", "date"], WITHIN_BATCH,
                         BAR_COLUMNS)


def new_bars_of_batch(batch_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of one landing batch whose (symbol, date) is not stored yet.

    Stored keys produce nothing, even when the new prices differ. The anti
    join only needs the stored keys, and makes re-applying a batch harmless.
    """
    keys = stored.select("symbol", "date")
    return reduce_batch(batch_rows).join(keys, ["symbol", "date"], "left_anti")


def rows_added_per_batch(bar_table: DataFrame) -> DataFrame:
    """How many stored bars each landing batch contributed."""
    return bar_table.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_added"))


def universe_symbols(constituents: DataFrame, list_name: str) -> DataFrame:
    """Distinct clean tickers of one membership list; NULL or empty tickers are ignored."""
    sym = clean_symbol("symbol")
    return (constituents.where(F.col("list_name") == list_name)
            .select(sym.alias("symbol"))
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
            .distinct())


def symbol_sectors(constituents: DataFrame) -> DataFrame:
    """Each listed symbol's sector: that of its first line, by ``entry_id``, that names one."""
    sector = F.regexp_replace("sector", r"^\s+|\s+$", "")
    rows = constituents.select(clean_symbol("symbol").alias("symbol"), "entry_id", sector.alias("sector"))
    return first_per_key(rows.where("symbol <> '' AND sector <> ''"), ["symbol"], ["entry_id"], ["sector"])


def filter_universe(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Bars of the listed symbols (a semi join; AQE broadcasts the list when it is small)."""
    return bars.join(symbols.select("symbol"), "symbol", "left_semi")


def slice_series(bars: DataFrame, symbol: str | None = None, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Bars of one symbol within an inclusive date range; both bounds optional."""
    cond: Column = F.lit(True)
    if symbol is not None:
        cond = cond & (F.col("symbol") == clean_symbol(F.lit(symbol)))
    if start is not None:
        cond = cond & (F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("date") <= F.to_date(F.lit(end)))
    return bars.where(cond)


def plan_incremental(bars: DataFrame, universe: DataFrame, as_of: str) -> DataFrame:
    """Per universe symbol, the date range the next incremental fetch must request.

    ``start_date`` is the day after the last stored bar (NULL when nothing is
    stored: fetch all history) and ``end_date`` the day before ``as_of``.
    Symbols with nothing to fetch are omitted.
    """
    last = bars.groupBy("symbol").agg(F.max("date").alias("last_date"))
    end = F.date_sub(F.to_date(F.lit(as_of)), 1)
    planned = (universe.select("symbol").join(last, "symbol", "left")
               .select("symbol", "last_date",
                       F.date_add("last_date", 1).alias("start_date"),
                       end.alias("end_date")))
    return planned.where(F.col("start_date").isNull()
                         | (F.col("start_date") <= F.col("end_date")))


def parse_universe(constituents: DataFrame) -> DataFrame:
    """Clean membership rows, one per (list_name, symbol), with a numeric weight.

    A symbol listed several times in one list takes all values from its line
    with the smallest ``entry_id``.
    """
    rows = (constituents
            .select("entry_id", "list_name", clean_symbol("symbol").alias("symbol"),
                    "security", "sector", "weight_text", "rank", "as_of")
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != "")))
    first = first_per_key(rows, ["list_name", "symbol"], ["entry_id"],
                          ["security", "sector", "weight_text", "rank", "as_of"])
    return first.select("list_name", "symbol", "security", "sector",
                        parse_weight_pct("weight_text").alias("weight_pct"),
                        "rank", "as_of")
