"""What repeated deliveries of a bar say: its versions over time, and which stored prices are stale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import exchange_date
from ..schema import PRICES
from .bars import FIRST_DELIVERY, landed_rows

VALUES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]


def bar_versions(landing: DataFrame) -> DataFrame:
    """Every version of each bar, with the time from which and until which it was the known one.

    A bar's deliveries are taken in order; one that differs from the one just before it in any
    value starts a new version (NULL equals NULL). So version 1 is the bar that the bar table
    stores. ``valid_to`` is the start of the next version, NULL for the newest."""
    bar = Window.partitionBy("symbol", "date")
    rows = (landed_rows(landing).withColumn("values", F.struct(*VALUES))
            .withColumn("previous", F.lag("values").over(bar.orderBy(*FIRST_DELIVERY))))
    starts = rows.where(F.col("previous").isNull() | ~F.col("values").eqNullSafe(F.col("previous")))
    order = bar.orderBy(*FIRST_DELIVERY)
    return starts.select(
        "symbol", "date", F.row_number().over(order).cast("long").alias("version"), *VALUES,
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"))


def known_at(versions: DataFrame, moment: str) -> DataFrame:
    """The bars as they were known at a moment, a timestamp in the session's time zone."""
    t = F.lit(moment).cast("timestamp")
    return versions.where((F.col("valid_from") <= t)
                          & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def _above_zero(c: str) -> Column:
    return F.coalesce((F.col(c) > 0) & ~F.isnan(c), F.lit(False))  # NaN sorts above every number


def _is_action() -> Column:
    """Whether a dividend or a split takes effect on a bar's day."""
    return _above_zero("dividends") | _above_zero("stock_splits")


def stale_histories(bars: DataFrame) -> DataFrame:
    """Symbols whose stored prices miss a later dividend or split, to be fetched again.

    A bar's prices are adjusted for what was known when it was fetched. It is stale if its symbol
    has a dividend or split dated after both the bar and the day of its fetch. Per symbol with
    such bars: the latest dividend or split, and the number and date range of stale bars. The
    latest event settles it for every bar, so one pass over a symbol's rows is enough."""

    latest = F.max(F.when(_is_action(), F.col("date")))
    stale = F.col("last_action_date") > F.greatest("date", exchange_date("fetched_at"))
    return (bars.withColumn("last_action_date", latest.over(Window.partitionBy("symbol")))
            .where(stale).groupBy("symbol", "last_action_date")
            .agg(F.count("*").alias("stale_bars"), F.min("date").alias("first_stale_date"),
                 F.max("date").alias("last_stale_date")))


def corporate_actions(bars: DataFrame) -> DataFrame:
    """Per symbol, its dividends and splits: their dates, price factors and split ratios.

    A split divides earlier prices by its ratio. A dividend takes its share of the latest earlier
    close above 0 off them, if that share lies between 0 and 1. A symbol has one entry a trading
    day at most, so the list stays short."""
    before = (Window.partitionBy("symbol").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, -1))
    close = F.last(F.when(_above_zero("close"), F.col("close")), ignorenulls=True).over(before)
    rest = 1 - F.col("dividends") / close
    paid = F.when(_above_zero("dividends") & (rest > 0) & (rest < 1), rest).otherwise(1.0)
    ratio = F.when(_above_zero("stock_splits"), F.col("stock_splits")).otherwise(1.0)
    return (bars.select("symbol", "date", (paid / ratio).alias("factor"), ratio.alias("ratio"),
                        _above_zero("stock_splits").alias("is_split"), _is_action().alias("acts"))
            .where("acts").groupBy("symbol")
            .agg(F.collect_list(F.struct("date", "factor", "ratio", "is_split")).alias("actions")))


def _dated(after: Column, until: Column | None = None) -> Column:
    """The actions dated after one day and, if given, not after another."""
    return F.filter("actions", lambda a: (a["date"] > after) & (
        F.lit(True) if until is None else a["date"] <= until))


def adjusted_bars(bars: DataFrame) -> DataFrame:
    """Bars on one basis: adjusted for dividends and splits after the day of their fetch.

    ``factor`` is the product of the price factors of all later actions that the vendor could
    not know when the bar was fetched. Prices are multiplied by it, volumes by the split ratios."""
    pending = _dated(F.greatest("date", exchange_date("fetched_at")))

    def product(field: str) -> Column:
        return F.coalesce(F.aggregate("pending", F.lit(1.0), lambda total, a: total * a[field]), F.lit(1.0))

    rows = (bars.join(corporate_actions(bars), "symbol", "left").withColumn("pending", pending)
            .withColumns({"factor": product("factor"), "ratio": product("ratio")}))
    return rows.select("symbol", "date", "factor",
                       *[(F.col(c) * F.col("factor")).alias(c) for c in PRICES],
                       (F.col("volume") * F.col("ratio")).alias("volume"))


def classified_restatements(versions: DataFrame, bars: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Each restated version of a bar, and whether an adjustment or a correction explains it.

    It is an adjustment if a dividend or split came between the deliveries of both versions, all
    prices are positive and changed by one ratio, up to ``tolerance``, and the volume is the
    same or the action was a split. All else is a correction by the vendor."""
    values = [*PRICES, "volume", "valid_from"]
    old = F.lag(F.struct(*values)).over(Window.partitionBy("symbol", "date").orderBy("version"))
    rows = (versions.withColumn("old", old).where("version > 1")
            .join(corporate_actions(bars), "symbol", "left")
            .withColumn("between", F.coalesce(_dated(
                F.greatest("date", exchange_date("old.valid_from")), exchange_date("valid_from")), F.array())))
    ratios = [F.col(c) / F.when(F.col(f"old.{c}") > 0, F.col(f"old.{c}")) for c in PRICES]
    alike, changed = F.lit(True), F.lit(False)
    for c in PRICES:
        alike = alike & (F.col(c) > 0) & (F.col(f"old.{c}") > 0)
        changed = changed | (F.col(c) != F.col(f"old.{c}"))
    alike = alike & changed & (F.greatest(*ratios) - F.least(*ratios) <= tolerance)
    volume = F.col("volume").eqNullSafe(F.col("old.volume")) | F.exists("between", lambda a: a["is_split"])
    adjusted = (F.size("between") > 0) & F.coalesce(alike, F.lit(False)) & volume
    return rows.select("symbol", "date", "version",
                       F.try_divide("close", "old.close").alias("close_ratio"),
                       F.when(adjusted, "adjustment").otherwise("correction").alias("cause"))
