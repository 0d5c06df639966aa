"""Risk views of keyed price series: drawdowns, and betas against an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clean_symbol


def drawdowns(bars: DataFrame) -> DataFrame:
    """Per symbol, how far the close fell at most below its highest value before.

    Closes that are NULL or not above 0 are ignored. ``trough_date`` is the first date of the
    largest fall, ``start_date`` the last date before it at the peak that it fell from, and
    ``recovery_date`` the first one after it at that peak or above. The dates are NULL where the
    close never fell."""
    series = Window.partitionBy("symbol")
    so_far = series.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    close = F.when(F.col("close") > 0, F.col("close"))
    rows = bars.select("symbol", "date", close.alias("close")).withColumn("peak", F.max("close").over(so_far))
    fall = F.when(F.col("close").isNotNull(), F.struct(
        (F.col("close") / F.col("peak") - 1).alias("size"), "date", "peak"))
    rows = rows.withColumn("worst", F.min(fall).over(series))
    fell, price = F.col("worst.size") < 0, F.col("close")
    before = fell & (F.col("date") < F.col("worst.date")) & (price == F.col("worst.peak"))
    after = fell & (F.col("date") > F.col("worst.date")) & (price >= F.col("worst.peak"))
    return rows.groupBy("symbol").agg(
        F.max("worst.size").alias("max_drawdown"),
        F.max(F.when(before, F.col("date"))).alias("start_date"),
        F.max(F.when(fell, F.col("worst.date"))).alias("trough_date"),
        F.min(F.when(after, F.col("date"))).alias("recovery_date"))


def rolling_beta(returns: DataFrame, proxy: str, n: int = 60) -> DataFrame:
    """Each row's beta against the proxy's returns over its symbol's latest ``n`` paired rows.

    ``returns`` needs symbol, date and daily_return, and is read twice. A row is paired when it
    and the proxy's row of that date have a return. Other rows have no beta and are passed over
    by the rows after them. Betas are NULL before the n-th paired row, and where all index
    returns are equal."""
    # one row a day, however many symbols there are
    index = returns.where(F.col("symbol") == clean_symbol(F.lit(proxy))).select(
        "date", F.col("daily_return").alias("index_return"))
    rows = returns.join(F.broadcast(index), "date", "left")
    paired = F.col("daily_return").isNotNull() & F.col("index_return").isNotNull()
    latest = Window.partitionBy("symbol", "paired").orderBy("date").rowsBetween(1 - n, 0)
    of_index = F.col("index_return")
    defined = (F.col("paired") & (F.count("*").over(latest) == n)
               & (F.min(of_index).over(latest) < F.max(of_index).over(latest)))
    beta = F.covar_samp("daily_return", "index_return").over(latest) / F.var_samp(of_index).over(latest)
    return rows.withColumn("paired", paired).select(
        "symbol", "date", "daily_return", "index_return", F.when(defined, beta).alias(f"beta_{n}"))


def trading_days(predictions: DataFrame) -> DataFrame:
    """What each forecast would have held: ``is_long`` where it exceeds the last known close.

    ``predictions`` needs symbol, label_date, last_close, y_true and y_pred. Days whose closes
    are not above 0 are left out. A forecast must exceed the close by a millionth of it."""
    usable = (F.col("last_close") > 0) & (F.col("y_true") > 0)
    is_long = F.coalesce(F.col("y_pred") - F.col("last_close") > F.col("last_close") * 1e-6, F.lit(False))
    return predictions.where(usable).select(
        "symbol", "label_date", "last_close", F.col("y_true").alias("close"),
        F.col("y_pred").alias("forecast"), is_long.alias("is_long"))


def trading_results(days: DataFrame) -> DataFrame:
    """Per symbol, the return of holding it on long days only, and of holding it throughout."""
    growth = F.col("close") / F.col("last_close")
    moved = F.col("close") != F.col("last_close")
    hit = F.col("is_long") == (F.col("close") > F.col("last_close"))
    return days.groupBy("symbol").agg(
        F.count("*").alias("n_days"), F.count_if("is_long").alias("n_long"),
        F.avg(F.when(moved, hit.cast("double"))).alias("hit_rate"),
        (F.product(F.when(F.col("is_long"), growth).otherwise(1.0)) - 1).alias("strategy_return"),
        (F.product(growth) - 1).alias("hold_return"))
