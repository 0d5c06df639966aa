"""Data-quality audits over the raw landing and the bar table.

Counts are chains of aggregates that each shrink the data before the next
shuffle: exact copies collapse first, then versions of a day, then symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clean_symbol, exchange_date
from ..schema import LANDING_SCHEMA, PRICES

VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]


def _present(c: str):
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x)


def duplicate_count(landing: DataFrame) -> DataFrame:
    """Rows and how many of them repeat another row in every column.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; ticker text
    is compared exactly.
    """
    cols = [f.name for f in LANDING_SCHEMA.fields]
    copies = landing.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return copies.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
                      F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")
                      .alias("duplicate_rows"))


def bar_problems(day: str = "day") -> dict[str, Column]:
    """What can be wrong with a landed row's prices and its trading day, each as a condition."""
    o, h, lo, c = (F.col(x) for x in PRICES)
    present = _present("open") & _present("high") & _present("low") & _present("close")
    nonpositive = F.lit(False)
    for p in PRICES:
        nonpositive = nonpositive | (_present(p) & (F.col(p) <= 0))
    return {"null_price": ~present,
            "bad_range": present & ((h < lo) | (o < lo) | (o > h) | (c < lo) | (c > h)),
            "nonpositive": nonpositive,
            "weekend": F.weekday(day) >= 5}


def checked_rows(landing: DataFrame) -> DataFrame:
    """Landed rows with the ``reasons`` why they can't be published, none for good ones."""
    found = {"empty_symbol": F.coalesce(clean_symbol("symbol") == "", F.lit(True)),
             **bar_problems("trading_day")}
    reasons = F.array_compact(F.array(*[F.when(is_bad, F.lit(name)) for name, is_bad in found.items()]))
    return (landing.withColumn("trading_day", exchange_date("date"))
            .withColumn("reasons", reasons).drop("trading_day"))


def audit_landing(landing: DataFrame) -> DataFrame:
    """Per clean ticker: landed, repeated and restated rows and impossible prices."""
    raw_cols = [f.name for f in LANDING_SCHEMA.fields]
    copies = landing.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("n"))
    rows = copies.select(
        clean_symbol("symbol").alias("symbol"), exchange_date("date").alias("day"),
        "n", *VALUE_COLUMNS)
    found = bar_problems()

    def weighted(flag):
        return F.sum(F.when(flag, F.col("n")).otherwise(0)).cast("long")

    per_symbol = rows.groupBy("symbol").agg(
        F.sum("n").cast("long").alias("landed_rows"),
        F.sum(F.col("n") - 1).cast("long").alias("repeated_rows"),
        weighted(found["null_price"]).alias("null_price_rows"),
        weighted(found["bad_range"]).alias("bad_range_rows"),
        weighted(found["nonpositive"]).alias("nonpositive_rows"),
        weighted(found["weekend"]).alias("weekend_rows"),
    )
    versions = (rows.groupBy("symbol", "day", *VALUE_COLUMNS).agg(F.lit(1).alias("v"))
                .groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("versions")))
    restated = (versions.groupBy("symbol")
                .agg(F.count(F.when(F.col("versions") > 1, 1)).alias("restated_days")))
    return (per_symbol.join(restated, "symbol", "left")
            .select("symbol", "landed_rows", "repeated_rows",
                    F.coalesce("restated_days", F.lit(0)).cast("long").alias("restated_days"),
                    "null_price_rows", "bad_range_rows", "nonpositive_rows",
                    "weekend_rows"))


def restatements(landing: DataFrame) -> DataFrame:
    """Symbol-days delivered with differing values, with the first and latest close."""
    rows = landing.select(
        clean_symbol("symbol").alias("symbol"), exchange_date("date").alias("date"),
        *VALUE_COLUMNS, "fetched_at", "batch_id",
        F.col("symbol").alias("landed_symbol"), F.col("date").alias("landed_ts"))
    order = ["fetched_at", "batch_id", "landed_symbol", "landed_ts"]
    probe = F.struct(*[F.col(c) for c in order], F.col("close"))
    per_version = rows.groupBy("symbol", "date", *VALUE_COLUMNS).agg(
        F.min(probe).alias("first"), F.max(probe).alias("last"))
    per_day = per_version.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("versions"), F.min("first").alias("first"),
        F.max("last").alias("last"))

    def nan_null(c):
        return F.when(~F.isnan(c), c)

    return (per_day.where(F.col("versions") > 1)
            .select("symbol", "date", F.col("versions").cast("long").alias("versions"),
                    F.col("first.fetched_at").alias("first_fetched_at"),
                    nan_null(F.col("first.close")).alias("first_close"),
                    F.col("last.fetched_at").alias("last_fetched_at"),
                    nan_null(F.col("last.close")).alias("last_close")))


def compare_counts(left: DataFrame, right: DataFrame, left_name: str,
                   right_name: str, key: str = "symbol") -> DataFrame:
    """Rows per key in two tables side by side; a missing side counts 0."""
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias(left_name))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias(right_name))
    return (lc.join(rc, key, "full_outer")
            .select(key, F.coalesce(left_name, F.lit(0)).cast("long").alias(left_name),
                    F.coalesce(right_name, F.lit(0)).cast("long").alias(right_name)))


def _gap_weekdays(bars: DataFrame, key: str = "symbol", ts: str = "date") -> DataFrame:
    """Each bar with the Monday-Friday dates strictly between it and the previous bar."""
    w = Window.partitionBy(key).orderBy(ts)
    prev = F.lag(ts, 1).over(w)
    between = F.sequence(F.date_add(F.col("_prev"), 1), F.date_sub(F.col(ts), 1))
    gaps = F.filter(between, lambda d: F.weekday(d) < 5)
    return (bars.select(key, ts).withColumn("_prev", prev)
            .withColumn("gap", F.when(F.datediff(F.col(ts), F.col("_prev")) > 1, gaps)
                        .otherwise(F.array().cast("array<date>")))
            .drop("_prev"))


def coverage(bars: DataFrame, key: str = "symbol", ts: str = "date") -> DataFrame:
    """First and last date, bar count and the weekdays without a bar inside the span.

    Missing weekdays come from the gaps between consecutive bars, so no
    calendar is generated and nothing is joined; exchange holidays count as
    missing. A key's list is bounded by the days in its span.
    """
    gaps = _gap_weekdays(bars, key, ts)
    return gaps.groupBy(key).agg(
        F.min(ts).alias("first_date"), F.max(ts).alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("bar_rows"),
        F.sort_array(F.flatten(F.collect_list("gap"))).alias("missing_dates"),
    ).select(key, "first_date", "last_date", "bar_rows",
             F.size("missing_dates").cast("long").alias("missing_weekdays"),
             "missing_dates")


def missing_business_days(bars: DataFrame, key: str = "symbol", ts: str = "date") -> DataFrame:
    """One row per key and weekday without a bar inside the key's own span."""
    gaps = _gap_weekdays(bars, key, ts)
    return (gaps.select(key, F.explode("gap").alias(ts))
            .select(key, ts, F.weekday(ts).alias("weekday")))
