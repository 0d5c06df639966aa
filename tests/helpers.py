"""Small frames that tests build themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])


def days(n: int, start: dt.date = dt.date(2020, 1, 6)) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range(n)]


def bars_frame(spark, closes, symbol="A", volumes=None, spread=1.0, start=dt.date(2020, 1, 6)):
    """Bars with high = close + spread and low = close - spread (None closes stay None)."""
    volumes = volumes or [100 * (i + 1) for i in range(len(closes))]
    rows = []
    for d, c, v in zip(days(len(closes), start), closes, volumes):
        hi = None if c is None else c + spread
        lo = None if c is None else c - spread
        rows.append((symbol, d, c, hi, lo, c, v))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected), (values, expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None, (values, expected)
        else:
            assert v is not None and abs(v - e) <= tol * max(1.0, abs(e)), (values, expected)
