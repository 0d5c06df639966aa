"""General panel helpers."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from barloom.operators import panel as PN

from .helpers import bars_frame


def test_select_and_drop(spark):
    df = bars_frame(spark, [1.0, None, 3.0])
    assert PN.select_features(df) == ["open", "high", "low", "close", "volume"]
    assert PN.drop_incomplete(df, ["close"]).count() == 2


def test_attach_sort_union_melt(spark):
    a = bars_frame(spark, [1.0, 2.0, 3.0], "A")
    b = bars_frame(spark, [4.0, 5.0], "B")
    u = PN.union_panels(a, b, tag="part", tags=["x", "y"])
    assert u.groupBy("part").count().orderBy("part").collect()[1]["count"] == 2
    extra = a.select("symbol", "date", (F.col("close") * 2).alias("double_close"))
    got = PN.attach_columns(a, extra).orderBy("date").collect()
    assert [r["double_close"] for r in got] == [2.0, 4.0, 6.0]
    rows = PN.sort_series(u.drop("part"), partitions=2).collect()
    for part in (rows,):
        keyed = [(r["symbol"], r["date"]) for r in part]
        assert sorted(keyed) == sorted(set(keyed))
    long = PN.melt(a.where(F.col("close") == 2.0), ["symbol"], ["open", "close"]).collect()
    assert sorted((r["variable"], r["value"]) for r in long) == [("close", 2.0), ("open", 2.0)]


def test_fill_and_parse(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "x double")
    assert sorted(r["x"] for r in PN.fill_missing(df, "x").collect()) == [1.0, 2.0, 3.0]
    assert sorted(r["x"] for r in PN.fill_missing(df, "x", 0.0).collect()) == [0.0, 1.0, 3.0]
    t = spark.createDataFrame([("2020-07-01T03:00:00Z",)], "s string")
    got = t.select(PN.parse_dates(F.to_timestamp("s"), tz="America/New_York").alias("d")).first()
    assert got["d"] == dt.date(2020, 6, 30)


def test_fit_grouped_isolates_failures(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("B", 0.0)], "g string, x double")

    def fit(pdf):
        if (pdf["x"] == 0).any():
            raise ValueError("zero in group")
        return pd.DataFrame({"g": [pdf["g"].iloc[0]], "mean": [pdf["x"].mean()]})

    out_schema = T.StructType([T.StructField("g", T.StringType()),
                               T.StructField("mean", T.DoubleType()),
                               T.StructField("status", T.StringType()),
                               T.StructField("error", T.StringType())])
    got = {r["g"]: r for r in PN.fit_grouped(df, ["g"], fit, out_schema).collect()}
    assert got["A"]["status"] == "ok" and got["A"]["mean"] == 1.5
    assert got["B"]["status"] == "error" and "zero in group" in got["B"]["error"]
