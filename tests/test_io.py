"""Sources and sinks: round trips through files in a temporary folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from barloom.sources.files import read_bars, read_results, read_universe, write_table

from .helpers import bars_frame


def test_bar_files_round_trip(spark):
    root = tempfile.mkdtemp(prefix="io-")
    bars = bars_frame(spark, [1.0, 2.0, None, 4.0]).select(
        F.col("date").cast("timestamp").alias("date"), "symbol", "open", "high", "low", "close",
        "volume")
    for fmt in ("csv", "parquet"):
        path = os.path.join(root, fmt)
        write_table(bars, path, fmt=fmt)
        back = read_bars(spark, path, fmt)
        assert back.exceptAll(bars).count() == 0 and bars.exceptAll(back).count() == 0
    append = os.path.join(root, "parquet")
    write_table(bars, append, mode="append")
    assert read_bars(spark, append).count() == 2 * bars.count()


def test_universe_with_quoted_commas(spark):
    root = tempfile.mkdtemp(prefix="io-")
    path = os.path.join(root, "list.csv")
    # Made-up membership lines, with a quoted company name holding commas.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Symbol,Security,Weight\n')
        fh.write('abc,"Alpha, Beta & Co., Inc.",6.05%\n')
        fh.write(' XYZ ,Øre Holdings,0.41%\n')
        fh.write('ABC,"Alpha, Beta & Co., Inc.",6.05%\n')
        fh.write(',Nameless,1%\n')
    got = sorted(r["symbol"] for r in read_universe(spark, path).collect())
    assert got == ["ABC", "XYZ"]


def test_result_files_stacked_by_name(spark):
    root = tempfile.mkdtemp(prefix="io-")
    for sym in ("AAA", "BBB"):
        df = spark.createDataFrame([(sym, 1.5), (sym, 2.5)], "Stock string, RMSE double")
        write_table(df.coalesce(1), os.path.join(root, f"{sym}_metrics"), fmt="csv")
    other = spark.createDataFrame([("x",)], "note string")
    write_table(other.coalesce(1), os.path.join(root, "notes"), fmt="json")
    stacked = read_results(spark, root, "*.csv", schema="Stock string, RMSE double")
    assert stacked.count() == 4
    assert stacked.select("source_file").distinct().count() == 2
    assert {r["Stock"] for r in stacked.collect()} == {"AAA", "BBB"}


def test_dates_survive_as_timestamps(spark):
    d = bars_frame(spark, [1.0]).select(F.col("date").cast("timestamp").alias("t")).first()["t"]
    assert d == dt.datetime(2020, 1, 6)
