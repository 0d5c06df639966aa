"""Profile operators against brute-force NumPy and pandas versions."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from barloom.operators import profile as P
from barloom.plans import profile

from .conftest import assert_same_rows, rows_of_spark


def _values_frame(spark, groups):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


def test_histogram_bins_and_constant(spark):
    vals = [0.0, 0.5, 1.0, 1.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    h = P.histogram(df, "x", 4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 0, 1, 2] and h[3]["upper"] == 1.0
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    c = P.histogram(const, "x", 3).orderBy("bin").collect()
    assert [r["count"] for r in c] == [2, 0, 0] and all(r["lower"] == 2.0 for r in c)


def test_box_stats_against_numpy(spark):
    rnd = random.Random(2)
    vals = [rnd.gauss(0, 1) for _ in range(3000)] + [15.0, -12.0]
    df = spark.createDataFrame([(v,) for v in vals], "a double")
    r = P.box_stats(df, ["a"], accuracy=1000).first()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    arr = np.array(vals)
    assert abs(r["q1"] - q1) < 1e-12 and abs(r["q3"] - q3) < 1e-12
    assert r["lower_whisker"] == arr[arr >= lo].min()
    assert r["upper_whisker"] == arr[arr <= hi].max()
    assert r["outliers"] == int(((arr < lo) | (arr > hi)).sum())


def test_correlations_pairwise_complete_and_constant(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(500):
        a = rnd.gauss(0, 1)
        b = a * 2 + rnd.gauss(0, 0.1) if i % 7 else None
        rows.append((a, b, 5.0, -a if i % 3 else None))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(6)
    got = {(r["col_a"], r["col_b"]): r for r in P.correlation_pairs(df, list("abcd")).collect()}
    assert got[("a", "c")]["r"] is None and got[("b", "c")]["r"] is None
    arr = np.array([[np.nan if v is None else v for v in r] for r in rows])
    for x, y in [("a", "b"), ("a", "d"), ("b", "d")]:
        i, j = "abcd".index(x), "abcd".index(y)
        ok = ~np.isnan(arr[:, i]) & ~np.isnan(arr[:, j])
        want = np.corrcoef(arr[ok, i], arr[ok, j])[0, 1]
        assert got[(x, y)]["n_pairs"] == ok.sum()
        assert abs(got[(x, y)]["r"] - want) < 1e-9
    by = P.correlation_pairs(df.withColumn("s", F.lit("k")), list("abcd"), ["s"]).collect()
    for r in by:
        ref = got[(r["col_a"], r["col_b"])]
        assert (r["r"] is None) == (ref["r"] is None)
        if r["r"] is not None:
            assert abs(r["r"] - ref["r"]) < 1e-9


def test_top_correlations_each_pair_once(spark):
    pairs = spark.createDataFrame(
        [("a", "b", 10, 1.0, 0, 1), ("a", "c", 10, 0.9, 0, 2), ("b", "c", 10, 0.9, 1, 2),
         ("a", "d", 10, -0.5, 0, 3), ("b", "d", 10, -1.0, 1, 3), ("c", "d", 10, None, 2, 3)],
        "col_a string, col_b string, n_pairs long, r double, pos_a int, pos_b int")
    got = [(r["direction"], r["rank"], r["col_a"], r["col_b"])
           for r in P.top_correlations(pairs, 2).orderBy("direction", "rank").collect()]
    assert got == [("highest", 1, "a", "c"), ("highest", 2, "b", "c"),
                   ("lowest", 1, "a", "d"), ("lowest", 2, "a", "c")]


def test_mean_ranking_is_dense_and_ordered(spark):
    rows = [(f"S{i:03d}", float(i % 17)) for i in range(300)]
    df = spark.createDataFrame(rows, "symbol string, volatility_20 double")
    got = P.mean_ranking(df).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 301))
    keys = [(r["mean_volatility"], r["symbol"]) for r in got]
    assert keys == sorted(keys)


def test_describe_against_pandas(spark):
    import pandas as pd
    rnd = random.Random(9)
    rows = [(rnd.gauss(5, 2), None if i % 5 == 0 else float(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "x double, y double")
    got = {r["column"]: r for r in P.describe(df, ["x", "y"]).collect()}
    pdf = pd.DataFrame(rows, columns=["x", "y"])
    for c in ["x", "y"]:
        s = pdf[c].dropna()
        assert got[c]["n"] == len(s)
        for k, v in [("mean", s.mean()), ("std", s.std()), ("min", s.min()),
                     ("p25", s.quantile(0.25)), ("p50", s.quantile(0.5)),
                     ("p75", s.quantile(0.75)), ("max", s.max())]:
            assert abs(got[c][k] - v) < 1e-9 * max(1, abs(v)), (c, k)


def test_correlations_merge_uneven_partitions(spark):
    # Rows are placed by a made-up partition id: some partitions are empty, one
    # holds no values of b, and offsets differ by partition so means must shift.
    rnd = random.Random(9)
    rows = []
    for i in range(900):
        part = i % 11
        a = rnd.gauss(part * 100.0, 1)
        b = None if part == 3 else a * -0.5 + rnd.gauss(0, 2)
        c = rnd.gauss(0, 1) if i % 4 else None
        rows.append((part, a, b, c))
    df = (spark.createDataFrame(rows, "p int, a double, b double, c double")
          .repartition(17, "p").drop("p"))
    got = {(r["col_a"], r["col_b"]): r for r in P.correlation_pairs(df, list("abc")).collect()}
    arr = np.array([[np.nan if v is None else v for v in r[1:]] for r in rows])
    for x, y in [("a", "b"), ("a", "c"), ("b", "c")]:
        i, j = "abc".index(x), "abc".index(y)
        ok = ~np.isnan(arr[:, i]) & ~np.isnan(arr[:, j])
        want = np.corrcoef(arr[ok, i], arr[ok, j])[0, 1]
        assert got[(x, y)]["n_pairs"] == ok.sum()
        assert abs(got[(x, y)]["r"] - want) < 1e-9


def test_report_finds_quartiles_once(spark, small_dir, monkeypatch, tmp_path):
    """The box statistics of the whole report take their quartiles from its column summary."""
    find, calls = P.interpolated_quantiles, []
    monkeypatch.setattr(P, "interpolated_quantiles", lambda *args, **named: (calls.append(args), find(*args, **named))[1])
    parts = {r["part"]: r["path"] for r in profile.eda_profile_report(spark, small_dir, str(tmp_path / "report")).collect()}
    assert len(calls) == 1
    assert_same_rows(rows_of_spark(spark.read.parquet(parts["indicator_box_stats"])),
                     rows_of_spark(profile.indicator_box_stats(spark, small_dir)), 1)
