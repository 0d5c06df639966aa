"""Indicators against a small hand-computed golden and edge cases."""

from __future__ import annotations

import random

from barloom.operators import indicators as I

from .helpers import approx, bars_frame, by_date

CLOSES = [10.0, 11.0, 11.0, 9.0, 12.0, 13.0]


def test_golden_window_indicators(spark):
    df = bars_frame(spark, CLOSES)
    approx(by_date(I.with_sma(df, n=3), "sma_20"),
           [None, None, 10.666667, 10.333333, 10.666667, 11.333333])
    approx(by_date(I.with_rolling_std(df, n=3), "volatility_20"),
           [None, None, 0.577350, 1.154701, 1.527525, 2.081666])
    approx(by_date(I.with_rsi(df, n=3), "rsi_14"), [None, None, 100, 33.333333, 60, 66.666667])
    approx(by_date(I.with_true_range(df), "true_range"), [2, 2, 2, 3, 4, 2])
    approx(by_date(I.with_atr(df, n=3), "atr_14"), [None, None, 2, 2.333333, 3, 3])
    assert by_date(I.with_obv(df), "obv") == [0, 200, 200, -200, 300, 900]
    approx(by_date(I.with_daily_return(df), "daily_return"),
           [None, 0.1, 0, -0.181818, 0.333333, 0.083333])


def test_golden_ema(spark):
    df = bars_frame(spark, CLOSES)
    approx(by_date(I.with_ema(df, span=3), "ema"), [10, 10.5, 10.75, 9.875, 10.9375, 11.96875])


def test_constant_series(spark):
    df = bars_frame(spark, [5.0] * 40)
    assert all(v is None for v in by_date(I.with_rsi(df), "rsi_14"))
    sd = by_date(I.with_rolling_std(df), "volatility_20")
    assert sd[:19] == [None] * 19 and all(v == 0.0 for v in sd[19:])
    m = I.with_macd(df).orderBy("date").collect()
    assert all(r["macd"] == 0 and r["macd_signal"] == 0 and r["macd_hist"] == 0 for r in m)
    approx(by_date(I.with_ema(df, 12), "ema"), [5.0] * 40)


def test_strictly_rising_rsi_is_100_from_row_14(spark):
    df = bars_frame(spark, [float(i) for i in range(1, 31)])
    rsi = by_date(I.with_rsi(df), "rsi_14")
    assert rsi[:13] == [None] * 13 and all(v == 100.0 for v in rsi[13:])


def test_zero_previous_close_gives_null_return(spark):
    df = bars_frame(spark, [1.0, 0.0, 2.0])
    approx(by_date(I.with_daily_return(df), "daily_return"), [None, -1.0, None])


def test_symbols_do_not_affect_each_other_and_order_does_not_matter(spark):
    rnd = random.Random(7)
    a = [100 + rnd.gauss(0, 2) for _ in range(80)]
    b = [50 + rnd.gauss(0, 1) for _ in range(70)]
    one = I.add_indicators(bars_frame(spark, a, "A")).collect()
    both_rows = (bars_frame(spark, a, "A").collect() + bars_frame(spark, b, "B").collect())
    rnd.shuffle(both_rows)
    both = spark.createDataFrame(both_rows, bars_frame(spark, a, "A").schema).repartition(5)
    mixed = {r["date"]: r for r in I.add_indicators(both).where("symbol = 'A'").collect()}
    for r in one:
        other = mixed[r["date"]]
        for k, v in r.asDict().items():
            if isinstance(v, float):
                assert abs(v - other[k]) < 1e-9, k
            else:
                assert v == other[k], k


def test_forward_fill_keeps_leading_gaps(spark):
    df = bars_frame(spark, [None, None, 3.0, None, 5.0, None])
    assert by_date(I.forward_fill(df, ["close"]), "close") == [None, None, 3.0, 3.0, 5.0, 5.0]
    twice = I.forward_fill(I.forward_fill(df, ["close"]), ["close"])
    assert by_date(twice, "close") == [None, None, 3.0, 3.0, 5.0, 5.0]


def test_macd_null_only_before_first_close(spark):
    df = bars_frame(spark, [None, None, 10.0, None, 12.0])
    m = I.with_macd(df).orderBy("date").collect()
    assert m[0]["macd"] is None and m[1]["macd"] is None
    assert m[2]["macd"] == 0.0 and m[3]["macd"] == 0.0
    assert m[4]["macd"] is not None and m[4]["macd"] > 0


def test_panel_warmup_nulls(spark):
    rnd = random.Random(3)
    df = bars_frame(spark, [100 + rnd.random() for _ in range(60)])
    rows = I.add_indicators(df).orderBy("date").collect()
    lead = {c: sum(1 for r in rows if r[c] is None) for c in rows[0].asDict()}
    assert lead["sma_20"] == 19 and lead["volatility_20"] == 19 and lead["bb_upper"] == 19
    assert lead["rsi_14"] == 13 and lead["atr_14"] == 13
    assert lead["close_lag_5"] == 5 and lead["volume_lag_3"] == 3
    assert lead["daily_return"] == 1 and lead["macd_hist_slope"] == 1 and lead["macd"] == 0


def test_smoothed_indicators_match_recurrences(spark):
    rnd = random.Random(11)
    closes = [100 + rnd.gauss(0, 1) for _ in range(40)]
    rows = I.with_smoothed_indicators(bars_frame(spark, closes)).orderBy("date").collect()
    rsi = [r["rsi_wilder"] for r in rows]
    assert rsi[:14] == [None] * 14 and all(v is not None for v in rsi[14:])
    ch = [closes[i] - closes[i - 1] for i in range(1, len(closes))]
    g = sum(max(c, 0) for c in ch[:14]) / 14
    lo = sum(max(-c, 0) for c in ch[:14]) / 14
    approx([rsi[14]], [100 * g / (g + lo)])
    g = g + (max(ch[14], 0) - g) / 14
    lo = lo + (max(-ch[14], 0) - lo) / 14
    approx([rsi[15]], [100 * g / (g + lo)])
    assert rows[0]["obv_seeded"] == 100


def test_seeded_macd_has_33_leading_nulls(spark):
    rnd = random.Random(5)
    df = bars_frame(spark, [100 + rnd.gauss(0, 1) for _ in range(60)])
    sig = by_date(I.with_macd_seeded(df), "macd_signal")
    assert sig[:33] == [None] * 33 and all(v is not None for v in sig[33:])
