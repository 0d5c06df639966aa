"""Versions, adjustments and checks of delivered bars, on small landings made up for the tests."""

import datetime as dt

import pytest

from barloom.operators import deliveries as D
from barloom.operators import risk
from barloom.operators.bars import normalize_bars
from barloom.operators.drift import feature_drift
from barloom.operators.quality import checked_rows
from barloom.schema import LANDING_SCHEMA

from .helpers import bars_frame


def day(n: int) -> dt.date:
    return dt.date(2020, 3, 1 + n)


def landing(spark, rows):
    """Rows (day, fetched on day, close, dividend, split, symbol); each takes one price all day."""
    out = []
    for i, (n, fetched, close, dividend, split, symbol) in enumerate(rows):
        at = dt.datetime(2020, 3, 1 + n, 5)
        out.append((i, dt.datetime(2020, 3, 1 + fetched, 22), symbol, at, *[close] * 4, 100,
                    float(dividend), float(split)))
    return spark.createDataFrame(out, LANDING_SCHEMA)


def test_versions(spark):
    """Repeats add nothing, a return to an older price is a version, and one holds at any time."""
    nan = float("nan")
    rows = landing(spark, [(1, 1, 10.0, 0, 0, "A"), (1, 2, 10.0, 0, 0, " a"), (1, 3, 11.0, 0, 0, "A"),
                           (1, 4, 10.0, 0, 0, "A"), (1, 5, 10.0, nan, 0, "A"), (1, 6, 10.0, nan, 0, "A"),
                           (2, 2, nan, 0, 0, "A"), (2, 3, None, 0, 0, "A"), (1, 1, 5.0, 0, 0, " ")])
    versions = D.bar_versions(rows)
    got = [(r.date, r.version, r.close, r.valid_from.day - 1, r.valid_to and r.valid_to.day - 1)
           for r in versions.orderBy("date", "version").collect()]
    assert got == [(day(1), 1, 10.0, 1, 3), (day(1), 2, 11.0, 3, 4), (day(1), 3, 10.0, 4, 5),
                   (day(1), 4, 10.0, 5, None), (day(2), 1, None, 2, None)]
    assert [(r.date, r.close) for r in D.known_at(versions, "2020-03-04 23:00:00").collect()] == [
        (day(1), 11.0), (day(2), None)]


def test_adjustments(spark):
    """A dividend of 1 after a close of 100, then a split of 2: three bars fetched on their days."""
    rows = [(1, 1, 100.0, 0, 0, "A"), (2, 2, 98.0, 1, 0, "A"), (3, 3, 50.0, 0, 2, "A")]
    bars = normalize_bars(landing(spark, [*rows, (1, 1, 7.0, 0, 0, "B"), (2, 2, 7.0, float("nan"), 0, "B")]))
    got = {(r.symbol, r.date): r for r in D.adjusted_bars(bars).collect()}
    assert [got["A", day(n)].factor for n in (1, 2, 3)] == pytest.approx([0.495, 0.5, 1])
    assert [got["A", day(n)].close for n in (1, 2, 3)] == pytest.approx([49.5, 49, 50])
    assert [got["A", day(n)].volume for n in (1, 2, 3)] == [200, 200, 100]
    assert [(r.factor, r.close) for k, r in got.items() if k[0] == "B"] == [(1, 7)] * 2
    stale = D.stale_histories(bars).collect()
    assert [tuple(r) for r in stale] == [("A", day(3), 2, day(1), day(2))]
    late = normalize_bars(landing(spark, [(n, 9, *r) for n, _, *r in rows]))
    assert D.stale_histories(late).count() == 0


def test_causes_of_restatements(spark):
    """Halved after a split: an adjustment. Halved before it, or by another ratio: a correction."""
    rows = landing(spark, [(1, 1, 100.0, 0, 0, "A"), (3, 3, 50.0, 0, 2, "A"), (1, 4, 50.0, 0, 0, "A"),
                           (1, 5, 49.0, 0, 0, "A"), (1, 6, None, 0, 0, "A")])
    got = D.classified_restatements(D.bar_versions(rows), normalize_bars(rows)).orderBy("version").collect()
    assert [(r.version, r.close_ratio, r.cause) for r in got] == [
        (2, 0.5, "adjustment"), (3, 0.98, "correction"), (4, None, "correction")]


def test_reasons(spark):
    """2020-03-01 was a Sunday; every fault of a row is named."""
    rows = checked_rows(landing(spark, [(0, 1, 0.0, 0, 0, "A"), (2, 2, None, 0, 0, " "), (2, 2, 5.0, 0, 0, "A")]))
    assert sorted(r.reasons for r in rows.collect()) == [
        [], ["empty_symbol", "null_price"], ["nonpositive", "weekend"]]


def test_drawdown(spark):
    bars = bars_frame(spark, [10.0, 12.0, 9.0, 12.0, 8.0, 11.0]).union(
        bars_frame(spark, [1.0, None, 0.0, 2.0], "UP")).union(bars_frame(spark, [None], "NONE"))
    got = {r.symbol: r for r in risk.drawdowns(bars).collect()}
    start = dt.date(2020, 1, 6)
    assert got["A"].max_drawdown == pytest.approx(-1 / 3)
    assert tuple(got["A"])[2:] == (start + dt.timedelta(3), start + dt.timedelta(4), None)
    assert tuple(got["UP"]) == ("UP", 0.0, None, None, None)
    assert tuple(got["NONE"]) == ("NONE", None, None, None, None)


def test_gaps_do_not_blank_later_betas(spark):
    """Returns are twice the index's; the row without one is passed over."""
    index = [0.01, -0.02, 0.03, 0.01, 0.02, -0.01]
    rows = [(s, day(i), None if s == "A" and i == 2 else k * r)
            for s, k in (("IX", 1.0), ("A", 2.0)) for i, r in enumerate(index)]
    returns = spark.createDataFrame(rows, "symbol string, date date, daily_return double")
    got = {(r.symbol, r.date): r.beta_3 for r in risk.rolling_beta(returns, " ix", 3).collect()}
    assert [got["A", day(i)] for i in range(6)] == [None, None, None, *[pytest.approx(2)] * 3]
    assert [got["IX", day(i)] for i in range(6)] == [None, None, *[pytest.approx(1)] * 4]


def test_trading(spark):
    """Long on days 1 and 3; day 4 doesn't move, and day 5 has no usable close."""
    rows = [("A", day(i), *r) for i, r in enumerate([(10.0, 11.0, 10.5), (11.0, 10.0, 10.9), (10.0, 8.0, 12.0),
                                                     (8.0, 8.0, None), (8.0, 0.0, 9.0)])]
    days = risk.trading_days(spark.createDataFrame(
        rows, "symbol string, label_date date, last_close double, y_true double, y_pred double"))
    got = tuple(risk.trading_results(days).first())
    assert got == ("A", 4, 2, pytest.approx(2 / 3), pytest.approx(1.1 * 0.8 - 1), pytest.approx(8 / 10 - 1))


def test_drift(spark):
    rows = [(s, day(i), float(v)) for s in ("A", "B") for i, v in enumerate([1, 2, 3, 4, 3, 4, 5, 6])]
    rows = spark.createDataFrame(rows, "symbol string, date date, close double").where("symbol = 'A' OR close < 3")
    got = feature_drift(rows, ["close"], "2020-03-05").collect()
    assert [tuple(r) for r in got] == [("A", "close", 4, 4, 0.0, 0.5, 0.5)]
