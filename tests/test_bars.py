"""Landing to bar table: normalization, batch-by-batch ingest and its laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from barloom.operators import bars as B
from barloom.plans import ingest as G
from barloom.schema import LANDING_SCHEMA
from barloom.sources.tables import read_landing

UTC = dt.timezone.utc


def _ts(y, m, d, h=5):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def landing(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_first_delivery_wins_and_odd_rows_are_kept(spark):
    nan = float("nan")
    rows = [
        # batch, fetched_at, symbol, date, o, h, l, c, v, div, split
        (2, _ts(2020, 1, 8, 6), " abc", _ts(2020, 1, 6), 1.0, 2.0, 0.5, 1.5, 10, 0.0, 0.0),
        (1, _ts(2020, 1, 7, 6), "ABC", _ts(2020, 1, 6), 1.1, 2.1, 0.6, 1.6, 11, 0.0, 0.0),
        (1, _ts(2020, 1, 7, 6), "ABC", _ts(2020, 1, 6), 1.1, 2.1, 0.6, 1.6, 11, 0.0, 0.0),
        (1, _ts(2020, 1, 7, 6), "ABC ", _ts(2020, 1, 7), nan, nan, nan, nan, None, 0.0, 0.0),
        (1, _ts(2020, 1, 7, 6), "abc", _ts(2020, 1, 11), 3.0, 1.0, 2.0, 0.0, 0, 0.0, 0.0),
        (1, _ts(2020, 1, 7, 6), "   ", _ts(2020, 1, 7), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0),
    ]
    out = {(r["symbol"], r["date"]): r for r in B.normalize_bars(landing(spark, rows)).collect()}
    assert set(out) == {("ABC", dt.date(2020, 1, 6)), ("ABC", dt.date(2020, 1, 7)),
                        ("ABC", dt.date(2020, 1, 11))}
    assert out[("ABC", dt.date(2020, 1, 6))]["close"] == 1.6
    gap = out[("ABC", dt.date(2020, 1, 7))]
    assert gap["open"] is None and gap["close"] is None and gap["volume"] is None
    weekend = out[("ABC", dt.date(2020, 1, 11))]
    assert weekend["high"] == 1.0 and weekend["low"] == 2.0 and weekend["close"] == 0.0


def test_new_york_date_of_landed_timestamp(spark):
    rows = [(1, _ts(2020, 7, 2, 6), "X", _ts(2020, 7, 1, 4), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0),
            (1, _ts(2020, 12, 2, 6), "X", _ts(2020, 12, 1, 5), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0)]
    dates = sorted(r["date"] for r in B.normalize_bars(landing(spark, rows)).collect())
    assert dates == [dt.date(2020, 7, 1), dt.date(2020, 12, 1)]


def test_later_deliveries_never_change_existing_bars(spark, sf_dir):
    land = read_landing(spark, sf_dir)
    base = B.normalize_bars(land)
    late = land.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 3650 DAYS")) \
        .withColumn("close", F.col("close") + 1)
    again = B.normalize_bars(land.unionByName(late).unionByName(land))
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0


def small_landing(spark):
    """Made-up deliveries over six batches: backfill, daily rows, a late bar, a
    restated price, a repeated delivery and ticker variants."""
    nan = float("nan")
    rows = []
    for day in range(6, 11):
        rows.append((1, _ts(2020, 1, 11, 6), "ABC", _ts(2020, 1, day), 1.0, 2.0, 0.5, day + 0.0,
                     100, 0.0, 0.0))
    for b, day in [(2, 13), (3, 14), (4, 15), (5, 16), (6, 17)]:
        rows.append((b, _ts(2020, 1, day + 1, 6), "ABC", _ts(2020, 1, day), 1.0, 2.0, 0.5,
                     day + 0.0, 100, 0.0, 0.0))
        rows.append((b, _ts(2020, 1, day + 1, 6), " xyz", _ts(2020, 1, day), 5.0, 6.0, 4.0,
                     5.5, None if b == 4 else 7, 0.0, 0.0))
    rows.append((4, _ts(2020, 1, 16, 6), "ABC", _ts(2020, 1, 13), 1.0, 2.0, 0.5, 99.0, 100,
                 0.0, 0.0))
    rows.append((5, _ts(2020, 1, 17, 6), "abc", _ts(2020, 1, 3), 1.0, 2.0, 0.5, 3.0, 100,
                 0.0, 0.0))
    rows.append((5, _ts(2020, 1, 17, 6), "abc", _ts(2020, 1, 3), 1.0, 2.0, 0.5, 3.0, 100,
                 0.0, 0.0))
    rows.append((6, _ts(2020, 1, 18, 6), "XYZ ", _ts(2020, 1, 4), nan, nan, nan, nan, None,
                 0.0, 0.0))
    return landing(spark, rows)


def test_batch_by_batch_ingest_equals_one_job(spark):
    land = small_landing(spark).persist()
    ids = [r[0] for r in land.select("batch_id").distinct().orderBy("batch_id").collect()]
    table = os.path.join(tempfile.mkdtemp(prefix="bars-"), "t")
    cut = len(ids) // 2
    first = G.ingest_batches(land, table, ids[:cut])
    # Stop after half of the batches, then restart from the beginning.
    rest = G.ingest_batches(land, table, ids)
    assert sum(n for _, n in rest[:cut]) == 0
    stored = spark.read.parquet(table)
    whole = B.bars_from_batches(land)
    assert stored.count() == stored.select("symbol", "date").distinct().count()
    assert stored.exceptAll(whole).count() == 0 and whole.exceptAll(stored).count() == 0
    assert sum(n for _, n in first) + sum(n for _, n in rest) == whole.count() == 17
    # The restated price of a stored day is ignored; the late bar for a new day is kept.
    got = {(r["symbol"], r["date"]): r["close"] for r in stored.collect()}
    assert got[("ABC", dt.date(2020, 1, 13))] == 13.0
    assert got[("ABC", dt.date(2020, 1, 3))] == 3.0 and ("XYZ", dt.date(2020, 1, 4)) in got
    # Applying the newest batch again adds nothing.
    assert G.append_batch(land, ids[-1], table) == 0


def test_append_new_bars_is_the_difference(spark, small_dir):
    land = read_landing(spark, small_dir)
    newest = land.agg(F.max("batch_id")).first()[0]
    before = B.bars_from_batches(land.where(F.col("batch_id") < newest))
    added = G.append_new_bars(spark, small_dir)
    assert added.join(before, ["symbol", "date"], "left_semi").count() == 0
    after = B.bars_from_batches(land)
    assert before.unionByName(added).exceptAll(after).count() == 0
    assert after.count() == before.count() + added.count()


def test_append_new_bars_adds_to_the_stored_table(spark, small_dir, tmp_path):
    table = str(tmp_path / "bars")
    added = G.append_new_bars(spark, small_dir, table_path=table).count()
    whole = B.bars_from_batches(read_landing(spark, small_dir))
    stored = spark.read.parquet(table)
    assert added > 0 and stored.exceptAll(whole).count() == 0 == whole.exceptAll(stored).count()
    assert G.append_new_bars(spark, small_dir, table_path=table).count() == 0


def test_backfill_can_be_rerun_and_counts_each_batch(spark, tmp_path):
    land, table = small_landing(spark), str(tmp_path / "bars")
    earlier = G.backfill_bar_table(land.where("batch_id < 5"), table)
    later = G.backfill_bar_table(land, table)
    assert G.backfill_bar_table(land, table).count() == 0
    stored, whole = spark.read.parquet(table), B.bars_from_batches(land)
    assert stored.exceptAll(whole).count() == 0 == whole.exceptAll(stored).count()
    counts = dict(spark.read.parquet(f"{table}_batches").collect())
    assert counts == dict(earlier.union(later).collect()) == dict(
        B.rows_added_per_batch(whole).collect())


def test_plan_incremental_ranges(spark):
    bars = spark.createDataFrame([("A", dt.date(2025, 12, 30)), ("B", dt.date(2025, 12, 31)),
                                  ("C", dt.date(2025, 1, 2))], "symbol string, date date")
    universe = spark.createDataFrame([("A",), ("B",), ("D",)], "symbol string")
    got = {r["symbol"]: r for r in B.plan_incremental(bars, universe, "2026-01-01").collect()}
    assert set(got) == {"A", "D"}
    assert got["A"]["start_date"] == dt.date(2025, 12, 31)
    assert got["A"]["end_date"] == dt.date(2025, 12, 31)
    assert got["D"]["last_date"] is None and got["D"]["start_date"] is None


def test_parse_universe_weights(spark):
    rows = [(1, "top", " abc", "A, Inc. (ABC)", None, " 0.41 %", None, dt.date(2025, 1, 1)),
            (2, "top", "ABC", "dup", None, "9%", 2, dt.date(2025, 1, 1)),
            (3, "top", None, "none", None, "1%", 3, dt.date(2025, 1, 1)),
            (4, "top", "xyz", "Ørn", "Energy", "n/a", 4, dt.date(2025, 1, 1)),
            (5, "top", "q", "q", "Energy", "", 5, dt.date(2025, 1, 1)),
            (6, "top", "w", "w", "Energy", "6.05%", 6, dt.date(2025, 1, 1))]
    cons = spark.createDataFrame(
        rows, "entry_id long, list_name string, symbol string, security string, sector string, "
              "weight_text string, rank int, as_of date")
    got = {r["symbol"]: r for r in B.parse_universe(cons).collect()}
    assert set(got) == {"ABC", "XYZ", "Q", "W"}
    assert got["ABC"]["weight_pct"] == 0.41 and got["ABC"]["security"] == "A, Inc. (ABC)"
    assert got["XYZ"]["weight_pct"] is None and got["Q"]["weight_pct"] is None
    assert got["W"]["weight_pct"] == 6.05 and got["XYZ"]["security"] == "Ørn"
