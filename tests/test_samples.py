"""Samples, splits and folds against small goldens."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barloom.operators import samples as S

from .helpers import bars_frame


def test_sequences_golden(spark):
    df = bars_frame(spark, [10.0, 11.0, 11.0, 9.0, 12.0, 13.0])
    rows = S.make_sequences(df, ["close"], "close", 3, 1).orderBy("sample_index").collect()
    assert [[v[0] for v in r["x"]] for r in rows] == [[10, 11, 11], [11, 11, 9], [11, 9, 12]]
    assert [r["y"] for r in rows] == [[9.0], [12.0], [13.0]]
    split = S.split_by_fraction(S.make_sequences(df, ["close"], "close", 3, 1), 0.8)
    assert [r["split"] for r in split.orderBy("sample_index").collect()] == ["train", "train", "test"]
    last = S.make_sequences(df, ["close"], "close", 3, 1, last_only=True).collect()
    assert len(last) == 1 and last[0]["sample_index"] == 2


def test_incomplete_rows_are_removed_before_numbering(spark):
    df = bars_frame(spark, [1.0, None, 2.0, 3.0, 4.0, 5.0])
    rows = S.make_sequences(df, ["close"], "close", 2, 1).orderBy("sample_index").collect()
    assert [[v[0] for v in r["x"]] for r in rows] == [[1, 2], [2, 3], [3, 4]]


def test_short_series_give_no_samples(spark):
    df = bars_frame(spark, [float(i) for i in range(60)])
    assert S.make_sequences(df, ["close"], "close", 60, 1).count() == 0
    e = S.eligible_series(df, ["close"], cutoff="2000-01-01").first()
    assert e["n_samples"] == 0 and e["status"] == "no_test_samples"


def test_walk_forward_fold_sizes(spark):
    rows = [("A", i, dt.date(2020, 1, 1) + dt.timedelta(days=i), "train" if i < 100 else "test")
            for i in range(550)]
    split = spark.createDataFrame(rows, "symbol string, sample_index long, label_date date, "
                                        "split string")
    folds = S.walk_forward_folds(split, 200).orderBy("fold").collect()
    assert [f["n_test"] for f in folds] == [200, 200, 50]
    assert [f["n_train"] for f in folds] == [100, 300, 500]
    assert folds[0]["train_end"] == dt.date(2020, 1, 1) + dt.timedelta(days=99)
    assert sum(f["n_test"] for f in folds) == 450


def test_validation_tail_is_contiguous(spark):
    rows = [("A", i, dt.date(2020, 1, 1) + dt.timedelta(days=i)) for i in range(50)]
    df = spark.createDataFrame(rows, "symbol string, sample_index long, label_date date")
    roles = [r["role"] for r in S.validation_tail(S.split_by_fraction(df)).orderBy(
        "sample_index").collect()]
    assert roles == ["train"] * 36 + ["validation"] * 4 + ["test"] * 10


def test_split_by_date_uses_label_date(spark):
    df = bars_frame(spark, [float(i) for i in range(10)], start=dt.date(2020, 12, 27))
    seq = S.split_by_date(S.make_sequences(df, ["close"], "close", 3, 1), "2021-01-01")
    first_test = seq.where(F.col("split") == "test").agg(F.min("label_date")).first()[0]
    assert first_test == dt.date(2021, 1, 1)
