"""Properties of the panel and the splits, over generated series."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barloom.operators import indicators as I
from barloom.operators import samples as S

from .helpers import bars_frame

closes = st.lists(st.one_of(st.none(), st.floats(1, 1000, allow_nan=False)), min_size=25,
                  max_size=60)
SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return {(r["symbol"], r["date"]): r.asDict() for r in df.collect()}


def _same(a, b, tol=1e-9):
    assert a.keys() == b.keys()
    for k in a:
        for c, v in a[k].items():
            w = b[k][c]
            if isinstance(v, float) and isinstance(w, float):
                assert abs(v - w) <= tol * max(1, abs(v)), (k, c, v, w)
            else:
                assert v == w, (k, c, v, w)


@SETTINGS
@given(closes, st.integers(1, 6), st.randoms())
def test_panel_ignores_row_order_and_partitioning(spark, values, parts, rnd):
    df = bars_frame(spark, values, "A").unionByName(bars_frame(spark, values[::-1], "B"))
    rows = df.collect()
    rnd.shuffle(rows)
    shuffled = spark.createDataFrame(rows, df.schema).repartition(parts)
    _same(_rows(I.add_indicators(df)), _rows(I.add_indicators(shuffled)))


@SETTINGS
@given(closes, st.data())
def test_future_rows_never_change_earlier_features(spark, values, data):
    cut = data.draw(st.integers(1, len(values) - 1))
    changed = values[:cut] + [None if v is None else v * 1.5 + 1 for v in values[cut:]]
    a = _rows(I.add_indicators(bars_frame(spark, values)))
    b = _rows(I.add_indicators(bars_frame(spark, changed)))
    early = sorted(a)[:cut]
    _same({k: a[k] for k in early}, {k: b[k] for k in early})


def test_folds_cover_each_test_sample_once(spark):
    rnd = random.Random(3)
    df = bars_frame(spark, [100 + rnd.random() for _ in range(400)])
    seq = S.split_by_date(S.make_sequences(df, ["close"], "close", 20, 1), "2020-06-01")
    tests = seq.where("split = 'test'").count()
    folds = S.walk_forward_folds(seq, 37).collect()
    assert sum(f["n_test"] for f in folds) == tests
    spans = sorted((f["test_start"], f["test_end"]) for f in folds)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
