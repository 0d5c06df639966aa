"""Results that must not depend on size, ties or what ran before in the session."""

import os
import shutil

from pyspark.sql import functions as F
from barloom.plans.features import preprocess_panel, standardize_features
from barloom.schema import PCA_PRICE_COLUMNS


def test_new_files_are_seen(spark, small_dir, tmp_path):
    folder = tmp_path / "bar_landing.parquet"
    folder.mkdir()
    spark.read.parquet(os.path.join(small_dir, "bar_landing.parquet")).createOrReplaceTempView("landed")
    first = str(tmp_path / "first")
    spark.sql("SELECT * FROM landed WHERE batch_id = (SELECT min(batch_id) FROM landed)"
              ).coalesce(1).write.parquet(first)
    for name in os.listdir(first):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(first, name), folder / "a.parquet")
    before = standardize_features(spark, str(tmp_path)).count()
    shutil.copy(os.path.join(small_dir, "bar_landing.parquet"), folder / "b.parquet")
    assert standardize_features(spark, str(tmp_path)).count() > before > 0


def test_preprocessed_panel(spark, small_dir):
    """Each label is the next bar's close, and nothing is missing."""
    from barloom.plans.common import panel
    bars = panel(spark, small_dir).select("symbol", "date", "close").orderBy("symbol", "date").collect()
    cutoff = sorted(r.date for r in bars)[len(bars) // 2]
    got = preprocess_panel(spark, small_dir, str(cutoff))
    assert not set(got.columns) & set(PCA_PRICE_COLUMNS)
    nulls = got.select([F.count_if(F.col(c).isNull()).alias(c) for c in got.columns]).first()
    assert not any(nulls)
    closes = {}
    for r in bars:
        own = closes.setdefault(r.symbol, [])
        own.append((r.date, r.close if r.close is not None else own[-1][1] if own else None))
    after = {(s, d): c for s, own in closes.items() for (d, _), (_, c) in zip(own, own[1:])}
    rows = got.select("symbol", "date", "next_close").collect()
    assert rows and all(after[r.symbol, r.date] == r.next_close for r in rows)
