"""The ingest stream: replays, restarts and arrival order do not change the table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from barloom.operators.bars import normalize_bars
from barloom.plans.ingest import ingest_bar_stream
from barloom.sources.tables import read_landing
from barloom.streaming.ingest import read_bar_table, start_ingest


def _land_files(spark, small_dir, root, groups):
    land = read_landing(spark, small_dir)
    ids = sorted(r[0] for r in land.select("batch_id").distinct().collect())
    chunks = [ids[i::groups] for i in range(groups)]
    for n, chunk in enumerate(chunks):
        part = land.where(F.col("batch_id").isin(chunk)).coalesce(1)
        part.write.mode("overwrite").parquet(os.path.join(root, f"tmp{n}"))
        src = [f for f in os.listdir(os.path.join(root, f"tmp{n}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(root, f"tmp{n}", src), os.path.join(root, "landing", f"f{n}.parquet"))
    return land


def test_stream_survives_restart_and_replay(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(os.path.join(root, "landing"))
    # Files arrive out of batch order: each file mixes batches from the whole range.
    land = _land_files(spark, small_dir, root, 4)
    table, ck = os.path.join(root, "table"), os.path.join(root, "ck")
    landing_dir = os.path.join(root, "landing")
    q = start_ingest(spark, landing_dir, table, ck, max_files_per_trigger=2)
    q.awaitTermination()
    # Restart with the same checkpoint after a replayed file lands under a new name.
    src = os.path.join(landing_dir, "f1.parquet")
    with open(src, "rb") as fh, open(os.path.join(landing_dir, "replay.parquet"), "wb") as out:
        out.write(fh.read())
    q = start_ingest(spark, landing_dir, table, ck, max_files_per_trigger=1)
    q.awaitTermination()
    got = read_bar_table(spark, table)
    want = normalize_bars(land)
    assert got.count() == got.select("symbol", "date").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_restarts_lose_no_bars(spark, small_dir):
    """A stop between a micro-batch's write and its commit, and a new checkpoint on a table that
    exists, with files that landed since."""
    root = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(os.path.join(root, "landing"))
    land = _land_files(spark, small_dir, root, 4)
    table, landing_dir = os.path.join(root, "table"), os.path.join(root, "landing")
    later = os.path.join(root, "later")
    os.rename(os.path.join(landing_dir, "f3.parquet"), later)
    ck = os.path.join(root, "ck")
    start_ingest(spark, landing_dir, table, ck).awaitTermination()
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(ck, "commits", name))
    start_ingest(spark, landing_dir, table, ck).awaitTermination()
    os.rename(later, os.path.join(landing_dir, "f3.parquet"))
    start_ingest(spark, landing_dir, table, os.path.join(root, "new")).awaitTermination()
    got, want = read_bar_table(spark, table), normalize_bars(land)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_landing_may_be_a_folder_of_files(spark, small_dir, tmp_path):
    land = read_landing(spark, small_dir)
    land.repartition(3, "batch_id").write.parquet(str(tmp_path / "bar_landing.parquet"))
    for folder in (str(tmp_path), small_dir):
        got, want = ingest_bar_stream(spark, folder), normalize_bars(land)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want.select(got.columns)).isEmpty()
