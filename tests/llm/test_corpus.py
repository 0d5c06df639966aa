"""Toxicity scores, source mixing and the pipeline."""

import os
import random

import pytest

import corpus_pipeline
from barloom.llm import mixing, toxicity

from .texts import SCHEMA, corpus, frame


def test_toxicity(spark):
    """Made-up words stand for insults; a pair of words counts though neither does alone."""
    pick = random.Random(3)
    rows, labels = [], []
    for i in range(3000):
        words = [f"w{pick.randrange(300)}" for _ in range(30)]
        kind = i % 10
        words += {0: ["vilk"], 1: ["grum", "folk"], 2: ["grum"], 3: ["folk"]}.get(kind, [])
        rows.append((i, " ".join(words), "en", "s", 1, 1, "x"))
        labels.append((i, int(kind < 2)))
    rows += [(5000, None, "en", "s", 1, 1, "x"), (5001, "", "en", "s", 1, 1, "x"), rows[0]]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([*labels, (None, 1), (7, None), (9999, 1)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    got = scored.withColumn("out", toxicity.held_out()).collect()
    own = [r for r in got if r.out and r.doc_id < 3000]
    right = sum((r.toxicity >= 0.5) == (r.doc_id % 10 < 2) for r in own)
    assert len(got) == len(rows) and len(own) > 500 and right > 0.97 * len(own)
    assert all(0 <= r.toxicity < 0.5 for r in got if r.doc_id in (5000, 5001))
    empty = toxicity.train(docs, labels.limit(0))
    assert toxicity.score(docs, empty).where("toxicity BETWEEN 0 AND 1").count() == len(rows)


def test_mix(spark):
    pick = random.Random(5)
    rows = [(i, ["a", "b", None][i % 3], pick.randrange(1, 400)) for i in range(900)]
    rows += [(900, "empty", 0), rows[4], (None, "a", 5)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(got) == len(rows) and all(r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * own[0].target
    assert abs(sum({r.source: r.target for r in got}.values()) - 1.5 * sum(r.size for r in got)) < 1
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0


def test_texts_keep_their_characters(spark):
    """Made-up texts with replacement characters, and a passage that begins and ends within one."""
    passage = "x".join("abcdefghijklmnopqrstuvwxyz" * 3)
    texts = {1: "caf\ufffd is spelt so", 2: f"\ufffd é{passage}é", 3: f"\ufffd ĩ{passage}ã end", 4: None}
    docs = frame(spark, [(i, t, "en", "s", len(t or ""), 1, "x") for i, t in texts.items()])
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == texts | {3: "\ufffd  end"}


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    names = ["_id", "_key", "_null", "_copy", "row", "row_key", "component", "copies", "missing", "other",
             "toxicity"]
    rows = [r for r in corpus() if r[0] is not None]
    docs = frame(spark, rows).selectExpr("*", *[f"doc_id + {i} AS {c}" for i, c in enumerate(names)])
    spark.createDataFrame([(3, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        got = kept.collect()
        assert got and all(r[c] == r.doc_id + i for r in got for i, c in enumerate(names))


def test_pipeline(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    for name, rows in (("full", corpus()), ("none", [])):
        folder = str(tmp_path / name)
        frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(3, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path / "full"))
    assert got.columns == [*frame(spark, []).columns, "piece_ids"]
    ids = {r.doc_id for r in got.collect()}
    assert ids and not ids & {15, 21}  # a copy and a near copy
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
