"""Near duplicates and repeated passages against brute-force versions."""

import random
import re

import numpy as np
import pytest

from barloom.llm import minhash, repeats

from .texts import SCHEMA, corpus, frame


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def groups_by_hand(rows):
    """(doc_id, set size, smallest doc_id reachable) of every row."""
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    of = {}
    for i, r in enumerate(rows):
        of.setdefault(find(i), []).append(r[0])
    least = {k: min((x for x in v if x is not None), default=None) for k, v in of.items()}
    return sorted(((r[0], len(sets[i]), least[find(i)]) for i, r in enumerate(rows)), key=str)


@pytest.mark.parametrize("bucket, cluster", [(4096, 4_000_000), (3, 60)])
def test_near_duplicates(spark, monkeypatch, bucket, cluster):
    """The second case deals every bucket and cluster out in parts."""
    monkeypatch.setattr(minhash, "BUCKET_NODES", bucket)
    monkeypatch.setattr(minhash, "CLUSTER_SHINGLES", cluster)
    rows = corpus()
    base = rows[20][1]
    rows += [(1000 + i, f"{base} tail{i}", "en", "s", 1, 1, "x") for i in range(12)]
    got = minhash.near_duplicates(frame(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == groups_by_hand(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_nothing(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def cut_by_hand(rows):
    first = {}
    texts = [(r[0] if r[0] is not None else float("inf"), (r[1] or "").encode()) for r in rows]
    for doc, text in texts:
        for i in range(len(text) - 49):
            first[text[i:i + 50]] = min(first.get(text[i:i + 50], doc), doc)
    out = []
    for (doc, text), row in zip(texts, rows):
        gone = [False] * len(text)
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc:
                gone[i:i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((row[0], len(text), sum(gone), spans,
                    bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_bytes, sorted_bytes",
                         [(8 << 20, 16 << 20), (2000, 16 << 20), (2000, 0), (8 << 20, 500)])
def test_repeated_passages(spark, monkeypatch, part_bytes, sorted_bytes):
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    monkeypatch.setattr(repeats, "SORTED_BYTES", sorted_bytes)
    rows = corpus()
    got = repeats.remove_repeats(frame(spark, rows)).collect()
    want = cut_by_hand(rows)
    assert sum(x[2] for x in want) > 500
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got),
                  key=str) == want
    assert {r.other["key"] for r in got} == {"x", None}


def test_line_after_different_words(spark, monkeypatch):
    """However many texts hold a line, no task sorts more bytes than it may."""
    pick, limit = random.Random(2), 5000
    line = " this line stands in each of the texts, and always after other words "
    rows = [(i, f"{pick.random()} {pick.random()}{line}{pick.random()} {pick.random()}", "en", "s", 1, 1, "x")
            for i in range(400)]
    sort = repeats._sort_suffixes

    def sort_few(table):
        assert sum(len(x or b"") for x in table["data"].to_pylist()) <= limit
        return sort(table)

    monkeypatch.setattr(repeats, "PART_BYTES", 20_000)
    monkeypatch.setattr(repeats, "SORTED_BYTES", limit, raising=False)
    monkeypatch.setattr(repeats, "_sort_suffixes", sort_few)
    got = repeats.remove_repeats(frame(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got),
                  key=str) == cut_by_hand(rows)


def test_repeated_passages_of_nothing(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_characters():
    """A character of which one byte goes goes as a whole, but never one of the next text."""
    texts = ["a日é", "é𝄞b", ""]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    for at in range(len(data)):
        gone = np.zeros(len(data), bool)
        gone[at] = True
        repeats.widen(gone, data, offsets)
        kept = [data[i:j][~gone[i:j]].tobytes().decode() for i, j in zip(offsets, offsets[1:])]
        assert len("".join(kept)) == len("".join(texts)) - 1
