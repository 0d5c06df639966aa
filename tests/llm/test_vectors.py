"""Exact searches and codes for vectors, each against a plain version over made-up vectors."""

import numpy as np
import pytest

from barloom.llm import hardnegatives, innerproducts, vectorcodes

SCHEMA = "vec_id long, label int, embedding array<double>, id long, part string"
ODD = [(900, 1, None), (901, 1, []), (902, 1, [1.0, None]), (903, 1, [float("nan")] * 12),
       (904, 1, [float("inf")] * 12), (905, 2, [1.0, 2.0]), (None, 1, [1.0] * 12)]


def clustered(n: int = 500, dim: int = 12) -> np.ndarray:
    """Whole-numbered vectors in clusters, with copies, a zero vector and some long ones."""
    pick = np.random.default_rng(3)
    x = pick.normal(size=(9, dim))[pick.integers(0, 9, n)] * 40 + pick.normal(size=(n, dim)) * 12
    x[50:90] = x[50]
    x[100] = 0
    x[200:210] *= 4
    return np.floor(x)


def table(spark, x, labels=None):
    labels = np.arange(len(x)) % 4 if labels is None else labels
    rows = [(i, int(c), v.tolist()) for i, (v, c) in enumerate(zip(x, labels))]
    return spark.createDataFrame([(*r, 7, "x") for r in [*rows, *ODD, rows[3], rows[-1]]], SCHEMA)


def ranked(scores, fits, k):
    """The k rows with the largest scores among those that fit, ties by place."""
    return [i for i in np.lexsort((np.arange(len(scores)), -scores)) if fits[i]][:k]


@pytest.mark.parametrize("part_bytes", [1 << 20, 4000])
def test_largest_products(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(innerproducts, "PART_BYTES", part_bytes)
    monkeypatch.setattr(innerproducts, "HEAD_BYTES", part_bytes // 4)
    x = clustered()
    vectors = table(spark, x)
    found = innerproducts.largest_products(vectors, vectors.where("vec_id % 20 = 0"), 10)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect() if r.query_id < 900}
    expected = {}
    for q in range(0, len(x), 20):
        scores = x @ x[q]
        for rank, i in enumerate(ranked(scores, np.arange(len(x)) != q, 10), 1):
            expected[q, rank] = (i, scores[i])
    assert got == expected


def test_few_vectors(spark):
    """Queries with fewer candidates than asked for get all of them; empty tables give no rows."""
    vectors = table(spark, clustered()[:15])
    found = innerproducts.largest_products(vectors, vectors.where("vec_id < 3"), 20)
    assert sorted(map(tuple, found.groupBy("query_id").count().collect())) == [(q, 14) for q in range(3)]
    none = vectors.where("vec_id < 0")
    assert innerproducts.largest_products(vectors, none).count() == 0
    assert innerproducts.largest_products(none, vectors).count() == 0
    assert hardnegatives.mine(none, none).count() == 0 == hardnegatives.mine(vectors, none).count()
    coded, codebooks = vectorcodes.compress(none)
    assert coded.count() == 0 and codebooks.size == 0


def test_cover_tree():
    """Each node's centre is within the node, and no vector is further from it than stated."""
    x = clustered(2000)
    tree = hardnegatives.grow(x)
    y, length = hardnegatives.augmented(x[tree["order"]])
    assert sorted(tree["order"]) == list(range(len(x)))
    centers, _ = hardnegatives.augmented(x)
    for first, last, center, angle, (child, end) in zip(
            tree["first"], tree["last"], tree["centers"], tree["angles"], tree["children"]):
        cosine = np.clip(y[first:last] @ centers[center] / length ** 2, -1, 1)
        assert center in tree["order"][first:last] and np.arccos(cosine).max() <= angle + 1e-6
        if end:
            assert (tree["first"][child], tree["last"][end - 1]) == (first, last)
    assert (tree["children"][:, 1] > 0).sum() > 5


@pytest.mark.parametrize("part_bytes", [1 << 20, 8000])
def test_hard_negatives(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(hardnegatives, "PART_BYTES", part_bytes)
    monkeypatch.setattr(hardnegatives, "BLOCK_ROWS", 30)
    monkeypatch.setattr(hardnegatives, "LEAF", 8)
    x, labels = clustered(), np.random.default_rng(1).integers(0, 4, 500)
    vectors = table(spark, x, labels)
    found = hardnegatives.mine(vectors, vectors.where("vec_id % 10 = 0"))
    got = {(r.anchor_id, r.positive_id, r.rank): (r.negative_id, r.positive_score, r.negative_score)
           for r in found.collect()}
    expected = {}
    for a in range(0, len(x), 10):
        scores = x @ x[a]
        for p in ranked(scores, (labels == labels[a]) & (np.arange(len(x)) != a), 5):
            fits = ((labels != labels[a]) & (50 * scores[p] <= 100 * scores)
                    & (100 * scores <= 95 * scores[p]))
            for rank, i in enumerate(ranked(scores, fits, 3), 1):
                expected[a, p, rank] = (i, scores[p], scores[i])
    assert len(expected) > 300 and got == expected


def lloyd(x: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry in each round."""
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts)))
    cut = x.reshape(len(x), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        gaps = ((cut[:, :, None] - books) ** 2).sum(axis=3)
        code = gaps.argmin(axis=2)
        for p in range(parts if turn < rounds else 0):
            for e in range(entries):
                own = cut[code[:, p] == e, p]
                if len(own):
                    books[p, e] = np.floor(own.sum(axis=0) / len(own))
    return code, gaps.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("parts,entries,rounds", [(4, 16, 2), (5, 8, 4), (3, 1, 1)])
def test_vector_codes(spark, parts, entries, rounds):
    x = clustered()
    rows = table(spark, x).where("vec_id < 905")
    coded, books = vectorcodes.compress(rows, 1, parts, entries, rounds)
    doubled = np.concatenate([x, x[[3, -1]]])
    code, error, expected = lloyd(doubled, parts, entries, rounds)
    assert np.array_equal(books, expected)
    got = coded.select("other.vec_id", "other.part", "code", "error").collect()
    assert len(got) == len(doubled)
    for r in got:
        assert list(r.code) == code[r.vec_id].tolist() and r.error == error[r.vec_id] and r.part == "x"


def test_bounds_spare_comparisons():
    """Bounds from net displacements hold, and most parts keep their entry without a search."""
    pick = np.random.default_rng(5)
    x = np.floor(pick.normal(size=(4000, 2)) * 3 + pick.integers(0, 8, (4000, 1)) * 100)
    history = [np.unique(np.floor(x / 100), axis=0)[:8] * 100.0]
    code, bound, stamp = np.zeros(len(x), np.int64), np.zeros(len(x), np.float32), np.zeros(len(x), np.uint16)
    searched = []
    for _ in range(4):
        own, n = vectorcodes.assign(x, np.array(history), code, bound, stamp)
        gaps = ((x[:, None] - history[-1]) ** 2).sum(axis=2)
        assert np.array_equal(code, gaps.argmin(axis=1)) and np.array_equal(own, gaps.min(axis=1))
        searched.append(n)
        history.append(np.array([np.floor(x[code == e].mean(axis=0)) if (code == e).any() else c
                                 for e, c in enumerate(history[-1])]))
    assert searched[0] == 4000 and searched[-1] < 2000
