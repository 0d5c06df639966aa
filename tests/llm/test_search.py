"""Neighbour search, URL lists, fingerprints and preference examples."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import fingerprints, neighbors, preferences, urlfilter

from .texts import corpus, frame


def test_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "PART_ROWS", 50)
    x = np.random.default_rng(0).normal(size=(600, 24)).astype(np.float32)
    x[100:160] = x[100]
    x[300:] *= 3
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(700, None), (701, []), (702, [0.0] * 24), (703, [float("nan")] * 24), (704, [None] * 24),
           (None, x[0].tolist()), (705, [1.0, 2.0]), rows[3]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbors.nearest(vectors, vectors.where("vec_id % 20 = 0"), 10).collect()
    x = x.astype(float)
    hits = 0
    for q in range(0, 600, 20):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and q not in {r.vec_id for r in own}
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id))
        score = (x * x[q]).sum(axis=1)
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in own)
        score[q] = -np.inf
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(600), -score))[:10].tolist()))
    assert hits >= 0.9 * 300
    assert {r.query_id for r in got} == set(range(0, 600, 20))


def test_few_neighbours(spark):
    """With fewer vectors than asked for, every query gets all others; without any, there are no rows."""
    x = np.random.default_rng(4).normal(size=(15, 24))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbors.nearest(vectors, vectors, 20).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(i, j) for i in range(15) for j in range(15) if i != j}
    assert len(got) == 210 and max(r.rank for r in got) == 14
    assert neighbors.nearest(vectors.limit(0), vectors, 20).count() == 0


@pytest.mark.parametrize("filter_keys", [8_000_000, 1])
def test_url_lists(spark, monkeypatch, filter_keys):
    """In the second case, the keys are dealt into ranges, each with filters of its own."""
    monkeypatch.setattr(urlfilter, "FILTER_KEYS", filter_keys)
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow")],
                                  "host string, path string, verdict string")
    urls = {"http://A.net/en/x?q": ("a.net", "/en/x", "a.net/en/", "allow"),
            "http://w.a.net/de/#t": ("w.a.net", "/de/", "net/", "block"),
            "https://b.net": ("b.net", "", None, "allow"), "ftp://internet/": ("internet", "/", None, "allow"),
            "a.net/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "x", 1, 2, 3) for u in urls] * 2,
                                  "url string, rule string, allow int, page int, _allowed int")
    got = urlfilter.judge(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)
    assert {(r.allow, r.page, r._allowed) for r in got} == {(1, 2, 3)}
    assert urlfilter.judge(pages.limit(0), rules).count() == 0
    assert urlfilter.judge(pages, rules.limit(0)).where("verdict = 'allow'").count() == 14


def test_many_url_rules(spark, monkeypatch):
    """Verdicts of made-up rules and URLs against the longest rule found one by one."""
    monkeypatch.setattr(urlfilter, "FILTER_KEYS", 20)
    pick = random.Random(4)
    hosts = [".".join(pick.choice("abc") for _ in range(n)) for n in (1, 2, 3) for _ in range(30)]
    paths = ["/", "/x/", "/y/", "/x/y/"]
    rules = list({(h, p): (h, p, pick.choice(["allow", "block"]))
                  for h, p in ((pick.choice(hosts), pick.choice(paths)) for _ in range(60))}.values())
    urls = [(i, f"http://{pick.choice(hosts)}{pick.choice(paths)}{pick.choice('xyz')}") for i in range(300)]
    got = urlfilter.judge(spark.createDataFrame(urls, "id int, url string"),
                          spark.createDataFrame(rules, "host string, path string, verdict string")).collect()

    def by_hand(url):
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        fits = [r for r in rules if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0] + r[1]), r[0].count(".")), default=None)
        return (best[0] + best[1], best[2]) if best else (None, "allow")

    assert len(got) == 300 and {r.verdict for r in got} == {"allow", "block"}
    assert all((r.rule, r.verdict) == by_hand(r.url) for r in got)


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).selectExpr("cast(id AS string) AS key")
    listed = universe.where("key % 7 = 0")
    is_listed = urlfilter.cascade(listed, universe)
    assert universe.where(is_listed(universe["key"]) != (universe["key"] % 7 == 0)).count() == 0


def test_fingerprints(spark):
    docs = frame(spark, corpus(n=200))
    known = fingerprints.lexicon(docs, (0.0, 10.0))
    got = fingerprints.fingerprint(docs, known, {"text": "print"}).collect()
    text = {r[0]: r[1] for r in corpus(n=200)}
    of = {r.doc_id: r.print for r in got if r.doc_id is not None}
    assert len(got) == 204 and of[15] == of[6] and of[120] == of[123] == "" and text[15] == text[6]
    near = spark.createDataFrame([(of[12], of[21]), (of[12], of[12]), ("", ""), ("", of[12])], "a string, b string")
    near = [r[0] for r in near.select(fingerprints.likeness("a", "b")).collect()]
    assert near[0] > 0.5 and near[1:] == [1.0, 1.0, 0.0]


def test_fingerprints_cover_all_words(spark):
    """Few words of the lexicon count like many, and no word of a long text goes unnoticed."""
    common, rare = [f"common{i}" for i in range(40)], [f"rare{i}" for i in range(2000)]
    known = np.zeros(1 << fingerprints.LEXICON_BITS, bool)
    known[[fingerprints._entry(h) for h, _ in fingerprints.distinct_words(pa.array([" ".join(rare)]))][0]] = True
    texts = {f"few{n}": common + rare[:n] for n in (0, 1, 3, 4, 5)}
    texts |= {"none": common[:39], "long": rare, "edited": rare[:1980], "one": rare[:1999],
              "again": rare[::-1] + common, "other": rare[1000:] + common}
    prints = dict(zip(texts, fingerprints.text_fingerprints(pa.array([" ".join(x) for x in texts.values()]), known)))
    pairs = [("few3", "few4"), ("few4", "few5"), ("few0", "few1"), ("few0", "none"), ("long", "edited"),
             ("long", "one"), ("long", "again"), ("long", "other")]
    rows = spark.createDataFrame([(prints[a], prints[b]) for a, b in pairs], "a string, b string")
    near = dict(zip(pairs, (r[0] for r in rows.select(fingerprints.likeness("a", "b")).collect())))
    assert near["few3", "few4"] >= 0.5 and near["few4", "few5"] >= 0.5 and near["few0", "few1"] == 0
    assert 0.5 < near["few0", "none"] < 1
    assert 0.8 < near["long", "edited"] < 1 and 0.9 < near["long", "one"] < 1
    assert near["long", "again"] == 1 and near["long", "other"] < 0.75


def test_preference_examples(spark):
    """Conversations made up for the test."""
    ask, hint = ("user", "Hi"), ("assistant", "Yes?")
    turns = [(1, True, i, *t) for i, t in enumerate([ask, hint, ("user", "Sum?"), ("assistant", "4")])]
    turns += [(1, False, i, *t) for i, t in enumerate([ask, hint, ("user", "Sum?"), ("assistant", "five")])]
    turns += [(2, True, 0, *ask), (2, False, 0, *ask), (3, True, 0, None, None), (None, True, 0, *ask)]
    got = {r.pair_id: r for r in preferences.format_pairs(spark.createDataFrame(
        turns, "pair_id long, chosen boolean, turn long, role string, text string"),
        marks=("<", ">", ";")).collect()}
    assert (got[1].prompt, got[1].prompt_turns) == ("<user>Hi;<assistant>Yes?;<user>Sum?;", 3)
    assert (got[1].chosen, got[1].rejected) == ("<assistant>4;", "<assistant>five;")
    assert [tuple(x) for x in got[1].rejected_mask] == [(11, 5)]
    assert (got[2].prompt, got[2].chosen, got[2].rejected_mask) == ("<user>Hi;", "", [])
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", "<>;", "") and len(got) == 3
