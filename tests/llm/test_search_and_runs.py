"""Ranked search and periodic runs against brute force, and quality scores of held-out documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fundmarts.llm import lexical_search, periodic_runs, quality_classifier, queries

from ..conftest import data_dir


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _ranking(docs, items, k):
    """Every document scored for every item, one by one."""
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item, terms in items.items():
        scores = []
        for i, c in counts:
            norm = 50 + 50 * c.total() * n_docs // n_terms if n_terms else 50
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in terms if c[t]}
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t, w in weight.items())
            scores += [(-score, i is None, i or 0)] if score else []
        found += [(item, n, None if none else i, -s) for n, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_search_equals_scoring_every_document(spark, monkeypatch):
    """Made-up texts: a word in nearly all, ties, repeated and missing ids, NULL and empty texts, a very long one."""
    rng = random.Random(5)
    words = ["the", *(f"Wort{n}é" for n in range(60)), "x-ray", "ſ", "007"]
    text = lambda n: " ".join(["The", *(words[min(int(rng.expovariate(0.08)), 63)] for _ in range(n))])
    docs = [(n, text(rng.randrange(1, 40))) for n in range(200)] + [(500, "the " * 50_000), (501, None), (502, ""), (503, "?!"), (None, "wort3é the")]
    docs += [(3, "WORT3é the"), (504, "wort3é the"), (505, "wort3é the")]
    items = [(1, text(30)), (2, "WORT3é"), (2, "the the"), (3, "nowhere"), (4, None), (None, "the"), (5, "the")]
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 16)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 2)
    asked = {i: {t for j, x in items if j == i for t in _terms(x)} for i, _ in items if i is not None}
    frame = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int")
    got = lexical_search.search(frame, spark.createDataFrame(items, "item_id long, text string"), k=20)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_ranking(docs, asked, 20), key=str)
    assert lexical_search.search(frame.limit(0), frame, k=3).isEmpty() and lexical_search.search(frame, frame.limit(0), k=3).isEmpty()


def test_search_on_dirty_tables(spark, odd):
    docs, items = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("documents", "benchmark"))
    asked = {}
    for r in items.where("item_id IS NOT NULL").collect():
        asked.setdefault(r.item_id, set()).update(_terms(r.text))
    expected = _ranking([(r.doc_id, r.text) for r in docs.collect()], asked, 50)
    assert sorted(map(tuple, queries.benchmark_search(spark, odd).collect()), key=str) == sorted(expected, key=str)


def _runs(words, times=4, shortest=6):
    """All stretches that repeat with each period in turn, the smallest period first."""
    found, n = {}, len(words)
    for period in range(1, n // times + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= max(shortest, times * period):
                found.setdefault((i, length), period)
            i = max(i, j) + 1
    return sorted((*stretch, p) for stretch, p in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(3000):
        kinds = rng.choice([1, 2, 3, 5])
        base = [rng.randrange(kinds) for _ in range(rng.randrange(12))]
        parts = [base, base * 3, base * 5, [0] * rng.randrange(9), [rng.randrange(kinds) for _ in range(6)]]
        words = [b"%d" % w for _ in range(rng.randrange(1, 5)) for w in rng.choice(parts)]
        found = periodic_runs.text_runs(words)
        assert sorted(found) == _runs(words)
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        assert periodic_runs.collapsed(words, found) == [w for i, w in enumerate(words) if i not in gone]


def test_runs_of_odd_rows(spark):
    """Made-up texts: a loop, a very long single word run, NULL, empty, and a column named like a result."""
    rows = [(1, "a b a b a b a b c"), (1, "x " * 100_000), (None, None), (3, ""), (4, "no loop here at all"), (5, "q q\tq q q q q")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, runs string")
    got = sorted(((r.doc.doc_id, [tuple(x) for x in r.runs], r.collapsed_text) for r in periodic_runs.mark_runs(docs).collect()), key=str)
    expected = [
        (1, [(0, 8, 2)], "a b c"), (1, [(0, 100_000, 1)], "x"), (3, [], ""), (4, [], rows[4][1]), (5, [], "q q q q q q q"), (None, [], ""),
    ]
    assert got == sorted(expected, key=str)
    summary = {(r.doc_id, r.n_runs): r for r in periodic_runs.run_summary(docs).collect()}
    assert tuple(summary[4, 0])[2:6] == (None,) * 4 and summary[4, 0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.mark_runs(docs.limit(0)).isEmpty()


def test_the_run_with_most_periods_is_reported(spark):
    text = "a b a b a b a b - c d e c d e c d e c d e c - z z z z z z - y y y y y y"
    row = periodic_runs.run_summary(spark.createDataFrame([(9, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (4, 23, 6, 1, 6000)
    assert row.runs_sha256 == hashlib.sha256(b"0,8,2\n9,13,3\n23,6,1\n30,6,1\n").hexdigest()


@pytest.fixture(scope="module")
def quality(spark):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet").where("quality IS NOT NULL")
    rows = queries.document_quality_scores(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id")
    return rows.select("quality", "predicted", "score").toPandas()


def test_quality_of_held_out_documents(quality):
    good, bad = quality[quality.quality == 1], quality[quality.quality == 0]
    assert good.predicted.mean() > 0.98 and bad.predicted.mean() < 0.1
    assert (good.score.to_numpy()[:, None] > bad.score.to_numpy()).mean() > 0.99


def test_the_good_share_of_web_text_is_estimated():
    rng = np.random.default_rng(3)
    good, bad = rng.normal(1.5, 1, (6000, 2)), rng.normal(-1.5, 1, (1200, 2))
    model = quality_classifier.train(good[:3000], np.vstack([good[3000:], bad]))
    assert abs(model.prior - 3000 / 4200) < 0.06
    scores = model.scores(np.array([[2.0, 2.0], [-2.0, -2.0]]))
    assert scores[0] > 0.8 and scores[1] < 0.2


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.1), (1, "", 0.1), (None, "a word", 0.1), (2, "w " * 200_000, 0.1)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, 1), (2, None), (None, 1)], "doc_id long, quality int")
    for model in (None, quality_classifier.fit_quality(docs, labels)):
        rows = quality_classifier.score_quality(docs, model).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert quality_classifier.fit_quality(docs.limit(0), labels) is None
    assert quality_classifier.score_quality(docs.limit(0), None).isEmpty()
