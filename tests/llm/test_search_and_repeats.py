"""Nearest vectors, runs of repeated words and ranked documents against brute force on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import neighbours, ranking
from tallyframe.llm.queries import repeated_words
from tallyframe.llm.repeats import Wavelet, find_runs, periodic_runs


def test_wavelet_successor():
    rng = np.random.default_rng(1)
    values = rng.permutation(100)
    low = rng.integers(0, 100, 500)
    high = np.minimum(low + rng.integers(0, 30, 500), 100)
    bound = rng.integers(0, 130, 500)
    want = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, bound, strict=True)]
    assert Wavelet(values).successor(low, high, bound).tolist() == want


def runs_by_hand(words):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(12, 2 * p):
                found.setdefault((start, i + p), p)
            i += 1
    return sorted((s, e, p) for (s, e), p in found.items())


def test_runs_match_brute_force():
    rng = random.Random(4)
    for _ in range(600):
        letters = rng.choice([1, 2, 3, 5])
        words = [rng.randrange(letters) for _ in range(rng.randrange(1, 90))]
        unit = words[: rng.randrange(1, 30)]
        words = words[: rng.randrange(len(words))] + unit * rng.randrange(4) + words[:15]
        if words:
            assert list(zip(*(v.tolist() for v in find_runs(np.array(words, np.int64))), strict=True)) == runs_by_hand(words)


def test_runs_of_texts(spark):
    lines = " ".join(f"w{i}" for i in range(7))
    texts = {1: f"{lines}\n{lines}\t{lines} end", 2: None, 3: "", 4: lines, 5: "é " * 50_000, 6: f" {lines} {lines}", None: "a b " * 6, 8: "\x0b\t "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert got == {
        1: ([(0, 21, 7)], f"{lines} end"), 2: ([], ""), 3: ([], ""), 4: ([], lines), 5: ([(0, 50_000, 1)], "é"),
        6: ([(0, 14, 7)], lines), None: ([(0, 12, 2)], "a b"), 8: ([], ""),
    }
    told = {r.doc_id: r for r in repeated_words(docs).collect()}
    assert tuple(told[1])[1:6] == (1, 0, 21, 7, 3000) and tuple(told[4])[1:6] == (0, None, None, None, None)
    assert periodic_runs(docs.limit(0)).count() == 0


def _terms(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def ranked_by_hand(docs, items, count):
    counts = {d: Counter(_terms(t)) for d, t in docs if _terms(t)}
    n, words = len(counts), sum(c.total() for c in counts.values())
    found = []
    for item, text in items:
        scores = Counter()
        for term in _terms(text):
            df = sum(term in c for c in counts.values())
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            for d, c in counts.items():
                scores[d] += weight * ((10**9 * c[term]) // (1000 * c[term] + 12 * (75 + 25 * c.total() * n // words)))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:count]
        found += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return sorted(found)


def test_ranked_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 16)
    monkeypatch.setattr(ranking, "QUERY_BYTES", 120)
    rng = random.Random(6)
    words = [*"abcdefgh", "É", "ÉX", "x1", "The", "the", "naïve"]
    text = lambda most: rng.choice([" ", "-", "_"]).join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(most)))
    docs = [(i, text(rng.choice([3, 20, 200]))) for i in range(300)] + [(400 + i, "b the a") for i in range(30)] + [(500, None), (501, " .,")]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "..."), (22, "unknown"), (23, "the the a")]
    got = ranking.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame([*items, items[0]], "item_id long, text string"), 5
    )
    assert sorted(tuple(r) for r in got.select("item_id", "rank", "doc_id", "score").collect()) == ranked_by_hand(docs, items, 5)


def test_ranking_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), items).count() == 0 == ranking.rank_documents(docs, items.limit(0)).count()


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 16)) * 0.7
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32).astype(float))]
    rows += [(1000 + i, rows[0][1]) for i in range(60)]  # copies of a query's vector
    return rows + [(2000, None), (2020, []), (2040, [0.0] * 16), (2060, [math.nan] * 16), (2080, [None, *[1.0] * 15]), (2100, [math.inf, *[1.0] * 15]), (2120, [1.0, 2.0])]


def test_nearest_vectors_match_brute_force(spark, vectors, monkeypatch):
    for name, size in {"LEAF": 150, "CELL": 250, "NEAREST": 16, "BACKWARD": 12}.items():
        monkeypatch.setattr(neighbours, name, size)
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("near", F.lit(1))
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, 8).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found[r.query_id]) + 1
        found[r.query_id].append((-r.score, r.vec_id))
    x = {i: np.array(v) for i, v in vectors if i < 2000}
    assert found.keys() == {i for i in x if i % 20 == 0}
    hits = 0
    for q, got in found.items():
        true = sorted((-float(x[q] @ v), i) for i, v in x.items() if i != q)
        assert got == sorted(got) and len(got) == 8
        assert all(abs(score + float(x[q] @ x[i])) < 1e-9 for score, i in got)
        hits += len({i for _, i in true[:8]} & {i for _, i in got})
        if q == 0 or q >= 1000:  # its copies score alike, so the smallest ids count
            assert {i for s, i in got if abs(s + float(x[q] @ x[q])) < 1e-9} <= {i for _, i in true[:8]}
    assert hits / (8 * len(found)) >= 0.9


def test_nearest_vectors_are_found_across_many_cells(spark, monkeypatch):
    for name, size in {"LEAF": 150, "CELL": 250, "NEAREST": 8, "BACKWARD": 6, "BEAM": 32, "NARROW": 32}.items():
        monkeypatch.setattr(neighbours, name, size, raising=False)
    # Made-up vectors without any clusters, so the nearest ones of a query lie in all cells.
    x = np.random.default_rng(8).normal(size=(6000, 48))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_vectors(table, F.col("vec_id") % 100 == 0, 10).collect()
    close = x[::100] @ x.T
    close[np.arange(60), np.arange(0, 6000, 100)] = -np.inf
    true = {(q * 100, int(i)) for q, near in enumerate(np.argsort(-close, axis=1)[:, :10]) for i in near}
    assert len(rows) == 600 and len(true & {(r.query_id, r.vec_id) for r in rows}) / 600 >= 0.9


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (20, [1.0, 1.0]), (3, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0).select("query_id", "rank", "vec_id", "score").collect())
    assert got == [(0, 1, 20, 1.0), (0, 2, 3, -1.0), (20, 1, 0, 1.0), (20, 2, 3, -1.0)]
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
