"""Page ranks against a dense solution, and word search against a plain scan, on small made-up graphs and texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.operators.graph import page_rank
from tallyframe.operators.search import read_words, search, write_index
from tallyframe.plans.text import corpus
from tallyframe.session import scratch_dir


def dense_ranks(pages, links):
    at = {p: i for i, p in enumerate(pages)}
    to = np.zeros((len(pages), len(pages)))
    for p, q in links:
        to[at[q], at[p]] = 1
    out = to.sum(axis=0)
    to = np.where(out > 0, to / np.where(out > 0, out, 1), 1 / len(pages))
    return dict(zip(pages, np.linalg.solve(np.eye(len(pages)) - 0.85 * to, np.full(len(pages), 0.15 / len(pages))), strict=True))


def _random_graph():
    rng = random.Random(1)
    pages = [f"p{i}" for i in range(120)]
    # A third of the pages have no links; the first page gets most of them.
    return pages, sorted({(rng.choice(pages[:80]), rng.choice([pages[0], *rng.choices(pages, k=2)])) for _ in range(500)})


GRAPHS = {
    "random": _random_graph(),
    "no links": (["a", "b", "c"], []),
    "chain": (["a", "b", "c", "d"], [("a", "b"), ("b", "c"), ("c", "d")]),
    "star": ([f"p{i}" for i in range(30)], [(f"p{i}", "p0") for i in range(1, 30)] + [("p0", f"p{i}") for i in range(1, 30)]),
    "itself": (["a", "b"], [("a", "a"), ("b", "a")]),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_page_rank_matches_a_dense_solution(spark, name):
    pages, links = GRAPHS[name]
    got = page_rank(spark.createDataFrame(links, "source string, target string"), spark.createDataFrame([(p,) for p in pages], "page string"))
    ranks = {r.page: r.rank for r in got.collect()}
    want = dense_ranks(pages, links)
    assert ranks.keys() == want.keys()
    assert max(abs(ranks[p] / want[p] - 1) for p in pages) < 1e-3


def test_page_rank_of_no_pages(spark):
    assert page_rank(spark.createDataFrame([], "source string, target string"), spark.createDataFrame([], "page string")).count() == 0


def test_search_matches_a_plain_scan(spark):
    rng = random.Random(2)
    vocabulary = ["ka", "lo", "Ka", "ren", "x)", "", "rare"]
    texts = {f"doc-{i:03}": " ".join(rng.choices(vocabulary, [9, 9, 2, 4, 1, 3, 0.1], k=rng.randrange(1, 30))) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_name string, line string")
    path = scratch_dir(spark, "test_search")
    write_index(docs, path, buckets=5)
    asked = [(1, "ka lo"), (2, "ka ka  ka"), (3, "rare ka (lo"), (4, "ka missing"), (5, " ")]
    want = []
    for query, text in asked:
        words = set(text.replace("(", " ").split())
        counts = {doc: Counter(t.replace(")", " ").split()) for doc, t in texts.items()}
        hits = sorted((-sum(c[w] for w in words), doc) for doc, c in counts.items() if words and all(c[w] for w in words))
        want += [(query, i, doc, -n) for i, (n, doc) in enumerate(hits[:4], 1)]
    assert sorted(tuple(r) for r in search(spark, path, asked, k=4).collect()) == want
    assert search(spark, path, []).count() == 0


def test_later_searches_read_only_the_folders_of_their_words(spark, sf0001):
    path = scratch_dir(spark, "test_search_parts")
    write_index(corpus(spark, sf0001), path, buckets=16)
    words = [r.word for r in spark.read.parquet(f"{path}/words").orderBy(F.desc("docs"), "word").limit(2).collect()]
    found = search(spark, path, [(7, " ".join(words))])
    whole = len(spark.read.parquet(f"{path}/postings").inputFiles())
    part = read_words(spark, path, "postings", words)
    read = part.select(F.input_file_name()).distinct().count()
    assert found.count() > 0 and 1 <= read <= 4 < 16 <= whole
    assert "PartitionFilters: [bucket" in part._jdf.queryExecution().executedPlan().toString()
