"""Toxicity, exact and near duplicates and source mixes, against brute force over small made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tallyframe.llm import disguise, exact_dedup, jaccard, mixing, toxicity

DOCS = "doc_id long, text string, source string, score string"
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alder birch cedar larch maple hazel rowan aspen elder linden poplar willow".split()) + str(rng.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts with copies, near copies, nulls, repeated rows and a very long text."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.choice([1, 3, 5, 40, 80])) for _ in range(60)]
    texts += [t.upper() for t in texts[:10]] + [t + " end" for t in texts[10:30]] + [None, "", "", " \t", "ÄB", "äB", "äb", sentence(rng, 30_000)]
    rows = [(i, t, rng.choice(["a", "b", "c", None]), "x") for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, DOCS).repartition(5)


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_TO_Z))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda text: str(len(text) % 3)])
def test_exact_groups_hold_with_any_digest(odd_docs, digest):
    rows, docs = odd_docs
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").translate(A_TO_Z)].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs, salts=3, digest=digest).collect()}
    assert got == want


def test_similar_texts_equal_brute_force(odd_docs, monkeypatch):
    rows, docs = odd_docs
    monkeypatch.setattr(jaccard, "GROUP", 2)  # so that groups are compared block by block
    sets = {i: shingles(t) for i, t, *_ in rows}
    links = {i: {j for j, b in sets.items() if j != i and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in sets.items()}
    root = {i: i for i in sets}
    for _ in sets:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in sets}
    got = {r.doc_id: (r.n_links, r.class_id, r.kept) for r in jaccard.similar_texts(docs).collect()}
    assert got == {i: (len(links[i]), root[i], root[i] == i) for i in sets}


def test_links_are_found_in_buckets_of_any_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BUCKET", 1)  # so that every shared bucket is split as often as a large one
    pairs = 3000  # of texts that share eight of ten words
    rows = [(2 * i + j, " ".join(f"w{i}x{k}" for k in [*range(8), 8 + j])) for i in range(pairs) for j in (0, 1)]
    found = jaccard.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), words=1)
    assert found.where("not kept and n_links = 1 and class_id = doc_id - 1").count() >= 0.997 * pairs


def test_budget_is_met_where_it_can_be():
    rng = np.random.default_rng(1)
    for _ in range(40):
        lengths = rng.choice(np.arange(1, 400), 30, replace=False)
        counts = rng.integers(1, 50, 30)
        budget = int(rng.integers(0, (lengths * counts).sum()))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (0 <= taken).all() and (taken <= counts).all() and 0 <= budget - (lengths * taken).sum() <= lengths.min()
    assert mixing.fit_budget(np.array([2, 4]), np.array([5, 5]), 7) @ [2, 4] == 6


def test_targets_are_capped_and_shared_again():
    got = mixing.fill_targets({"a": 100, "b": 10, None: 0}, mixing.cyclic_weights(["b", None, "a"]))
    assert got == {"a": 80.0, "b": 30.0, None: 0.0}


def test_mix_counts_whole_texts_and_repeats(odd_docs):
    rows, docs = odd_docs
    first, again = ({r.doc_id: r for r in mixing.mix_sources(d).collect()} for d in (docs, docs.repartition(2)))
    assert first == again and len(first) == len(rows)
    assert all(first[i].size == len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows)
    taken = defaultdict(int)
    for r in first.values():
        assert r.taken == r.copies * r.size and r.copies <= 3
        taken[r.source, r.target] += r.taken
    longest = max(r.size for r in first.values())
    assert all(abs(n - target) <= longest for (_, target), n in taken.items())


def test_disguised_words_are_restored():
    text = b"the idiot is a moron and a stupid clown, such trash is pathetic " * 50
    costs = disguise.character_costs(disguise.character_grams(np.frombuffer(text, np.uint8)))
    for written, word in {"1d10t": "idiot", "m.o.r.o.n": "moron", "stuuuupid": "stupid", "tr@$h!!": "trash", "c1own": "clown", "p4th3t1c,": "pathetic"}.items():
        assert word in disguise.words_of(written, costs)
    assert disguise.spaced_tokens("an i d i o t here")[0] == "idiot" and "moron" in disguise.spaced_tokens("a m o r o n")
    assert disguise.words_of("plain,", costs) == {"plain"}


def test_toxicity_learns_words_and_keeps_other_columns(spark):
    rng = random.Random(5)  # made-up texts; "grubble" stands for an insult
    rows = [(i, sentence(rng, 30) + (" Grubble" if i % 4 == 0 else ""), "a", "old") for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(150, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    tests = [(1, "a gr0bble", "a", "x"), (2, "such a g r u b b l e", "a", "x"), (3, "grubbbble!", None, "x"), (4, None, "a", "x"), (5, "", "a", "x"), (6, "maple", "a", "x")]
    scored = toxicity.score_texts(spark.createDataFrame(tests + tests[-1:], DOCS), model)
    assert scored.columns == ["doc_id", "text", "source", "score"]
    got = [(r.doc_id, r.score >= 0.7) for r in scored.collect()]
    assert sorted(got) == [(1, False), (2, True), (3, True), (4, False), (5, False), (6, False), (6, False)]
    assert toxicity.fit(docs.limit(0), labels.limit(0)).weights == {}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    for result in (exact_dedup.duplicate_groups(docs), jaccard.similar_texts(docs), mixing.mix_sources(docs)):
        assert result.count() == 0
