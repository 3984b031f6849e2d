"""Corpus operators on the two-document sample and odd lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import text as X
from tallyframe.operators.ranking import top_items_folded


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up sample corpus of two one-line documents.
    return spark.createDataFrame(
        [("a.txt", 1, "a bb bb ccc"), ("b.txt", 1, "ccc ccc dddd dddd dddd dddd")], "doc_name string, line_no long, line string"
    )


def test_word_count(docs):
    assert dict(X.word_count(docs).collect()) == {"a": 1, "bb": 2, "ccc": 3, "dddd": 4}
    assert dict(X.aggregate_word_count(docs).collect()) == {"a": 1, "bb": 2, "ccc": 3, "dddd": 4}


def test_inverted_index(docs):
    idx = {r["word"]: [(p["doc"], p["cnt"]) for p in r["postings"]] for r in X.inverted_index(docs).collect()}
    assert idx["ccc"] == [("a.txt", 1), ("b.txt", 2)]
    text = {r["value"] for r in X.postings_text(X.inverted_index(docs)).collect()}
    assert "ccc\ta.txt:1---b.txt:2" in text


def test_grep_counts_every_match(docs):
    assert dict(X.grep_count(docs, "dd").collect()) == {"dd": 8}
    m = X.extract_matches(docs, "c+", keep=["doc_name"]).filter(F.col("doc_name") == "b.txt")
    assert sorted((r["match_no"], r["match"]) for r in m.collect()) == [(1, "ccc"), (2, "ccc")]


def test_length_statistics(spark, docs):
    lengths = X.word_lengths(docs)
    mean = X.word_length_mean(lengths).first()
    assert (mean["n"], mean["total_len"], mean["mean"]) == (10, 30, 3.0)
    assert X.lower_median_from_histogram(X.word_length_histogram(lengths)).first()["median"] == 3
    assert abs(X.word_length_stddev(lengths).first()["stddev"] - 1.0) < 1e-12
    one = spark.createDataFrame([("d", 1, "a bb ccc dddd")], "doc_name string, line_no long, line string")
    assert X.lower_median_from_histogram(X.word_length_histogram(X.word_lengths(one))).first()["median"] == 2


def test_length_statistics_on_empty_input(spark):
    empty = spark.createDataFrame([("d", 1, "   ")], "doc_name string, line_no long, line string")
    lengths = X.word_lengths(empty)
    assert tuple(X.word_length_mean(lengths).first()) == (0, 0, None)
    assert X.lower_median_from_histogram(X.word_length_histogram(lengths)).first()["median"] is None
    assert tuple(X.word_length_stddev(lengths).first()) == (0, 0, 0, None)
    assert X.approx_length_quantiles(lengths).count() == 0


def test_code_points_and_utf16(spark):
    # A character above U+FFFF is one code point but two UTF-16 units.
    df = spark.createDataFrame([("d", 1, "a\U0001F600b")], "doc_name string, line_no long, line string")
    assert X.word_lengths(df).first()["length"] == 3
    assert X.word_lengths(df, utf16=True).first()["length"] == 4


def test_word_frequency_summary(docs):
    r = X.word_frequency_summary(docs).first()
    assert (r["n_unique"], r["min"], r["median"], r["max"], r["mean"]) == (4, 1, 3, 4, 2.5)
    assert abs(r["stddev"] - 1.118034) < 1e-6


def test_top_and_bottom_words(docs):
    counts = X.word_count(docs, "split_nonempty")
    top = [r["words"] for r in top_items_folded(counts, n=3, order="desc").orderBy("rnk").collect()]
    assert top == [["dddd"], ["ccc"], ["bb"]]
    bottom = [r["words"] for r in top_items_folded(counts, n=3, order="asc").orderBy("rnk").collect()]
    assert bottom == [["a"], ["bb"], ["ccc"]]


def test_duplicate_documents(spark):
    # Made-up documents: c is an exact copy of a; b differs only in a trailing space.
    rows = [("a", 1, "x y"), ("a", 2, "z"), ("b", 1, "x y "), ("b", 2, "z"), ("c", 1, "x y"), ("c", 2, "z"), ("d", 1, "x y")]
    lines = spark.createDataFrame(rows, "doc_name string, line_no long, line string")
    got = sorted(tuple(r) for r in X.duplicate_documents(lines).collect())
    assert got == [("c", "a", 2)]
