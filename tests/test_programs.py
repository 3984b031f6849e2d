"""General sort, join and report programs on made-up files, and several aggregators in one pass."""

from __future__ import annotations

import os
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tallyframe.functions.text import tokens
from tallyframe.operators import text as X
from tallyframe.plans import programs as P
from tallyframe.session import scratch_dir
from tallyframe.sources.sequence import write_sequence_file

from sqlcheck import rows


def _pairs(spark):
    # One key holds half of the rows, equal rows among them.
    hot = spark.range(4000).select(F.lit("hot").alias("key"), (F.col("id") % 3).cast("string").alias("value"))
    return hot.unionByName(spark.range(4000).select(F.col("id").cast("string").alias("key"), F.lit("a\tb").alias("value")))


@pytest.mark.parametrize("file_format", P.FORMATS)
def test_sort_splits_a_hot_key_and_keeps_every_pair(spark, file_format):
    root = scratch_dir(spark, "test_sort")
    P.write_pairs(_pairs(spark), f"{root}/in", file_format)
    P.sort_files(spark, f"{root}/in", f"{root}/out", file_format, files=6)
    assert rows(P.read_pairs(spark, f"{root}/out", file_format)) == rows(_pairs(spark))
    ordered, holding = [], 0
    for name in sorted(n for n in os.listdir(f"{root}/out") if n.startswith("part-")):
        keys = [r.key for r in P.read_pairs(spark, f"{root}/out/{name}", file_format).collect()]
        ordered += keys
        holding += "hot" in keys
    assert ordered == sorted(ordered) and holding > 1


def test_positions_follow_the_key_order(spark):
    root = scratch_dir(spark, "test_positions")
    P.write_pairs(_pairs(spark), f"{root}/in")
    P.sort_files(spark, f"{root}/in", f"{root}/out")
    got = sorted((r.position, r.key) for r in P.read_sorted_text(spark, f"{root}/out").collect())
    assert [n for n, _ in got] == list(range(1, 8001)) and [k for _, k in got] == sorted(k for _, k in got)


@pytest.fixture(scope="module")
def joinable(spark):
    root = scratch_dir(spark, "test_join")
    for name, kind, pairs in [("a", "int", [("x", 1), ("x", 2), ("y", 3), ("", 4)]), ("b", "string", [("x", "p"), ("x", ""), ("z", "q")]), ("c", "string", [("x", "r"), ("y", "s")])]:
        write_sequence_file(spark.createDataFrame(pairs, f"k string, v {kind}"), f"{root}/{name}", "k", "v", "string", kind)
    return root


EXPECTED_JOINS = {
    "inner": [("x", n, b, "r") for n in (1, 2) for b in ("p", "")],
    "outer": [("x", n, b, "r") for n in (1, 2) for b in ("p", "")] + [("y", 3, None, "s"), ("", 4, None, None), ("z", None, "q", None)],
    "override": [("x", "r"), ("y", "s"), ("z", "q"), ("", "4")],
}


@pytest.mark.parametrize("op", EXPECTED_JOINS)
def test_join_files(spark, joinable, op):
    inputs = {"a": (f"{joinable}/a", "int"), "b": (f"{joinable}/b", "string"), "c": (f"{joinable}/c", "string")}
    got = P.join_files(spark, inputs, f"{joinable}/out-{op}", op)
    assert rows(got) == Counter(EXPECTED_JOINS[op])


TEXTS = {"a.txt": "one two two\n\n  seven\r\n", "b.txt": "\n\n", "c.txt": "é𝄞 é𝄞 no"}


def test_several_aggregators_in_one_pass(spark):
    lines = spark.createDataFrame([("a b a",), ("b c",), ("",)], "line string")
    words = tokens(F.col("line"), "words")
    specs = {"cnt": X.long_sum(words), "lines": X.long_sum(F.lit("all")), "frequencies": X.value_histogram(F.lit("words"), words)}
    one_pass = X.aggregate_by_specs(lines, specs)
    got = {(r.name, r.id): (r.value, r.n_unique, r.min, r.median, r.max) for r in one_pass.collect()}
    assert got == {
        ("cnt", "a"): (2, None, None, None, None), ("cnt", "b"): (2, None, None, None, None), ("cnt", "c"): (1, None, None, None, None),
        ("lines", "all"): (3, None, None, None, None), ("frequencies", "words"): (None, 3, 1, 2, 2),
    }
    alone = X.aggregate_by_spec(lines, specs["frequencies"]).first()
    assert (alone.n_unique, alone.median) == got["frequencies", "words"][1:4:2]
