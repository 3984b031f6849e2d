"""N-way joins, sorts with positions, pair parsing and range boundaries."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tallyframe.operators.sorting import parse_int_pairs, parse_text_pairs, split_points
from tallyframe.sources.ordered import group_positions, partition_sort, total_sort
from tallyframe.session import scratch_dir


@pytest.fixture(scope="module")
def inputs(spark):
    a = spark.createDataFrame([(1, "a"), (2, "b")], "join_key long, payload string")
    b = spark.createDataFrame([(2, "c"), (2, "d"), (3, "e")], "join_key long, payload string")
    return {"a": a, "b": b}


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def keyed(spark, hot: int, tag: str):
    """Key 7 ``hot`` times, keys 100 to 119 once and a null key."""
    rows = [(7, f"{tag}{i}") for i in range(hot)] + [(100 + i, tag) for i in range(20)] + [(None, tag)]
    return spark.createDataFrame(rows, "join_key long, payload string")


def test_parse_pairs(spark):
    # Made-up pair lines, including malformed and out-of-range ones.
    text = spark.createDataFrame([("b\t2",), ("a\t10",), ("a\t9",), ("a\t9",), ("x",), ("y\t1\t2",), ("z\t12x",), ("w\t2147483648",)], "line string")
    assert sorted(tuple(r) for r in parse_text_pairs(text).collect()) == [("a", 9), ("a", 9), ("a", 10), ("b", 2)]
    ints = spark.createDataFrame([("2 1",), ("-1 5",), ("",), ("2",), ("n/a 3",)], "line string")
    assert sorted(tuple(r) for r in parse_int_pairs(ints).collect()) == [(-1, 5), (2, 0), (2, 1)]


def test_total_sort_positions_and_files(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id").alias("v"))
    out = total_sort(df, scratch_dir(spark, "test_total_sort"), ["k"], 4).collect()
    by_pos = sorted(out, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, 1001))
    assert [r["k"] for r in by_pos] == sorted(r["k"] for r in out)
    files = [r["file"] for r in by_pos]
    assert files == sorted(files) and len(set(files)) > 1


def test_partition_sort(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("k"), F.col("id").alias("v"))
    out = partition_sort(df, scratch_dir(spark, "test_partition_sort"), "k", 8).collect()
    assert Counter(r["v"] for r in out) == Counter(range(500))
    parts = {}
    for r in out:
        parts.setdefault(r["part"], []).append((r["pos"], r["k"]))
    seen = {}
    for p, items in parts.items():
        items.sort()
        assert [pos for pos, _ in items] == list(range(1, len(items) + 1))
        keys = [k for _, k in items]
        assert keys == sorted(keys)
        for k in keys:
            assert seen.setdefault(k, p) == p


def test_group_positions_across_files(spark):
    # One very large group spread over several range-partitioned files.
    df = spark.range(0, 300).select(F.when(F.col("id") < 250, F.lit("hot")).otherwise(F.lit("cold")).alias("first"), (F.col("id") % 50).alias("second"))
    ordered = total_sort(df, scratch_dir(spark, "test_group_positions"), ["first", "second"], 5)
    got = group_positions(ordered, ["first"]).collect()
    hot = sorted((r["pos"], r["second"]) for r in got if r["first"] == "hot")
    assert [p for p, _ in hot] == list(range(1, 251))
    assert [s for _, s in hot] == sorted(s for _, s in hot)


def test_split_points_exact_on_small_input(spark):
    keys = spark.createDataFrame([(bytes([i]),) for i in range(100)], "key binary")
    got = {r["idx"]: r["key"][0] for r in split_points(keys, "key", 4, 1000).collect()}
    assert got == {1: 25, 2: 50, 3: 75}
    with pytest.raises(ValueError):
        split_points(keys, "key", 200, 1000)


def test_sample_keys_bounded_and_exact_size(spark):
    from tallyframe.operators.sorting import sample_keys

    df = spark.range(0, 50_000, numPartitions=16).select(F.col("id").alias("key"))
    s = sample_keys(df, "key", 1000).collect()
    assert len(s) == 1000 and len({r["key"] for r in s}) == 1000
    assert sorted(r["key"] for r in s) == sorted(r["key"] for r in sample_keys(df, "key", 1000).collect())
    assert sample_keys(df, "key", 60_000).count() == 50_000
