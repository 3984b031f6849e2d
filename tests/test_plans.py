"""Jobs over the sf0.01 tables: compared with their DuckDB statements, or checked against the
properties their results must have when no statement can state them."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import bench, joins, logs, sorting, text

from sqlcheck import assert_matches_sql, rows


def test_multi_join_outer(spark, sf001):
    got = rows(joins.multi_join_outer(spark, sf001))
    keyed = {}
    for r in spark.read.parquet(f"{sf001}/join_inputs.parquet").collect():
        keyed.setdefault(r["join_key"], {n: [] for n in "abc"})[r["input_name"]].append(r["payload"])
    want = Counter()
    for k, by in keyed.items():
        slots = [[(("payload", p),) for p in by[n]] or [None] for n in "abc"]
        for a in slots[0]:
            for b in slots[1]:
                for c in slots[2]:
                    want[(k, a, b, c)] += 1
    assert got == want


def _ordered_ok(out, key_cols, position="position", file="file"):
    by_pos = sorted(out, key=lambda r: r[position])
    assert [r[position] for r in by_pos] == list(range(1, len(out) + 1))
    keys = [tuple(r[c] for c in key_cols) for r in by_pos]
    assert keys == sorted(keys)
    files_seq = [r[file] for r in by_pos]
    assert files_seq == sorted(files_seq)
    return by_pos


def test_total_order_sort(spark, sf001):
    out = sorting.total_order_sort(spark, sf001).collect()
    _ordered_ok(out, ["join_key"])
    src = spark.read.parquet(f"{sf001}/join_inputs.parquet")
    assert Counter((r["join_key"], r["input_name"], r["payload"]) for r in out) == rows(src, ["join_key", "input_name", "payload"])
    key_files = {}
    for r in out:
        assert key_files.setdefault(r["join_key"], r["file"]) == r["file"]


def test_partition_sort(spark, sf001):
    out = sorting.partition_sort(spark, sf001).collect()
    assert {r["part"] for r in out} <= set(range(8))
    per_part = {}
    for r in out:
        per_part.setdefault(r["part"], []).append((r["pos"], r["join_key"]))
    for items in per_part.values():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [k for _, k in items] == sorted(k for _, k in items)


def test_bench_sort_and_prefix_sort(spark, sf001):
    src = spark.read.parquet(f"{sf001}/bench_records.parquet")
    want = rows(src, ["key", "value"])
    out = bench.bench_sort(spark, sf001).collect()
    _ordered_ok(out, ["key"])
    assert Counter((bytes(r["key"]), bytes(r["value"])) for r in out) == want
    pre = bench.bench_sort_by_prefix(spark, sf001).collect()
    assert Counter((bytes(r["key"]), bytes(r["value"])) for r in pre) == want
    for r in pre:
        assert r["file"] == int.from_bytes(bytes(r["key"])[:3], "big") // (2**24 // 16)
    per_file = {}
    for r in pre:
        per_file.setdefault(r["file"], []).append((r["pos"], bytes(r["key"])))
    for items in per_file.values():
        items.sort()
        assert [k for _, k in items] == sorted(k for _, k in items)


def test_bench_checksum_and_write_metrics(spark, sf001):
    src = spark.read.parquet(f"{sf001}/bench_records.parquet").collect()
    want = format(sum(zlib.crc32(bytes(r["key"]) + bytes(r["value"])) for r in src), "x")
    c = bench.bench_checksum(spark, sf001).first()
    assert (c["records"], c["checksum"]) == (len(src), want)
    m = bench.bench_write_metrics(spark, sf001).first()
    assert (m["records"], m["bytes"], m["checksum"]) == (len(src), 100 * len(src), want)


def test_approximate_jobs_within_bounds(spark, sf001):
    from tallyframe.operators.logs import log_reading

    log = spark.read.parquet(f"{sf001}/activity_log.parquet")
    est = {r["ip"]: r["users_estimate"] for r in logs.approx_distinct_users_per_ip(spark, sf001).collect()}
    true = {r["ip"]: r["n"] for r in log_reading(log).groupBy("ip").agg(F.count_distinct("user_name").alias("n")).collect()}
    assert set(est) == set(true)
    for ip, n in true.items():
        assert est[ip] == n if n <= 20 else abs(est[ip] - n) <= 0.05 * n
    words = dict(text.word_count(spark, sf001).collect())
    w = text.approx_distinct_words(spark, sf001).first()["words_estimate"]
    assert abs(w - len(words)) <= 0.02 * len(words)
    lengths = sorted(len(x) for x, c in words.items() for _ in range(c))
    n = len(lengths)
    for r in text.approx_word_length_quantiles(spark, sf001).collect():
        at_most = sum(1 for x in lengths if x <= r["length"])
        below = sum(1 for x in lengths if x < r["length"])
        assert r["length"] in set(lengths)
        assert at_most >= (r["q"] - 0.01) * n and below <= (r["q"] + 0.01) * n


def test_log_quality_report(spark, sf001):
    got = {r["source_file"]: r for r in logs.log_quality_report(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/activity_log.parquet").collect()
    per_file = Counter(r["source_file"] for r in raw)
    distinct = {}
    for r in raw:
        distinct[r["log_id"]] = r
    for f, n in per_file.items():
        assert got[f]["rows"] == n
        assert got[f]["copies"] == n - sum(1 for r in distinct.values() if r["source_file"] == f)
    empty = Counter(r["source_file"] for r in distinct.values() if r["line"] == "")
    assert {f: got[f]["empty_lines"] for f in got} == {f: empty.get(f, 0) for f in got}




def test_bench_generate(spark, sf001):
    n = spark.read.parquet(f"{sf001}/bench_records.parquet").count()
    out = {r["position"]: r for r in bench.bench_generate(spark, sf001).collect()}
    assert sorted(out) == list(range(1, n + 1))
    assert [out[i]["key"].hex().upper() for i in (1, 2)] == ["4A696D47726179524950", "95E0E48262B3EDFE0447"]
    assert f"{zlib.crc32(bytes(out[3]['key']) + bytes(out[3]['value'])):08x}" == "c2f18395"


def test_unfolded_word_lists_match_sql(spark, sf0001):
    from sqlcheck import assert_matches_sql

    from tallyframe.plans import text

    assert_matches_sql(text.inverted_index_postings(spark, sf0001), sf0001, text.INVERTED_INDEX_POSTINGS_SQL)
    assert_matches_sql(text.top_words_flat(spark, sf0001), sf0001, text.TOP_WORDS_FLAT_SQL)
