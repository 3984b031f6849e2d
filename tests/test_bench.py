"""Benchmark records: generator, checksum, validation, fixed-width files and prefix routing."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import bench as B
from tallyframe.plans.bench import range_sorted
from tallyframe.session import scratch_dir
from tallyframe.sources.fixed import read_fixed_records, write_fixed_records


def test_generator_first_records(spark):
    rows = sorted(B.gen_sort_records(spark, 3).collect(), key=lambda r: r["row"])
    assert [r["key"].hex().upper() for r in rows[:2]] == ["4A696D47726179524950", "95E0E48262B3EDFE0447"]
    crcs = [f"{zlib.crc32(bytes(r['key']) + bytes(r['value'])):08x}" for r in rows]
    assert crcs == ["97503e23", "a5e95dce", "c2f18395"]
    assert all(len(r["key"]) == 10 and len(r["value"]) == 90 for r in rows)


def test_generator_ignores_partitioning(spark):
    one = {r["row"]: bytes(r["key"]) for r in B.gen_sort_records(spark, 500, start=1000, partitions=1).collect()}
    many = {r["row"]: bytes(r["key"]) for r in B.gen_sort_records(spark, 500, start=1000, partitions=7).collect()}
    assert one == many and min(one) == 1000
    assert B.parse_count("3k") == 3000 and B.parse_count("2t") == 2 * 10**12


def test_checksum_matches_zlib(spark):
    recs = B.gen_sort_records(spark, 200).select("key", "value")
    want = sum(zlib.crc32(bytes(r["key"]) + bytes(r["value"])) for r in recs.collect())
    got = B.checksum(recs).first()
    assert got["records"] == 200 and got["checksum"] == format(want, "x")
    assert B.checksum(recs.filter("false")).first()["checksum"] == "0"


def test_checksum_hex_past_64_bits(spark):
    from tallyframe.functions.binary import checksum_hex

    hi, lo = (1 << 62) + 12345, 987654321
    got = spark.range(1).select(checksum_hex(F.lit(hi), F.lit(lo)).alias("h")).first()["h"]
    assert got == format(hi * 65536 + lo, "x")


def test_validate_flags_descents(spark):
    rows = [("part-0", 0, b"\x01"), ("part-0", 1, b"\x03"), ("part-0", 2, b"\x02"), ("part-0", 3, b"\x02"),
            ("part-1", 0, b"\x01"), ("part-1", 1, b"\x80"), ("part-2", 0, b"\xff")]
    df = spark.createDataFrame(rows, "file_name string, record_no long, key binary")
    got = sorted((r["kind"], r["file_name"], r["record_no"]) for r in B.validate_sorted(df).collect())
    assert got == [("between", "part-1", 0), ("within", "part-0", 2)]


def test_fixed_records_round_trip_and_truncation(spark):
    recs = B.gen_sort_records(spark, 1000).select("key", "value").repartition(3)
    out = scratch_dir(spark, "test_fixed")
    write_fixed_records(recs, out)
    back = read_fixed_records(spark, out, split_bytes=3000)
    assert B.checksum(back).first() == B.checksum(recs).first()
    assert back.agg(F.max("position")).first()[0] == 1000
    assert sorted(f for f in os.listdir(out) if f.startswith("part-")) == ["part-r-00000", "part-r-00001", "part-r-00002"]
    with pytest.raises(FileExistsError):
        write_fixed_records(recs, out)
    with open(os.path.join(out, "part-r-00003"), "wb") as f:
        f.write(b"x" * 150)  # deliberately truncated record
    with pytest.raises(Exception, match="truncated"):
        read_fixed_records(spark, out).count()


def test_prefix_file(spark):
    df = spark.createDataFrame([(b"\x00\x00\x00",), (b"\x0f\xff\xff",), (b"\x10\x00\x00",), (b"\xff\xff\xff",)], "key binary")
    assert [r[0] for r in df.select(B.prefix_file(F.col("key"), 16)).collect()] == [0, 0, 1, 15]


def test_write_metrics_gathered_while_writing(spark):
    recs = B.gen_sort_records(spark, 300).select("key", "value")
    observed, obs = B.observe_write_metrics(recs)
    write_fixed_records(observed, scratch_dir(spark, "test_metrics"))
    m = B.metrics_frame(spark, obs).first()
    assert (m["records"], m["bytes"], m["checksum"]) == (300, 30000, B.checksum(recs).first()["checksum"])


def test_random_tables(spark):
    t = B.gen_random_bytes(spark, 200_000, seed=3, key_len=(10, 20), value_len=(0, 100))
    rows = t.collect()
    assert all(10 <= len(r["key"]) < 20 and 0 <= len(r["value"]) < 100 for r in rows)
    assert rows == B.gen_random_bytes(spark, 200_000, seed=3, key_len=(10, 20), value_len=(0, 100)).collect()
    vocab = spark.createDataFrame([("alpha",), ("beta",), ("gamma",)], "word string")
    text = B.gen_random_text(spark, vocab, 5000, scratch_dir(spark, "test_random_text"), seed=1).collect()
    assert text and all(r["value"].endswith(" ") and set(r["value"].split()) <= {"alpha", "beta", "gamma"} for r in text)


def test_range_sorted_splits_one_repeated_key_and_takes_few_records(spark):
    recs = B.gen_sort_records(spark, 3000).select("key", "value")
    one_key = recs.select(F.lit(b"0123456789").alias("key"), "value")
    for rows, least in ((recs, 300), (recs.orderBy("key"), 300), (one_key, 300), (recs.limit(5), 0), (recs.limit(0), 0)):
        parts = range_sorted(rows, 4).rdd.map(lambda r: (bytes(r[0]), bytes(r[1]))).glom().collect()
        flat = [r for part in parts for r in part]
        assert flat == sorted(flat) and len(flat) == rows.count()
        assert min(map(len, parts), default=0) >= least


def test_fixed_writer_survives_a_failed_task_attempt(spark):
    recs = B.gen_sort_records(spark, 2000, partitions=4).select("key", "value")

    def fail_first_attempt(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        for i, b in enumerate(batches):
            yield b
            if ctx.partitionId() == 1 and ctx.attemptNumber() == 0:
                raise RuntimeError("injected failure after the first batch")  # made up for the test

    flaky = recs.mapInArrow(fail_first_attempt, recs.schema)
    out = scratch_dir(spark, "test_fixed_retry")
    write_fixed_records(flaky, out)
    back = read_fixed_records(spark, out)
    assert B.checksum(back).first() == B.checksum(recs).first()
    assert not os.path.exists(os.path.join(out, "_temporary"))


def test_random_tables_fill_about_their_byte_budget(spark):
    budget = 2_000_000
    t = B.gen_random_bytes(spark, budget, seed=5, key_len=(10, 100), value_len=(0, 1000))
    total = t.agg(F.sum(F.octet_length("key") + F.octet_length("value"))).first()[0]
    assert 0.8 * budget <= total <= 1.2 * budget
    vocab = spark.createDataFrame([(w,) for w in ("ab", "cde", "fghi", "j")], "word string")
    text = B.gen_random_text(spark, vocab, 200_000, scratch_dir(spark, "test_text_budget"), seed=2)
    size = text.agg(F.sum(F.octet_length("key") + F.octet_length("value"))).first()[0]
    assert 0.7 * 200_000 <= size <= 1.3 * 200_000
