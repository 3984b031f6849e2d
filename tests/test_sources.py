"""Readers and writers: text, gzip, key/value, tagged and small files, SequenceFiles, JDBC."""

from __future__ import annotations

import os
import uuid

import pytest
from tallyframe.session import scratch_dir
from tallyframe.sources import files as S
from tallyframe.sources.sequence import read_sequence_file, write_sequence_file


def test_text_round_trip_keeps_empty_and_null_fields(spark):
    # Made-up rows with an empty and a NULL field.
    df = spark.createDataFrame([("a", "", 1), ("b", None, 2), ("", "x", 3)], "u string, ip string, cnt long")
    out = scratch_dir(spark, "test_text")
    S.write_text_gzip(df, out)
    assert any(f.endswith(".gz") for f in os.listdir(out))
    back = sorted(tuple(r) for r in S.read_tsv(spark, out, "u string, ip string, cnt long").collect())
    assert back == [("", "x", 3), ("a", "", 1), ("b", "", 2)]
    with pytest.raises(Exception):
        S.write_text_gzip(df, out, mode="error")
    S.write_text_gzip(df, out, mode="overwrite")


def test_read_lines_keeps_carriage_return(spark):
    out = scratch_dir(spark, "test_lines")
    os.makedirs(out)
    with open(os.path.join(out, "f.txt"), "wb") as f:
        f.write(b"a\tb\r\nc\n")  # made-up file with a CRLF line
    assert [r["line"] for r in S.read_lines(spark, out).collect()] == ["a\tb\r", "c"]


def test_key_value_and_fields(spark):
    lines = spark.createDataFrame([("k\tv\tw",), ("nokey",), ("\tv",)], "line string")
    got = [tuple(r) for r in S.key_value(lines).select("key", "value").collect()]
    assert got == [("k", "v\tw"), ("nokey", ""), ("", "v")]
    typed = S.bind_fields(spark.createDataFrame([("ann 3 x",), ("bob",), ("cat n/a",)], "line string"), "name string, n int")
    assert [tuple(r) for r in typed.collect()] == [("ann", 3), ("cat", None)]


def test_tag_by_path(spark):
    df = spark.createDataFrame([("logs/h1/a.log",), ("profiles/p.txt",), ("other/x",), ("logs/profile",)], "path string")
    got = [r["tag"] for r in S.tag_by_path(df, {"logs/": "log", "profile": "profile"}).collect()]
    assert got == ["log", "profile", None, "log"]


def test_small_files_offsets(spark):
    root = scratch_dir(spark, "test_small")
    # Made-up small files: two folders share a base name, one file lacks a final newline.
    os.makedirs(os.path.join(root, "d1"))
    os.makedirs(os.path.join(root, "d2"))
    with open(os.path.join(root, "d1", "x.txt"), "wb") as f:
        f.write("é b\r\n\nlast\n".encode())
    with open(os.path.join(root, "d2", "x.txt"), "wb") as f:
        f.write(b"no newline at end")
    got = sorted((r["path"].split("/")[-2], r["file"], r["line_no"], r["offset"], r["line"]) for r in S.read_lines_with_offsets(spark, root).collect())
    assert got == [("d1", "x.txt", 1, 0, "é b\r"), ("d1", "x.txt", 2, 6, ""), ("d1", "x.txt", 3, 7, "last"), ("d2", "x.txt", 1, 0, "no newline at end")]


def test_sequence_file_round_trip_and_range_check(spark):
    df = spark.createDataFrame([("ann", 12), ("", 1)], "user_name string, cnt long")
    out = scratch_dir(spark, "test_seq")
    write_sequence_file(df, out, "cnt", "user_name", "int", "string")
    back = sorted(tuple(r) for r in read_sequence_file(spark, out, "cnt", "user_name", "int", "string").collect())
    assert back == [(1, ""), (12, "ann")]
    big = spark.createDataFrame([("x", 2**31)], "user_name string, cnt long")
    with pytest.raises(Exception, match="32-bit"):
        write_sequence_file(big, scratch_dir(spark, "test_seq_big"), "cnt", "user_name", "int", "string")
