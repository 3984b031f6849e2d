"""Streaming jobs: stop, more files arrive, restart from the checkpoint; final tables are exact."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.session import scratch_dir
from tallyframe.streaming import jobs


def _arrive(spark, df, root, i):
    df.coalesce(1).write.parquet(os.path.join(root, "landing", f"slice-{i:03d}"))


def test_parse_and_login_streams_resume_without_repeats(spark):
    root = scratch_dir(spark, "test_stream_log")
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    schema = "log_id long, logged_at timestamp, received_at timestamp, source_file string, line string"
    # Made-up log lines, with a short line in the first slice.
    first = [(1, t0, t0, "logs/a", "ann\tlogin\tip1"), (2, t0, t0, "logs/a", "bob\tlogin\tip2"), (3, t0, t0, "logs/a", "short")]
    # A redelivered copy of log 1 arrives in the second slice.
    second = [(1, t0, t0, "logs/a", "ann\tlogin\tip1"), (4, t0, t0 + dt.timedelta(minutes=1), "logs/a", "ann\tlogin\tip3")]
    src, out, ck = f"{root}/landing/*", f"{root}/out", f"{root}/ck"
    _arrive(spark, spark.createDataFrame(first, schema), root, 0)
    jobs.stream_parse_activity_log(spark, src, out + "/p", ck + "/p")
    jobs.stream_logins_per_user(spark, src, out + "/l", ck + "/l")
    _arrive(spark, spark.createDataFrame(second, schema), root, 1)
    jobs.stream_parse_activity_log(spark, src, out + "/p", ck + "/p")
    jobs.stream_logins_per_user(spark, src, out + "/l", ck + "/l")
    jobs.stream_parse_activity_log(spark, src, out + "/p", ck + "/p")
    assert sorted(r["log_id"] for r in jobs.parsed_log_table(spark, out + "/p").collect()) == [1, 2, 4]
    assert {r["log_id"] for r in jobs.read_appends(spark, out + "/p/quarantine", jobs.QUARANTINE_SCHEMA).collect()} == {3}
    assert dict((r["user_name"], r["cnt"]) for r in jobs.logins_table(spark, out + "/l").collect()) == {"ann": 2, "bob": 1}


def test_pageview_and_word_count_streams(spark):
    root = scratch_dir(spark, "test_stream_pv")
    _arrive(spark, spark.createDataFrame([("/a", None, 1), ("/b", "/a", 2)], "url string, referrer string, access_time long"), root, 0)
    jobs.stream_pageview_upsert(spark, f"{root}/landing/*", f"{root}/out", f"{root}/ck")
    _arrive(spark, spark.createDataFrame([("/a", None, 3)], "url string, referrer string, access_time long"), root, 1)
    jobs.stream_pageview_upsert(spark, f"{root}/landing/*", f"{root}/out", f"{root}/ck")
    assert dict(tuple(r) for r in jobs.pageview_table(spark, f"{root}/out").collect()) == {"/a": 2, "/b": 1}

    wroot = scratch_dir(spark, "test_stream_wc")
    lines = "doc_name string, line_no long, line string"
    _arrive(spark, spark.createDataFrame([("d", 1, "a b a")], lines), wroot, 0)
    jobs.stream_word_count(spark, f"{wroot}/landing/*", f"{wroot}/out", f"{wroot}/ck")
    _arrive(spark, spark.createDataFrame([("d", 2, "b\tc")], lines), wroot, 1)
    jobs.stream_word_count(spark, f"{wroot}/landing/*", f"{wroot}/out", f"{wroot}/ck")
    assert dict(tuple(r) for r in jobs.word_count_table(spark, f"{wroot}/out").collect()) == {"a": 2, "b": 2, "c": 1}


def test_upsert_log_compaction(spark):
    root = scratch_dir(spark, "test_compact")
    spark.createDataFrame([("a", 1), ("b", 1)], "word string, cnt long").write.parquet(f"{root}/log/batch_id=0")
    spark.createDataFrame([("a", 3)], "word string, cnt long").write.parquet(f"{root}/log/batch_id=1")
    jobs.compact_upserts(spark, f"{root}/log", ["word"], "word string, cnt long", f"{root}/snapshot")
    assert dict(tuple(r) for r in spark.read.parquet(f"{root}/snapshot").collect()) == {"a": 3, "b": 1}
    assert jobs.read_upserts(spark, f"{root}/missing", ["word"], "word string, cnt long").count() == 0


def test_replayed_batch_after_a_crash_adds_nothing_twice(spark):
    root = scratch_dir(spark, "test_stream_replay")
    schema = "url string, referrer string, access_time long"
    src, out, ck = f"{root}/landing/*", f"{root}/out", f"{root}/ck"
    _arrive(spark, spark.createDataFrame([("/a", None, 1), ("/a", None, 2), ("/b", None, 3)], schema), root, 0)
    jobs.stream_pageview_upsert(spark, src, out, ck)
    t0 = dt.datetime(2026, 3, 2)
    log_schema = "log_id long, logged_at timestamp, received_at timestamp, source_file string, line string"
    lroot = scratch_dir(spark, "test_stream_replay_log")
    _arrive(spark, spark.createDataFrame([(1, t0, t0, "logs/a", "ann\tlogin\tip1")], log_schema), lroot, 0)
    jobs.stream_parse_activity_log(spark, f"{lroot}/landing/*", f"{lroot}/out", f"{lroot}/ck")
    # Remove the last commit marker, as a crash between the write and the commit would.
    for ckpt in (ck, f"{lroot}/ck"):
        commits = sorted(int(f) for f in os.listdir(os.path.join(ckpt, "commits")) if f.isdigit())
        for name in (str(commits[-1]), f".{commits[-1]}.crc"):
            if os.path.exists(os.path.join(ckpt, "commits", name)):
                os.remove(os.path.join(ckpt, "commits", name))
    jobs.stream_pageview_upsert(spark, src, out, ck)
    jobs.stream_parse_activity_log(spark, f"{lroot}/landing/*", f"{lroot}/out", f"{lroot}/ck")
    assert dict(tuple(r) for r in jobs.pageview_table(spark, out).collect()) == {"/a": 2, "/b": 1}
    assert [r["log_id"] for r in jobs.parsed_log_table(spark, f"{lroot}/out").collect()] == [1]


def test_hourly_counts_emit_closed_windows_once(spark):
    root = scratch_dir(spark, "test_stream_hourly")
    schema = "log_id long, logged_at timestamp, received_at timestamp, source_file string, line string"
    t0 = dt.datetime(2026, 3, 2, 0, 10)
    hour = dt.timedelta(hours=1)
    # Made-up log: two rows in hour 0, one row logged 3 hours before it arrived (late).
    first = [(1, t0, t0, "logs/a", "ann\tlogin\tip1"), (2, t0, t0, "logs/a", "bob\tlogin\tip2"), (3, t0, t0 + 3 * hour, "logs/a", "eve\tlogin\tip3")]
    # Later arrivals push the watermark past hour 0.
    second = [(4, t0 + 5 * hour, t0 + 5 * hour, "logs/a", "ann\tlogin\tip1")]
    src, out, ck = f"{root}/landing/*", f"{root}/out", f"{root}/ck"
    _arrive(spark, spark.createDataFrame(first, schema), root, 0)
    jobs.stream_hourly_action_counts(spark, src, out, ck)
    _arrive(spark, spark.createDataFrame(second, schema), root, 1)
    jobs.stream_hourly_action_counts(spark, src, out, ck)
    jobs.stream_hourly_action_counts(spark, src, out, ck)
    current = {(r["window_start"].hour, r["action"]): r["cnt"] for r in jobs.hourly_counts_table(spark, out).collect()}
    assert current == {(0, "login"): 2, (5, "login"): 1}
    final = [(r["window_start"].hour, r["cnt"]) for r in jobs.final_hourly_counts(spark, out).collect()]
    assert final == [(0, 2)]
    late = [r["log_id"] for r in jobs.read_appends(spark, f"{out}/late", jobs.PARSED_SCHEMA).collect()]
    assert late == [3]


def test_lines_that_land_late_or_carry_future_stamps_cost_no_rows(spark):
    root = scratch_dir(spark, "test_stream_disorder")
    schema = "log_id long, logged_at timestamp, received_at timestamp, source_file string, line string"
    t0, day = dt.datetime(2026, 3, 3, 0, 10), dt.timedelta(days=1)
    # Made-up log: one stamp is two days ahead, and the last file lands a day late with a copy in it.
    slices = [
        [(1, t0 + 2 * day, t0, "logs/a", "ann\tlogin\tip1"), (2, t0, t0, "logs/a", "bob\tlogin\tip2")],
        [(3, t0 + day, t0 + day, "logs/a", "bob\tlogin\tip2")],
        [(4, t0, t0, "logs/a", "eve\tlogin\tip3"), (2, t0, t0, "logs/a", "bob\tlogin\tip2")],
    ]
    src, out, ck = f"{root}/landing/*", f"{root}/out", f"{root}/ck"
    for i, rows in enumerate(slices):
        _arrive(spark, spark.createDataFrame(rows, schema), root, i)
        for job in (jobs.stream_parse_activity_log, jobs.stream_logins_per_user, jobs.stream_hourly_action_counts):
            job(spark, src, f"{out}/{job.__name__}", f"{ck}/{job.__name__}")
    assert sorted(r["log_id"] for r in jobs.parsed_log_table(spark, f"{out}/stream_parse_activity_log").collect()) == [1, 2, 3, 4]
    assert {tuple(r) for r in jobs.logins_table(spark, f"{out}/stream_logins_per_user").collect()} == {("ann", 1), ("bob", 2), ("eve", 1)}
    counts = {r["window_start"].day: r["cnt"] for r in jobs.hourly_counts_table(spark, f"{out}/stream_hourly_action_counts").collect()}
    assert counts == {3: 2, 4: 1, 5: 1}


def test_an_hour_closes_at_its_limit_and_once_when_its_batch_is_replayed(spark):
    root = scratch_dir(spark, "test_stream_closing")
    schema = "log_id long, logged_at timestamp, received_at timestamp, source_file string, line string"
    midnight = dt.datetime(2026, 3, 2)
    src, out, ck = f"{root}/landing/*", f"{root}/out", f"{root}/ck"

    def closed():
        return sorted((r["window_start"].hour, r["cnt"]) for r in jobs.final_hourly_counts(spark, out).collect())

    # Made-up log: lines just before, at and well after the time at which the first hour closes.
    for i, (minutes, want) in enumerate([(10, []), (179, []), (180, [(0, 1)]), (600, [(0, 1), (2, 1), (3, 1)])]):
        at = midnight + dt.timedelta(minutes=minutes)
        _arrive(spark, spark.createDataFrame([(i, at, at, "logs/a", "ann\tlogin\tip1")], schema), root, i)
        jobs.stream_hourly_action_counts(spark, src, out, ck)
        assert closed() == want
        last = max(int(f) for f in os.listdir(f"{ck}/commits") if f.isdigit())
        for name in (str(last), f".{last}.crc"):  # as a crash before the commit leaves it
            if os.path.exists(f"{ck}/commits/{name}"):
                os.remove(f"{ck}/commits/{name}")
        jobs.stream_hourly_action_counts(spark, src, out, ck)
        assert closed() == want


def test_increments_are_summed_when_compacted(spark):
    root = scratch_dir(spark, "test_compact_sums")
    table = (f"{root}/log", ["url"], "pageview", "url string, pageview long")
    for i, rows in enumerate([[("/a", 2), ("/b", 1)], [("/a", 1)], [("/b", 4), ("/c", 1)]]):
        if i == 2:
            jobs.compact_sums(spark, *table, f"{root}/snapshot")
            assert {(r["url"], r["pageview"]) for r in spark.read.parquet(f"{root}/snapshot").collect()} == {("/a", 3), ("/b", 1)}
        spark.createDataFrame(rows, table[3]).write.parquet(f"{root}/log/batch_id={i}")
    for snapshot in (None, f"{root}/snapshot"):
        assert {tuple(r) for r in jobs.read_sums(spark, *table, snapshot).collect()} == {("/a", 3), ("/b", 5), ("/c", 1)}


@pytest.mark.parametrize("job", [jobs.stream_hourly_action_counts, jobs.stream_logins_per_user, jobs.stream_parse_activity_log])
def test_a_long_batch_is_shared_by_more_tasks(spark, monkeypatch, job):
    monkeypatch.setattr(jobs, "LINES_PER_TASK", 50)
    root = scratch_dir(spark, "test_stream_long_batch")
    schema = "log_id long, logged_at timestamp, received_at timestamp, source_file string, line string"
    t0 = dt.datetime(2026, 3, 2)
    # Made-up log in which every line is delivered twice.
    _arrive(spark, spark.createDataFrame([(i // 2, t0, t0, "logs/a", "ann\tlogin\tip1") for i in range(2000)], schema), root, 0)
    job(spark, f"{root}/landing/*", f"{root}/out", f"{root}/ck")
    ids = spark.read.parquet(f"{root}/out/ids")
    assert sorted(r["log_id"] for r in ids.collect()) == list(range(1000))
    held = [r["count"] for r in ids.groupBy(F.input_file_name()).count().collect()]
    assert len(held) > 30 and max(held) <= 50
