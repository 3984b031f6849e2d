"""Running totals, line offsets of split files, sessions, redelivery delays and daily activity on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import logs as L
from tallyframe.operators.daily import daily_activity, update_daily_activity
from tallyframe.operators.running import running_totals
from tallyframe.operators.sessions import user_sessions
from tallyframe.session import scratch_dir
from tallyframe.sources.files import read_lines_with_offsets, read_placed_lines

START = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
LOG = "log_id long, user_name string, action string, ip string, logged_at timestamp, received_at timestamp"


def test_running_totals_cross_splits(spark):
    rows = [("a", 0, 0, 5), ("a", 0, 1, 7), ("a", 2, 0, 1), ("a", 2, 9, 2), ("b", 1, 0, 3)]
    df = spark.createDataFrame(rows, "g string, split int, place int, n int")
    got = {(r.g, r.split, r.place): (r.before, r.row) for r in running_totals(df, ["g"], "split", "place", {"before": F.col("n"), "row": F.lit(1)}).collect()}
    assert got == {("a", 0, 0): (0, 0), ("a", 0, 1): (5, 1), ("a", 2, 0): (12, 2), ("a", 2, 9): (13, 3), ("b", 1, 0): (0, 0)}


def test_offsets_of_a_large_file_read_by_several_tasks(spark):
    root = scratch_dir(spark, "test_large")
    os.makedirs(root)
    rng = random.Random(3)
    lines = ["é" * rng.randrange(40) for _ in range(3000)]
    with open(os.path.join(root, "a+b c%.log"), "wb") as f:
        f.write("".join(line + "\n" for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert read_placed_lines(spark, root).select("split").distinct().count() > 5
        got = sorted((r.line_no, r.offset, r.line, r.file) for r in read_lines_with_offsets(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want, at = [], 0
    for i, line in enumerate(lines, 1):
        want.append((i, at, line, "a+b c%.log"))
        at += len(line.encode()) + 1
    assert got == want


def sessions_by_hand(rows, gap):
    found = {}
    for _, user, action, ip, at, _ in sorted((r for r in rows if r[4]), key=lambda r: (r[1], r[4])):
        mine = found.setdefault(user, [])
        if not mine or at - mine[-1]["end"] > gap:
            mine.append({"start": at, "n": 0, "logins": 0, "ips": set()})
        s = mine[-1]
        s["end"], s["n"] = at, s["n"] + 1
        s["logins"] += action == "login"
        s["ips"].add(ip)
    return {(u, s["start"], s["end"], s["n"], s["logins"], len(s["ips"])) for u, mine in found.items() for s in mine}


def test_sessions_match_a_plain_scan(spark):
    rng = random.Random(5)
    gap = dt.timedelta(minutes=30)
    # Made-up actions: gaps of exactly half an hour, a microsecond more, equal times, and one very active user.
    rows, at = [], {"ann": START, "": START, "hot": START}
    steps = [gap, gap + dt.timedelta(microseconds=1), dt.timedelta(0), dt.timedelta(minutes=7), dt.timedelta(minutes=29, seconds=59)]
    for i in range(900):
        user = rng.choice(["ann", "", "hot", "hot", "hot"])
        at[user] += dt.timedelta(seconds=1) if user == "hot" and i % 50 else rng.choice(steps)
        rows.append((i, user, rng.choice(["login", "Login", "reply"]), rng.choice(["ip1", "ip2", ""]), at[user], START))
    rows.append((901, "ann", "login", "ip1", None, START))
    rng.shuffle(rows)
    got = user_sessions(spark.createDataFrame(rows, LOG)).collect()
    utc = lambda t: t.astimezone(dt.timezone.utc)
    assert {(r[0], utc(r[1]), utc(r[2]), *r[3:]) for r in got} == sessions_by_hand(rows, gap)
    assert len(got) == len(sessions_by_hand(rows, gap))


def test_a_very_active_user_is_folded_before_anything_is_ordered(spark):
    # Ten thousand rows of one user in one half hour leave one row for the ordering window.
    log = spark.range(10_000).select(F.col("id").alias("log_id"), F.lit("hot").alias("user_name"), F.lit("login").alias("action"), F.lit("ip").alias("ip"),
                                     F.timestamp_micros(F.lit(1_772_400_000_000_000) + F.col("id")).alias("logged_at"))
    plan = user_sessions(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.rindex("Aggregate")
    assert [tuple(r[3:]) for r in user_sessions(log).collect()] == [(10_000, 10_000, 1)]


def test_redelivery_delays(spark):
    second = dt.timedelta(seconds=1)
    # Made-up log: line 1 stands there twice, as it was delivered again; line 3 is unknown to the log.
    log = spark.createDataFrame([(1, "f", START), (1, "f", START), (2, "f", START), (4, "g", START)], "log_id long, source_file string, received_at timestamp")
    again = [(i, 1, START + i * second) for i in range(1, 100)] + [(200, 2, START + 0.2 * second), (201, 3, START), (202, 2, START - 1.5 * second)]
    copies = spark.createDataFrame(again, "delivery_id long, log_id long, redelivered_at timestamp")
    got = [tuple(r) for r in L.redelivery_delays(log, copies).collect()]
    assert got == [("f", 101, 49, 98, 99)]


@pytest.fixture(scope="module")
def deliveries(spark):
    day = dt.timedelta(days=1)
    rows = [
        (1, "ann", "login", "i", START, START),
        (2, "bob", "new_tweet", "i", START, START),
        (3, "ann", "login", "i", START + day, START + day),
        (4, "cat", "login", "i", START + day, START + day),
        (5, "cat", "reply", "i", START, START + 2 * day),  # late: cat's first day moves back
        (6, "dan", "reply", "i", None, START + 2 * day),
    ]
    return spark.createDataFrame(rows, LOG)


def test_daily_activity_takes_late_lines_and_repeated_runs(spark, deliveries):
    store = scratch_dir(spark, "test_daily")
    days = [(START + dt.timedelta(days=i)).date() for i in range(3)]
    table = lambda: sorted(tuple(r) for r in daily_activity(spark, store).collect())
    update_daily_activity(deliveries, days[0], store)
    update_daily_activity(deliveries, days[1], store)
    assert table() == [(days[0], 2, 1, 1, 2, 2), (days[1], 2, 2, 0, 2, 1)]
    update_daily_activity(deliveries, days[2], store)
    final = [(days[0], 3, 1, 1, 3, 3), (days[1], 2, 2, 0, 2, 0)]
    assert table() == final
    for again in (days[2], days[0], days[1]):
        update_daily_activity(deliveries, again, store)
        assert table() == final


def test_daily_activity_writes_changed_days_only_and_takes_corrected_deliveries(spark, deliveries):
    store = scratch_dir(spark, "test_daily_changes")
    days = [(START + dt.timedelta(days=i)).date() for i in range(3)]
    for day in days[:2]:
        update_daily_activity(deliveries, day, store)
    last = spark.read.parquet(f"{store}/days").filter("run = 2")
    assert [r.day for r in last.select("day").collect()] == [days[1]]
    # The second delivery turns out to be empty.
    update_daily_activity(deliveries.limit(0), days[1], store)
    assert sorted(tuple(r) for r in daily_activity(spark, store).collect()) == [(days[0], 2, 1, 1, 2, 2)]
