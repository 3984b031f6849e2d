"""Activity-log operators on the hand-made sample log and profile lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tallyframe.operators import logs as L
from tallyframe.operators.ranking import top_groups_per_group, top_per_group

# Made-up sample log: (user, action, ip, times repeated).
SAMPLE = [
    ("ann", "login", "ip1", 4),
    ("ann", "login", "ip2", 3),
    ("ann", "login", "ip3", 2),
    ("ann", "login", "ip4", 2),
    ("ann", "login", "ip5", 1),
    ("ann", "new_tweet", "ip1", 2),
    ("bob", "login", "ip1", 1),
    ("bob", "new_tweet", "ip3", 1),
    ("bob", "logout", "ip9", 1),
    ("eve", "login", "ip2", 1),
]
PROFILES = ["ann x henan", "bob x hebei", "bob x hunan", "cat x henan"]


@pytest.fixture(scope="module")
def raw(spark):
    lines, n = [], 0
    for user, action, ip, times in SAMPLE:
        for _ in range(times):
            n += 1
            lines.append((n, None, None, "logs/h1/d.log", f"{user}\t{action}\t{ip}"))
    # Odd rows: a redelivered copy, a short line, a blank line, a doubled separator.
    lines.append((1, None, None, "logs/h1/d.log", "ann\tlogin\tip1"))
    lines.append((100, None, None, "logs/h1/d.log", "zed\tlogin"))
    lines.append((101, None, None, "logs/h1/d.log", ""))
    lines.append((102, None, None, "logs/h2/d.log", "dan\t\tlogin\tip7"))
    schema = "log_id long, logged_at timestamp, received_at timestamp, source_file string, line string"
    return spark.createDataFrame(lines, schema)


@pytest.fixture(scope="module")
def log(raw):
    return L.log_reading(raw)


@pytest.fixture(scope="module")
def profiles(spark):
    return L.valid_profiles(spark.createDataFrame(list(enumerate(PROFILES, 1)), "line_no long, line string"))


def test_log_reading_keeps_one_row_per_id_and_drops_short_lines(log, raw):
    assert log.count() == 18 + 1
    q = {r["log_id"]: r["reason"] for r in L.quarantine_lines(raw).collect()}
    assert set(q) == {100, 101}
    dan = log.filter(F.col("log_id") == 102).first()
    assert (dan["user_name"], dan["action"], dan["ip"]) == ("dan", "", "login")


def test_distinct_users(log):
    assert sorted(r[0] for r in L.distinct_users(log).collect()) == ["ann", "bob", "dan", "eve"]


def test_logins_per_user(log):
    assert dict(L.logins_per_user(log).collect()) == {"ann": 12, "bob": 1, "eve": 1}


def test_ip_action_counts_and_active_variant(log):
    all_ips = {r["ip"]: (r["logins"], r["tweets"]) for r in L.ip_action_counts(log).collect()}
    assert all_ips == {"ip1": (5, 2), "ip2": (4, 0), "ip3": (2, 1), "ip4": (2, 0), "ip5": (1, 0), "ip9": (0, 0), "login": (0, 0)}
    active = {r["ip"]: (r["logins"], r["tweets"]) for r in L.active_ip_action_counts(log).collect()}
    assert active == {k: v for k, v in all_ips.items() if v != (0, 0)}


def test_top_ip_groups_both_directions(log):
    counts = L.logins_per_user_ip(log).filter(F.col("user_name") == "ann")
    desc = {r["cnt"]: r["items"] for r in top_groups_per_group(counts, "user_name", "cnt", "ip", 3, "desc").collect()}
    assert desc == {4: ["ip1"], 3: ["ip2"], 2: ["ip3", "ip4"]}
    asc = {r["cnt"]: r["items"] for r in top_groups_per_group(counts, "user_name", "cnt", "ip", 3, "asc").collect()}
    assert asc == {1: ["ip5"], 2: ["ip3", "ip4"], 3: ["ip2"]}
    ranked = top_per_group(counts, "user_name", "cnt", 3, "desc")
    assert sorted((r["ip"], r["rnk"]) for r in ranked.collect()) == [("ip1", 1), ("ip2", 2), ("ip3", 3), ("ip4", 3)]


def test_salted_count_equals_plain_count(log):
    plain = dict(log.groupBy("user_name").count().collect())
    for buckets in (1, 3, 16):
        salted = L.merge_counts(L.salted_count(log, "user_name", ["ann"], buckets, ["log_id"]), key="user_name")
        assert dict(salted.collect()) == plain


def test_hot_keys_are_exact(log):
    hot = {r["user_name"]: r["share_estimate"] for r in L.hot_keys(log, "user_name", 0.1).collect()}
    assert set(hot) == {"ann", "bob"} and abs(hot["ann"] - 14 / 19) < 1e-12


def test_profile_conflicts(profiles):
    got = L.profile_conflicts(profiles).collect()
    assert [(r["user_name"], r["lines"], r["provinces"], r["latest_province"]) for r in got] == [("bob", 2, ["hebei", "hunan"], "hunan")]
