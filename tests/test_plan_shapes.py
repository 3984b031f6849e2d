"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from tallyframe.plans import joins, logs, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def no_aqe(spark):
    # The initial plan without runtime re-planning shows the static choices.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_lookup_join_broadcasts_the_sized_profile_table(no_aqe, sf001):
    p = plan(joins.map_side_join(no_aqe, sf001))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_lookup_join_falls_back_to_a_shuffle_join(no_aqe, sf001):
    no_aqe.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(joins.map_side_join(no_aqe, sf001))
    finally:
        no_aqe.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in p and "BroadcastHashJoin" not in p


def test_top_n_limits_groups_before_the_shuffle(no_aqe, sf001):
    p = plan(logs.top_ips_per_user(no_aqe, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_copies_are_removed_by_a_hash_aggregate_below_the_filter(no_aqe, sf001):
    p = plan(logs.logins_per_user_ip_frame(no_aqe, sf001))
    assert "SortAggregate" not in p
    scan_side = p.split("Exchange")[-1]
    assert "Filter" in scan_side and "login" in scan_side
    assert "ReadSchema: struct<log_id:bigint,line:string>" in p


def test_word_count_aggregates_before_the_shuffle(no_aqe, sf001):
    p = plan(text.word_count(no_aqe, sf001))
    assert "partial_count" in p and p.count("Exchange") == 1


def test_log_jobs_run_no_python(no_aqe, sf001):
    for df in (logs.ip_login_tweet_counts(no_aqe, sf001), logs.user_activity_report(no_aqe, sf001)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p
