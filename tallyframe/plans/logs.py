"""Activity-log jobs over a folder of input tables (``activity_log``, ``user_profiles``).

Each job takes the session and the folder holding the tables and returns its
result as a DataFrame.  Jobs whose output is a file (text, SequenceFile,
ordered part files) write it below the session's checkpoint folder and
return what they read back, so the returned rows are the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import logs as L
from tallyframe.operators.daily import daily_activity, update_daily_activity
from tallyframe.operators.ranking import top_groups_per_group, top_per_group
from tallyframe.operators.sessions import user_sessions as sessions_of
from tallyframe.operators.text import approx_distinct_by
from tallyframe.plans.sqltext import LATEST_PROFILES, LOG_READING, VALID_PROFILES, split_sql
from tallyframe.session import scratch_dir
from tallyframe.sources.files import read_tsv, write_text
from tallyframe.sources.ordered import total_sort
from tallyframe.sources.sequence import read_sequence_file, write_sequence_file
from tallyframe.sources.tables import load_table


def activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "activity_log")


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "user_profiles")


def parse_activity_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed log rows written as a Parquet table, with short lines quarantined beside it."""
    out = out_dir or scratch_dir(spark, "parse_activity_log")
    # Copies are removed once, into a table of delivered lines with their
    # parse; the parsed rows and the quarantine are both cut from that table.
    delivered = L.drop_copies(L.parse_log_lines(activity(spark, tables_dir)).drop("source_file"))
    delivered.write.parquet(f"{out}/delivered")
    table = spark.read.parquet(f"{out}/delivered")
    table.filter(F.col("fields_ok")).select("log_id", "user_name", "action", "ip", "logged_at", "received_at").write.parquet(
        f"{out}/parsed"
    )
    bad = table.filter(~F.col("fields_ok"))
    bad.select("log_id", "line", L.quarantine_reason(F.col("line")).alias("reason")).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/parsed")


def distinct_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct user names, written as plain text (one per line, folder overwritten)."""
    out = out_dir or scratch_dir(spark, "distinct_users")
    log = L.log_reading(activity(spark, tables_dir), columns=["user_name"])
    write_text(L.distinct_users(log), out, mode="overwrite")
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "user_name")


def logins_per_user_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = L.log_reading(activity(spark, tables_dir), where=F.col("action") == L.LOGIN, columns=["user_name", "action"])
    return L.logins_per_user(log)


def logins_per_user(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Login counts per user; also written as a (cnt int, user_name text) SequenceFile for ranking."""
    out = out_dir or scratch_dir(spark, "logins_per_user")
    counts = logins_per_user_frame(spark, tables_dir)
    write_sequence_file(counts, out, key="cnt", value="user_name", key_type="int", value_type="string")
    return read_sequence_file(spark, out, "cnt", "user_name", "int", "string").select(
        "user_name", F.col("cnt").cast("long").alias("cnt")
    )


def users_by_logins(spark: SparkSession, tables_dir: str, files: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Users ranked by logins (desc, then name): reads the counts SequenceFile, writes range-ordered files."""
    out = out_dir or scratch_dir(spark, "users_by_logins")
    write_sequence_file(logins_per_user_frame(spark, tables_dir), f"{out}/counts", "cnt", "user_name", "int", "string")
    counts = read_sequence_file(spark, f"{out}/counts", "cnt", "user_name", "int", "string")
    ranked = total_sort(counts, f"{out}/ranked", [F.col("cnt").desc(), F.col("user_name").asc()], files)
    return ranked.select("position", "user_name", F.col("cnt").cast("long").alias("cnt"))


def logins_per_user_ip_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = L.log_reading(activity(spark, tables_dir), where=F.col("action") == L.LOGIN, columns=["user_name", "action", "ip"])
    return L.logins_per_user_ip(log)


def logins_per_user_ip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Login counts per (user, ip); written as tab-separated text for the top-N jobs."""
    out = out_dir or scratch_dir(spark, "logins_per_user_ip")
    write_text(logins_per_user_ip_frame(spark, tables_dir), out, cols=["user_name", "ip", "cnt"])
    return read_tsv(spark, out, "user_name string, ip string, cnt long")


def ip_login_tweet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins and new tweets for every address, including addresses with neither."""
    log = L.log_reading(activity(spark, tables_dir), columns=["ip", "action"])
    return L.ip_action_counts(log)


def active_ip_login_tweet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins and new tweets per address over non-empty users and the two actions only."""
    where = (F.col("user_name") != "") & F.col("action").isin(L.LOGIN, L.NEW_TWEET)
    log = L.log_reading(activity(spark, tables_dir), where=where, columns=["user_name", "ip", "action"])
    return L.active_ip_action_counts(log)


def ip_activity_order(spark: SparkSession, tables_dir: str, files: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Addresses ordered by logins, tweets, ip: reads the per-address text, writes ordered files."""
    out = out_dir or scratch_dir(spark, "ip_activity_order")
    write_text(ip_login_tweet_counts(spark, tables_dir), f"{out}/counts", cols=["ip", "logins", "tweets"])
    counts = read_tsv(spark, f"{out}/counts", "ip string, logins long, tweets long")
    ranked = total_sort(counts, f"{out}/ordered", ["logins", "tweets", "ip"], files)
    return ranked.select("position", "ip", "logins", "tweets")


def top_ips_per_user(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per user, addresses holding the ``n`` largest distinct login counts (ties kept)."""
    ranked = top_per_group(logins_per_user_ip_frame(spark, tables_dir), "user_name", "cnt", n, "desc")
    return ranked.select("user_name", "ip", "cnt", "rnk")


def bottom_ips_per_user(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per user, addresses holding the ``n`` smallest distinct login counts (ties kept)."""
    ranked = top_per_group(logins_per_user_ip_frame(spark, tables_dir), "user_name", "cnt", n, "asc")
    return ranked.select("user_name", "ip", "cnt", "rnk")


def top_ip_groups_per_user(spark: SparkSession, tables_dir: str, n: int = 3, out_dir: str | None = None) -> DataFrame:
    """Per user the ``n`` largest login counts, each with its sorted tied addresses.

    Also writes both text forms: ``user<TAB>ip1---ip2`` and the grouped-key
    variant ``user<TAB>ip1---user<TAB>ip2``.
    """
    out = out_dir or scratch_dir(spark, "top_ip_groups_per_user")
    groups = top_groups_per_group(logins_per_user_ip_frame(spark, tables_dir), "user_name", "cnt", "ip", n, "desc", "ips")
    groups.select("user_name", "cnt", "rnk", "ips").write.parquet(f"{out}/table")
    groups = spark.read.parquet(f"{out}/table")
    write_text(groups.select(F.concat("user_name", F.lit("\t"), F.array_join("ips", "---")).alias("value")), f"{out}/groups")
    keyed = F.array_join(F.transform("ips", lambda ip: F.concat(F.col("user_name"), F.lit("\t"), ip)), "---")
    write_text(groups.select(keyed.alias("value")), f"{out}/grouped_keys")
    return groups


def hot_user_detection(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """User names holding at least ``threshold`` of the log reading's rows (exact shares)."""
    log = L.log_reading(activity(spark, tables_dir), columns=["user_name"])
    return L.hot_keys(log, "user_name", threshold)


def approx_distinct_users_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per address from mergeable HyperLogLog sketches."""
    log = L.log_reading(activity(spark, tables_dir), columns=["ip", "user_name"])
    return approx_distinct_by(log, "ip", "user_name").withColumnRenamed("estimate", "users_estimate")


def latest_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid profile line per user: the lookup table of the joins."""
    return L.latest_profiles(L.valid_profiles(profiles(spark, tables_dir)))


def profile_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose valid profile lines disagree on gender or province."""
    return L.profile_conflicts(L.valid_profiles(profiles(spark, tables_dir)))


def user_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity summary with the province of the newest profile."""
    log = L.log_reading(activity(spark, tables_dir), columns=["user_name", "action", "ip", "received_at"])
    latest = L.latest_profiles(L.valid_profiles(profiles(spark, tables_dir)))
    return L.user_activity_report(log, latest).select(
        "user_name", "logins", "tweets", "other_actions", "distinct_ips", "first_received", "last_received", "province"
    )


def log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: delivered rows, redeliveries and malformed or suspicious lines."""
    return L.log_quality_report(activity(spark, tables_dir))


def late_activity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that arrived more than two hours after they were logged."""
    return L.late_lines(activity(spark, tables_dir))


def salted_user_activity_counts(
    spark: SparkSession, tables_dir: str, hot_users: list[str] | None = None, buckets: int = 16
) -> DataFrame:
    """Rows per user with hot users spread over ``buckets`` partial counts, then merged.

    Without ``hot_users`` the hot handles are picked from a row sample.
    """
    log = L.log_reading(activity(spark, tables_dir), columns=["user_name"])
    hot = L.sampled_hot_keys(log, "user_name") if hot_users is None else hot_users
    partial = L.salted_count(log, "user_name", hot, buckets, ["log_id"])
    return L.merge_counts(partial, key="user_name")


def malformed_line_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File and byte offset of each malformed line, to look it up and mend it in place."""
    return L.malformed_line_offsets(activity(spark, tables_dir))


def log_copy_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, how late its redelivered copies came: how long a stream must remember line ids."""
    return L.redelivery_delays(activity(spark, tables_dir), load_table(spark, tables_dir, "log_redeliveries"))


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's activity cut into sessions wherever more than ``gap_minutes`` pass without any."""
    log = L.log_reading(activity(spark, tables_dir), where=F.col("logged_at").isNotNull(), columns=["user_name", "action", "ip", "logged_at"])
    return sessions_of(log, gap_minutes * 60)


def daily_activity_update(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Actions, users and new users per day, brought up to date with one run per arrival date, in date order.

    ``store`` keeps the state between calls; a later call with a longer log adds to it.
    """
    store = store or scratch_dir(spark, "daily_activity")
    log = L.log_reading(activity(spark, tables_dir), columns=["user_name", "action", "logged_at", "received_at"])
    dates = activity(spark, tables_dir).select(F.to_date("received_at").alias("day")).distinct().collect()
    for (day,) in sorted(dates):
        update_daily_activity(log, day, store)
    return daily_activity(spark, store)


# --- reference SQL (DuckDB) of what the jobs above return ---------------------


PARSE_ACTIVITY_LOG_SQL = f"WITH {LOG_READING} SELECT * FROM log_reading"
DISTINCT_USERS_SQL = f"WITH {LOG_READING} SELECT DISTINCT user_name FROM log_reading"
LOGINS_PER_USER_SQL = f"""WITH {LOG_READING}
SELECT user_name, count(*)::BIGINT AS cnt FROM log_reading WHERE action = 'login' GROUP BY user_name"""
USERS_BY_LOGINS_SQL = f"""WITH {LOG_READING}, c AS (
  SELECT user_name, count(*)::BIGINT AS cnt FROM log_reading WHERE action = 'login' GROUP BY user_name)
SELECT row_number() OVER (ORDER BY cnt DESC, user_name)::BIGINT AS position, user_name, cnt FROM c"""
LOGINS_PER_USER_IP_SQL = f"""WITH {LOG_READING}
SELECT user_name, ip, count(*)::BIGINT AS cnt FROM log_reading WHERE action = 'login' GROUP BY user_name, ip"""
_IP_COUNTS = """SELECT ip, count(*) FILTER (WHERE action = 'login')::BIGINT AS logins,
       count(*) FILTER (WHERE action = 'new_tweet')::BIGINT AS tweets
FROM log_reading GROUP BY ip"""
IP_LOGIN_TWEET_COUNTS_SQL = f"WITH {LOG_READING} {_IP_COUNTS}"
ACTIVE_IP_LOGIN_TWEET_COUNTS_SQL = f"""WITH {LOG_READING}
SELECT ip, count(*) FILTER (WHERE action = 'login')::BIGINT AS logins,
       count(*) FILTER (WHERE action = 'new_tweet')::BIGINT AS tweets
FROM log_reading WHERE user_name <> '' AND action IN ('login', 'new_tweet') GROUP BY ip"""
IP_ACTIVITY_ORDER_SQL = f"""WITH {LOG_READING}, c AS ({_IP_COUNTS})
SELECT row_number() OVER (ORDER BY logins, tweets, ip)::BIGINT AS position, ip, logins, tweets FROM c"""


def _ranked_ips_sql(order: str) -> str:
    return f"""WITH {LOG_READING}, c AS (
  SELECT user_name, ip, count(*)::BIGINT AS cnt FROM log_reading WHERE action = 'login' GROUP BY user_name, ip),
r AS (SELECT *, dense_rank() OVER (PARTITION BY user_name ORDER BY cnt {order})::INT AS rnk FROM c)
SELECT user_name, ip, cnt, rnk FROM r WHERE rnk <= 3"""


TOP_IPS_PER_USER_SQL = _ranked_ips_sql("DESC")
BOTTOM_IPS_PER_USER_SQL = _ranked_ips_sql("ASC")
TOP_IP_GROUPS_PER_USER_SQL = f"""WITH r AS ({TOP_IPS_PER_USER_SQL})
SELECT user_name, cnt, rnk, list(ip ORDER BY ip) AS ips FROM r GROUP BY user_name, cnt, rnk"""
HOT_USER_DETECTION_SQL = f"""WITH {LOG_READING}, c AS (SELECT user_name, count(*) AS n FROM log_reading GROUP BY user_name)
SELECT user_name, n / (SELECT count(*) FROM log_reading) AS share_estimate FROM c
WHERE n / (SELECT count(*) FROM log_reading) >= 0.01"""
LATEST_USER_PROFILES_SQL = f"WITH {VALID_PROFILES}, {LATEST_PROFILES} SELECT user_name, gender, province, line_no FROM latest_profiles"
PROFILE_CONFLICTS_SQL = f"""WITH {VALID_PROFILES}
SELECT user_name, count(*)::BIGINT AS lines, list(DISTINCT province ORDER BY province) AS provinces,
       arg_max(province, line_no) AS latest_province
FROM valid_profiles GROUP BY user_name HAVING count(DISTINCT (gender, province)) >= 2"""
USER_ACTIVITY_REPORT_SQL = f"""WITH {LOG_READING}, {VALID_PROFILES}, {LATEST_PROFILES}
SELECT l.user_name,
       count(*) FILTER (WHERE action = 'login')::BIGINT AS logins,
       count(*) FILTER (WHERE action = 'new_tweet')::BIGINT AS tweets,
       count(*) FILTER (WHERE action NOT IN ('login', 'new_tweet'))::BIGINT AS other_actions,
       count(DISTINCT ip)::BIGINT AS distinct_ips,
       min(received_at) AS first_received, max(received_at) AS last_received,
       any_value(p.province) AS province
FROM log_reading l LEFT JOIN latest_profiles p ON l.user_name = p.user_name
GROUP BY l.user_name"""
LATE_ACTIVITY_LINES_SQL = """SELECT DISTINCT log_id, source_file, logged_at, received_at,
       ((epoch_us(received_at) - epoch_us(logged_at)) // 1000000)::BIGINT AS delay_seconds
FROM activity_log
WHERE logged_at IS NOT NULL AND epoch_us(received_at) - epoch_us(logged_at) > 7200000000"""
SALTED_USER_ACTIVITY_COUNTS_SQL = f"WITH {LOG_READING} SELECT user_name, count(*)::BIGINT AS cnt FROM log_reading GROUP BY user_name"
LOG_QUALITY_REPORT_SQL = f"""WITH rc AS (SELECT source_file, count(*)::BIGINT AS rows FROM activity_log GROUP BY source_file),
x AS (SELECT *, {split_sql('line')} AS f
      FROM (SELECT DISTINCT log_id, source_file, line, logged_at, received_at FROM activity_log))
SELECT x.source_file, any_value(rc.rows) AS rows, (any_value(rc.rows) - count(*))::BIGINT AS copies,
       count(*) FILTER (WHERE line = '')::BIGINT AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND len(f) < 3)::BIGINT AS short_lines,
       count(*) FILTER (WHERE len(f) >= 3 AND f[1] = '')::BIGINT AS empty_user,
       count(*) FILTER (WHERE len(f) >= 3 AND f[2] <> lower(f[2]))::BIGINT AS off_case_action,
       count(*) FILTER (WHERE len(f) > 3)::BIGINT AS extra_fields,
       count(*) FILTER (WHERE logged_at IS NOT NULL AND epoch_us(received_at) - epoch_us(logged_at) > 7200000000)::BIGINT AS late,
       count(*) FILTER (WHERE logged_at IS NULL)::BIGINT AS no_logged_at
FROM x JOIN rc USING (source_file) GROUP BY x.source_file"""
USER_SESSIONS_SQL = f"""WITH {LOG_READING},
r AS (SELECT *, lag(logged_at) OVER (PARTITION BY user_name ORDER BY logged_at) AS before FROM log_reading WHERE logged_at IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR logged_at - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
      OVER (PARTITION BY user_name ORDER BY logged_at) AS session FROM r)
SELECT user_name, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*)::BIGINT AS actions,
       count(*) FILTER (WHERE action = 'login')::BIGINT AS logins, count(DISTINCT ip)::BIGINT AS ips
FROM s GROUP BY user_name, session"""
DAILY_ACTIVITY_UPDATE_SQL = f"""WITH {LOG_READING},
r AS (SELECT user_name, action, logged_at::DATE AS day, min(logged_at::DATE) OVER (PARTITION BY user_name) AS first_day
      FROM log_reading WHERE logged_at IS NOT NULL)
SELECT day, count(*)::BIGINT AS actions, count(*) FILTER (WHERE action = 'login')::BIGINT AS logins,
       count(*) FILTER (WHERE action = 'new_tweet')::BIGINT AS tweets, count(DISTINCT user_name)::BIGINT AS users,
       count(DISTINCT user_name) FILTER (WHERE first_day = day)::BIGINT AS new_users
FROM r GROUP BY day"""
MALFORMED_LINE_OFFSETS_SQL = f"""WITH l AS (SELECT DISTINCT source_file, log_id, line, strlen(line)::BIGINT AS bytes FROM activity_log),
o AS (SELECT *, coalesce(sum(bytes + 1) OVER (PARTITION BY source_file ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS "offset" FROM l)
SELECT source_file, log_id, "offset", bytes, line FROM o WHERE len({split_sql('line')}) < 3"""
LOG_COPY_DELAY_SQL = """WITH o AS (SELECT DISTINCT log_id, source_file, received_at FROM activity_log),
d AS (SELECT source_file, ceil((epoch_us(redelivered_at) - epoch_us(received_at)) / 1000000.0)::BIGINT AS delay FROM log_redeliveries JOIN o USING (log_id))
SELECT source_file, count(*)::BIGINT AS copies, quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.99) AS p99_delay, max(delay) AS max_delay
FROM d GROUP BY source_file"""
