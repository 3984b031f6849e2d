"""Join jobs: activity rows with profiles, and the three-input keyed join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import joins as J
from tallyframe.operators import logs as L
from tallyframe.plans.sqltext import LATEST_PROFILES, LOG_READING, VALID_PROFILES
from tallyframe.session import scratch_dir
from tallyframe.sources.files import read_lines, write_text
from tallyframe.sources.tables import load_table

LOG_COLUMNS = ["log_id", "user_name", "action", "ip"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.log_reading(load_table(spark, tables_dir, "activity_log"), columns=LOG_COLUMNS)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.valid_profiles(load_table(spark, tables_dir, "user_profiles"))


def reduce_side_join(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every log row paired with every valid profile line of its user (repartition join).

    The join runs once into a Parquet table; the tab-separated text
    ``user_name, action, ip, gender, province`` is written from that table.
    """
    out = out_dir or scratch_dir(spark, "reduce_side_join")
    joined = J.shuffle_join(_log(spark, tables_dir), _valid(spark, tables_dir), "user_name").select(
        "log_id", "line_no", "user_name", "action", "ip", "gender", "province"
    )
    joined.write.parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_text(stored, f"{out}/text", cols=["user_name", "action", "ip", "gender", "province"])
    return stored


def map_side_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log row with its user's newest profile; Spark broadcasts the profile table when it fits."""
    latest = L.latest_profiles(_valid(spark, tables_dir)).select("user_name", "gender", "province")
    return J.lookup_join(_log(spark, tables_dir), latest, "user_name").select(
        "log_id", "user_name", "action", "ip", "gender", "province"
    )


def province_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows counted by the province of the user's newest profile."""
    return J.activity_by_province(_log(spark, tables_dir), _valid(spark, tables_dir))


def province_activity_with_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``province_activity`` plus one count per valid profile line of the province."""
    counts = J.activity_by_province(_log(spark, tables_dir), _valid(spark, tables_dir), count_profiles=True)
    return counts.filter(F.col("cnt") > 0)


def semi_join_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log rows of users with a valid profile, each once.

    The first step writes the distinct profile user names as text; the second
    reads that key set back and semi-joins the log against it.
    """
    out = out_dir or scratch_dir(spark, "semi_join_logs")
    write_text(_valid(spark, tables_dir).select("user_name").distinct(), f"{out}/keys")
    keys = read_lines(spark, f"{out}/keys").select(F.col("line").alias("user_name"))
    return J.semi_join(_log(spark, tables_dir), keys, "user_name").select(*LOG_COLUMNS)


def semi_reduced_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduce-side join with the log first cut down to users that have a profile."""
    return J.semi_reduced_join(_log(spark, tables_dir), _valid(spark, tables_dir), "user_name").select(
        "log_id", "line_no", "user_name", "action", "ip", "gender", "province"
    )


def _inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = load_table(spark, tables_dir, "join_inputs")
    return {name: t.filter(F.col("input_name") == name).select("join_key", "payload") for name in ("a", "b", "c")}


def multi_join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys present in all three inputs, one row per combination of their rows."""
    return J.multi_join_inner(_inputs(spark, tables_dir), "join_key", "payload", J.SPLIT_ROWS).select(
        "join_key", "a_payload", "b_payload", "c_payload"
    )


def multi_join_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys present in any input; an absent input is a NULL struct, a NULL payload stays inside it."""
    return J.multi_join_outer(_inputs(spark, tables_dir), "join_key", "payload").select("join_key", "a", "b", "c")


def multi_join_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each key, the rows of the last input (a < b < c) that holds it."""
    return J.multi_join_override(_inputs(spark, tables_dir), "join_key", "payload")


# --- reference SQL (DuckDB) of what the jobs above return ---------------------


REDUCE_SIDE_JOIN_SQL = f"""WITH {LOG_READING}, {VALID_PROFILES}
SELECT l.log_id, p.line_no, l.user_name, l.action, l.ip, p.gender, p.province
FROM log_reading l JOIN valid_profiles p ON l.user_name = p.user_name"""
SEMI_REDUCED_JOIN_SQL = REDUCE_SIDE_JOIN_SQL
MAP_SIDE_JOIN_SQL = f"""WITH {LOG_READING}, {VALID_PROFILES}, {LATEST_PROFILES}
SELECT l.log_id, l.user_name, l.action, l.ip, p.gender, p.province
FROM log_reading l JOIN latest_profiles p ON l.user_name = p.user_name"""
PROVINCE_ACTIVITY_SQL = f"""WITH m AS ({MAP_SIDE_JOIN_SQL})
SELECT province, count(*)::BIGINT AS cnt FROM m GROUP BY province"""
PROVINCE_ACTIVITY_WITH_PROFILE_LINES_SQL = f"""WITH m AS ({MAP_SIDE_JOIN_SQL}), {VALID_PROFILES}
SELECT province, count(*)::BIGINT AS cnt
FROM (SELECT province FROM m UNION ALL SELECT province FROM valid_profiles) GROUP BY province"""
SEMI_JOIN_LOGS_SQL = f"""WITH {LOG_READING}, {VALID_PROFILES}
SELECT log_id, user_name, action, ip FROM log_reading
WHERE user_name IN (SELECT user_name FROM valid_profiles)"""
MULTI_JOIN_INNER_SQL = """SELECT a.join_key, a.payload AS a_payload, b.payload AS b_payload, c.payload AS c_payload
FROM (SELECT * FROM join_inputs WHERE input_name = 'a') a
JOIN (SELECT * FROM join_inputs WHERE input_name = 'b') b ON a.join_key = b.join_key
JOIN (SELECT * FROM join_inputs WHERE input_name = 'c') c ON a.join_key = c.join_key"""
MULTI_JOIN_OVERRIDE_SQL = """WITH w AS (SELECT join_key, max(input_name) AS input_name FROM join_inputs GROUP BY join_key)
SELECT j.join_key, j.input_name, j.payload FROM join_inputs j JOIN w USING (join_key, input_name)"""
MULTI_JOIN_OUTER_SQL = """WITH k AS (SELECT DISTINCT join_key FROM join_inputs),
a AS (SELECT join_key, {'payload': payload} AS a FROM join_inputs WHERE input_name = 'a'),
b AS (SELECT join_key, {'payload': payload} AS b FROM join_inputs WHERE input_name = 'b'),
c AS (SELECT join_key, {'payload': payload} AS c FROM join_inputs WHERE input_name = 'c')
SELECT k.join_key, a.a, b.b, c.c FROM k LEFT JOIN a USING (join_key) LEFT JOIN b USING (join_key) LEFT JOIN c USING (join_key)"""
