"""Activity-log and profile operators.

An activity line is ``user_name<TAB>action<TAB>ip``; fields are cut at every
single whitespace character (``functions.whitespace_fields``), so a doubled
separator yields an empty field and shifts the rest.  A collector may deliver
a line twice; copies share ``log_id`` and are identical rows.

Because copies are identical, any row-level filter commutes with removing
copies.  ``log_reading`` therefore takes an optional ``where`` predicate and
applies it *before* the de-duplicating shuffle, so only the rows a job needs
are shuffled on ``log_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import has_fields, leading_fields
from tallyframe.operators.running import running_totals
from tallyframe.session import scratch_dir
from tallyframe.sources.ordered import read_parts, write_range_sorted

LOGIN = "login"
NEW_TWEET = "new_tweet"
LATE_AFTER_SECONDS = 2 * 3600


def parse_log_lines(raw: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields_ok``, ``extra_fields``, ``user_name``, ``action`` and ``ip`` parsed from ``line``.

    ``fields_ok`` says the line has at least three fields and ``extra_fields``
    more than three; the three fields are read with anchored matches (no
    array is built), exactly as written.  No rows are removed and copies are
    not collapsed.
    """
    pieces = leading_fields(F.col(line), 3)
    return raw.withColumn("_pieces", pieces).select(
        *raw.columns,
        has_fields(F.col(line), 3).alias("fields_ok"),
        has_fields(F.col(line), 4).alias("extra_fields"),
        F.get("_pieces", 0).alias("user_name"),
        F.get("_pieces", 1).alias("action"),
        F.get("_pieces", 2).alias("ip"),
    )


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep each delivered row once.

    Copies of a line are identical rows, so removing duplicate rows of the
    projected columns (which include ``log_id``) keeps one row per ``log_id``;
    it is a hash aggregate on grouping keys only, and filters on any of the
    columns are pushed below it.
    """
    return df.distinct()


def log_reading(raw: DataFrame, where: Column | None = None, columns: list[str] | None = None) -> DataFrame:
    """The parsed log: one row per ``log_id`` whose line has at least three fields.

    ``where`` (on the parsed columns) and the ``columns`` projection are applied
    before copies are removed, which shrinks the shuffle on ``log_id``.
    """
    cols = columns or ["log_id", "user_name", "action", "ip", "logged_at", "received_at"]
    if "log_id" not in cols:
        cols = ["log_id", *cols]
    parsed = parse_log_lines(raw).filter(F.col("fields_ok"))
    if where is not None:
        parsed = parsed.filter(where)
    return drop_copies(parsed.select(*cols))


def quarantine_reason(line: Column) -> Column:
    """Why a line has fewer than three fields."""
    n = F.size(leading_fields(line, 2))
    return F.when(line == "", F.lit("empty line")).otherwise(F.concat(F.lit("fields: "), n.cast("string")))


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Lines set aside by ``log_reading``: ``log_id, line, reason`` (one row per ``log_id``)."""
    short = raw.filter(~has_fields(F.col("line"), 3))
    return drop_copies(short.select("log_id", "line", quarantine_reason(F.col("line")).alias("reason")))


def malformed_line_offsets(raw: DataFrame) -> DataFrame:
    """``source_file, log_id, offset, bytes, line`` of every line with fewer than three fields.

    A file is its lines in ``log_id`` order, each ending in one newline byte;
    ``offset`` is where the line starts.  The lengths of all lines are written
    in that order, and a long file fills several part files, which are summed
    by themselves.
    """
    line = F.when(~has_fields(F.col("line"), 3), F.col("line"))
    lines = drop_copies(raw.select("source_file", "log_id", F.octet_length("line").alias("bytes"), line.alias("line")))
    path = scratch_dir(raw.sparkSession, "line_lengths")
    write_range_sorted(lines, path, ["source_file", "log_id"])
    placed = running_totals(read_parts(raw.sparkSession, path), ["source_file"], "part", "row_in_part", {"offset": F.col("bytes") + 1})
    return placed.filter(F.col("line").isNotNull()).select("source_file", "log_id", "offset", F.col("bytes").cast("long").alias("bytes"), "line")


def filter_actions(df: DataFrame, actions: list[str] | str) -> DataFrame:
    """Rows whose action equals one of ``actions`` exactly (case-sensitive)."""
    actions = [actions] if isinstance(actions, str) else list(actions)
    return df.filter(F.col("action").isin(actions))


def drop_malformed(df: DataFrame, fields_col: str | None = None, arity: int | None = None, non_empty=()) -> DataFrame:
    """Drop rows with the wrong field count or an empty required column."""
    cond = F.lit(True)
    if arity is not None and fields_col is not None:
        cond = cond & (F.size(fields_col) == arity)
    for c in non_empty:
        cond = cond & (F.col(c) != "")
    return df.filter(cond)


def distinct_users(log: DataFrame) -> DataFrame:
    """Every distinct ``user_name`` over all actions."""
    return log.select("user_name").distinct()


def logins_per_user(log: DataFrame) -> DataFrame:
    """``user_name, cnt``: exact ``login`` rows per user; users without logins are absent."""
    return filter_actions(log, LOGIN).groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))


def logins_per_user_ip(log: DataFrame) -> DataFrame:
    """``user_name, ip, cnt``: exact ``login`` rows per (user, address) pair."""
    return filter_actions(log, LOGIN).groupBy("user_name", "ip").agg(F.count(F.lit(1)).alias("cnt"))


def ip_action_counts(log: DataFrame) -> DataFrame:
    """``ip, logins, tweets`` for every address, including addresses with neither action."""
    return log.groupBy("ip").agg(
        F.count_if(F.col("action") == LOGIN).alias("logins"),
        F.count_if(F.col("action") == NEW_TWEET).alias("tweets"),
    )


def active_ip_action_counts(log: DataFrame) -> DataFrame:
    """``ip_action_counts`` over rows with a non-empty user and one of the two actions."""
    kept = filter_actions(drop_malformed(log, non_empty=["user_name"]), [LOGIN, NEW_TWEET])
    return ip_action_counts(kept)


def salted_count(df: DataFrame, key: str, hot_keys: list, buckets: int, salt_from: list[str]) -> DataFrame:
    """Count rows per ``key`` with listed hot keys spread over ``buckets`` partial groups.

    The bucket is ``pmod(xxhash64(salt_from...), buckets)``, a pure function of
    the row, so a retried task reproduces the same partial counts.  The first
    aggregation yields ``key, salt, cnt``; ``merge_counts`` finishes it.
    """
    if buckets < 1:
        raise ValueError("buckets must be positive")
    salt = F.lit(0)
    if hot_keys and buckets > 1:
        salt = F.when(
            F.col(key).isin(list(hot_keys)), F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(buckets))
        ).otherwise(F.lit(0))
    return df.groupBy(key, salt.cast("int").alias("salt")).agg(F.count(F.lit(1)).alias("cnt"))


def merge_counts(partials: DataFrame, key: str = "word", cnt: str = "cnt") -> DataFrame:
    """Sum partial counts per key."""
    return partials.groupBy(key).agg(F.sum(cnt).cast("long").alias("cnt"))


def hot_keys(df: DataFrame, key: str, threshold: float = 0.01) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows: ``key, share_estimate``.

    Exact: one partial-then-final count per key, divided by the row total
    computed once as a scalar subquery, so there is no sampling error at all.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).alias("_total")).scalar()
    return (
        counts.withColumn("share_estimate", F.col("_n") / total)
        .filter(F.col("share_estimate") >= threshold)
        .select(key, "share_estimate")
    )


def sampled_hot_keys(df: DataFrame, key: str, threshold: float = 0.01, fraction: float = 0.02, seed: int = 17) -> list:
    """Keys that hold about ``threshold`` of the rows or more, judged on a row sample.

    Used only to choose which keys to spread; a wrong guess changes the speed,
    never the counts.  At most about ``1 / threshold`` keys can qualify, so the
    returned list is small however large the data is.
    """
    sample = df.select(key).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = sample.agg(F.count(F.lit(1)).alias("_t")).scalar()
    hot = counts.filter(F.col("_n") >= total * threshold)
    return [r[0] for r in hot.select(key).limit(int(2 / threshold) + 1).collect()]


def late_lines(raw: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows that arrived more than ``after_seconds`` after they were logged."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("logged_at")
    late = raw.filter(F.col("logged_at").isNotNull() & (delay_us > after_seconds * 1_000_000))
    return drop_copies(
        late.select(
            "log_id",
            "source_file",
            "logged_at",
            "received_at",
            F.expr("(unix_micros(received_at) - unix_micros(logged_at)) div 1000000").alias("delay_seconds"),
        )
    )


def redelivery_delays(raw: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """``source_file, copies, median_delay, p99_delay, max_delay``: how long after their line its copies arrived.

    ``redeliveries`` holds one row per copy (delivery_id, log_id,
    redelivered_at); those of unknown lines are left out.  Delays are whole
    seconds, rounded up.  Percentiles are exact and come from the number of
    copies per delay, so a file's copies are never gathered.
    """
    originals = raw.select("log_id", "source_file", "received_at")
    # A line stands in the log once for each delivery, so a copy finds it several times.
    copies = redeliveries.select("delivery_id", "log_id", "redelivered_at").join(originals, "log_id").distinct()
    seconds = F.ceil((F.unix_micros("redelivered_at") - F.unix_micros("received_at")) / F.lit(1_000_000).cast("decimal(20,0)")).cast("long")
    delays = copies.groupBy("source_file", seconds.alias("delay")).agg(F.count(F.lit(1)).alias("cnt"))
    in_file = Window.partitionBy("source_file")
    up_to_here = F.sum("cnt").over(in_file.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shares = delays.withColumns({"reached": up_to_here, "copies": F.sum("cnt").over(in_file)})
    at_least = lambda percent: F.min(F.when(F.col("reached") * 100 >= F.col("copies") * percent, F.col("delay")))
    return shares.groupBy("source_file").agg(
        F.max("copies").alias("copies"), at_least(50).alias("median_delay"), at_least(99).alias("p99_delay"), F.max("delay").alias("max_delay")
    )


def log_quality_report(raw: DataFrame) -> DataFrame:
    """Per ``source_file``: rows, copies and counts of each kind of malformed or suspicious line."""
    parsed = parse_log_lines(raw)
    ok = F.col("fields_ok")
    delay_us = F.unix_micros("received_at") - F.unix_micros("logged_at")
    flags = parsed.select(
        "log_id",
        "source_file",
        (F.col("line") == "").alias("empty_line"),
        ((F.col("line") != "") & ~ok).alias("short_line"),
        (ok & (F.col("user_name") == "")).alias("empty_user"),
        (ok & (F.col("action") != F.lower("action"))).alias("off_case_action"),
        F.col("extra_fields"),
        (F.col("logged_at").isNotNull() & (delay_us > LATE_AFTER_SECONDS * 1_000_000)).alias("late"),
        F.col("logged_at").isNull().alias("no_logged_at"),
    )
    # One pass: group by (file, log_id) counts the copies and collapses them;
    # copies are identical, so any row's flags stand for the group.
    per_id = flags.groupBy("source_file", "log_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.first(c).alias(c) for c in _QUALITY_FLAGS],
    )
    return per_id.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("copies"),
        F.count_if("empty_line").alias("empty_lines"),
        F.count_if("short_line").alias("short_lines"),
        F.count_if("empty_user").alias("empty_user"),
        F.count_if("off_case_action").alias("off_case_action"),
        F.count_if("extra_fields").alias("extra_fields"),
        F.count_if("late").alias("late"),
        F.count_if("no_logged_at").alias("no_logged_at"),
    )


_QUALITY_FLAGS = ["empty_line", "short_line", "empty_user", "off_case_action", "extra_fields", "late", "no_logged_at"]


# --- profiles -------------------------------------------------------------


def valid_profiles(profiles_raw: DataFrame) -> DataFrame:
    """Profile lines with at least three fields: ``line_no, user_name, gender, province``."""
    pieces = profiles_raw.filter(has_fields(F.col("line"), 3)).withColumn("_pieces", leading_fields(F.col("line"), 3))
    return pieces.select(
        "line_no",
        F.get("_pieces", 0).alias("user_name"),
        F.get("_pieces", 1).alias("gender"),
        F.get("_pieces", 2).alias("province"),
    )


def latest_profiles(valid: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Per user, the valid profile line with the largest ``order_by``: the lookup table."""
    latest = valid.groupBy("user_name").agg(
        F.max_by(F.struct("gender", "province", order_by), F.col(order_by)).alias("_p")
    )
    return latest.select("user_name", "_p.gender", "_p.province", F.col(f"_p.{order_by}").alias(order_by))


def profile_conflicts(valid: DataFrame) -> DataFrame:
    """Users whose valid lines disagree on (gender, province).

    The distinct provinces of one user form a small set, so ``collect_set`` is
    bounded by the user's own distinct profile values, not by the data size.
    """
    per_user = valid.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("gender", "province").alias("_pairs"),
        F.sort_array(F.collect_set("province")).alias("provinces"),
        F.max_by("province", "line_no").alias("latest_province"),
    )
    return per_user.filter(F.col("_pairs") >= 2).select("user_name", "lines", "provinces", "latest_province")


def user_activity_report(log: DataFrame, latest: DataFrame) -> DataFrame:
    """Per user: logins, tweets, other actions, distinct addresses, first/last arrival, province.

    Distinct addresses are counted exactly with a two-level aggregation
    (user, ip) then user, so a hot user never holds a set of addresses in memory.
    """
    per_pair = log.groupBy("user_name", "ip").agg(
        F.count_if(F.col("action") == LOGIN).alias("_l"),
        F.count_if(F.col("action") == NEW_TWEET).alias("_t"),
        F.count(F.lit(1)).alias("_n"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    per_user = per_pair.groupBy("user_name").agg(
        F.sum("_l").cast("long").alias("logins"),
        F.sum("_t").cast("long").alias("tweets"),
        (F.sum("_n") - F.sum("_l") - F.sum("_t")).cast("long").alias("other_actions"),
        F.count(F.col("ip")).alias("distinct_ips"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )
    return per_user.join(latest.select("user_name", "province"), "user_name", "left")
