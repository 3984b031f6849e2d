"""Incremental jobs with Structured Streaming.

Sources are folders where Parquet files of the input tables arrive.  Every job
keeps its progress in a checkpoint folder and can be stopped and restarted at
any point:

* appends go through ``foreachBatch`` into ``<table>/batch_id=<n>`` folders
  written in overwrite mode, so a micro-batch replayed after a crash rewrites
  the same folder instead of adding rows twice;
* upserted tables are *upsert logs*: each batch writes the changed keys with
  their new values under its own ``batch_id`` folder, and ``read_upserts``
  resolves the latest value per key.  ``compact_upserts`` folds the log into
  one snapshot for readers that want a plain table;
* counts are *increments*: each batch writes what it adds, and ``read_sums``
  sums them.  ``compact_sums`` folds them into a snapshot, from which
  ``read_sums`` goes on with later batches only.

Redelivered log lines share ``log_id`` and ``received_at``.  Each batch leaves out
the ids already stored for its own arrival dates, so a copy is found however
late it comes, and a first delivery is never dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators import logs as L
from tallyframe.operators import tasklog as T
from tallyframe.sources.tables import SCHEMAS
from tallyframe.functions.text import tokens
from tallyframe.plans.sqltext import LOG_READING

def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``source`` (globs allowed), with the table's schema."""
    r = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(source)


def _run(query_writer, checkpoint: str, available_now: bool, timeout: float | None) -> StreamingQuery:
    w = query_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        if not q.awaitTermination(timeout) and timeout is not None:
            q.stop()
            raise TimeoutError(f"the stream was stopped after {timeout} s with input left; run it again to go on")
        if q.exception():
            raise q.exception()
    return q


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_appends(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows appended by batches under ``path`` (empty with ``schema`` when none yet)."""
    return _read_log(spark, path, schema).drop("batch_id")


def read_upserts(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    """The current table of an upsert log: per key, the row from the latest batch."""
    log = _read_log(spark, path, schema)
    cols = [c for c in log.columns if c not in key and c != "batch_id"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as e:  # no batch written yet
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema + ", batch_id int")
        raise


def compact_upserts(spark: SparkSession, path: str, key: list[str], schema: str, snapshot: str) -> None:
    """Write the current table of an upsert log as one snapshot folder; for tables of increments see ``compact_sums``."""
    read_upserts(spark, path, key, schema).write.mode("overwrite").parquet(snapshot)


# --- jobs -------------------------------------------------------------------------


PARSED_SCHEMA = "log_id long, user_name string, action string, ip string, logged_at timestamp, received_at timestamp"
QUARANTINE_SCHEMA = "log_id long, line string, reason string"


IDS_SCHEMA = "log_id long, received_at timestamp, day date"


LINES_PER_TASK = 250_000
"""Most lines of a batch that one task compares by id, about; larger batches take more tasks."""


def _new_lines(df: DataFrame, out: str, batch_id: int) -> DataFrame:
    """The batch's lines that no other batch has stored, once each; their ids are stored under ``out/ids``."""
    spark = df.sparkSession
    day = F.to_date("received_at").alias("day")
    lines = {r["day"]: r["lines"] for r in df.groupBy(day).agg(F.count(F.lit(1)).alias("lines")).collect()}
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-sum(lines.values()) // LINES_PER_TASK))
    # Dealt out before copies are dropped, or each task would first sort all lines of the files it reads.
    dated = df.repartition(tasks, "log_id").dropDuplicates(["log_id"]).select("*", day)
    stored = _read_log(spark, f"{out}/ids", IDS_SCHEMA).filter(F.col("day").isin(list(lines)) & (F.col("batch_id") != batch_id))
    new = dated.join(stored.select("log_id"), "log_id", "left_anti").persist()
    new.select("log_id", "received_at", "day").write.mode("overwrite").partitionBy("day").parquet(f"{out}/ids/batch_id={batch_id}")
    return new


def stream_parse_activity_log(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None, timeout: float | None = None
) -> StreamingQuery:
    """Ingest arriving activity lines once each: parsed rows to ``out/parsed``, short lines to ``out/quarantine``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        new = _new_lines(df, out, batch_id)
        parsed = L.parse_log_lines(new)
        _write_batch(parsed.filter(F.col("fields_ok")).select(*PARSED_SCHEMA_COLS), f"{out}/parsed", batch_id)
        bad = parsed.filter(~F.col("fields_ok"))
        _write_batch(bad.select("log_id", "line", L.quarantine_reason(F.col("line")).alias("reason")), f"{out}/quarantine", batch_id)
        new.unpersist()

    writer = read_stream(spark, source, "activity_log", files_per_batch).writeStream.foreachBatch(batch)
    return _run(writer, checkpoint, available_now, timeout)


PARSED_SCHEMA_COLS = ["log_id", "user_name", "action", "ip", "logged_at", "received_at"]


def parsed_log_table(spark: SparkSession, out: str) -> DataFrame:
    return read_appends(spark, f"{out}/parsed", PARSED_SCHEMA)


def stream_logins_per_user(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None, timeout: float | None = None
) -> StreamingQuery:
    """Keep login counts per user current: each batch adds the logins of its new lines."""

    def batch(df: DataFrame, batch_id: int) -> None:
        new = _new_lines(df, out, batch_id)
        logins = L.parse_log_lines(new).filter(F.col("fields_ok") & (F.col("action") == L.LOGIN))
        _write_batch(logins.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt")), f"{out}/counts", batch_id)
        new.unpersist()

    return _run(read_stream(spark, source, "activity_log", files_per_batch).writeStream.foreachBatch(batch), checkpoint, available_now, timeout)


def read_sums(spark: SparkSession, path: str, key: list[str], value: str, schema: str, snapshot: str | None = None) -> DataFrame:
    """The current table of per-batch increments: the sum of ``value`` for each key.

    With a ``snapshot`` of ``compact_sums``, only the batches after it are added to it.
    """
    log = _read_log(spark, path, schema)
    if snapshot:
        held = spark.read.parquet(snapshot)
        last = held.agg(F.max("last_batch")).first()[0]
        log = log.filter(F.col("batch_id") > (-1 if last is None else last)).select(*key, value).unionByName(held.select(*key, value))
    return log.groupBy(*key).agg(F.sum(value).cast("long").alias(value))


def compact_sums(spark: SparkSession, path: str, key: list[str], value: str, schema: str, snapshot: str) -> None:
    """Write the sums of all batches so far to the new folder ``snapshot``, with the last batch they hold.

    Run it while the stream stands still, as a replayed batch would count twice.
    """
    last = _read_log(spark, path, schema).agg(F.max("batch_id")).first()[0]
    read_sums(spark, path, key, value, schema).withColumn("last_batch", F.lit(last).cast("long")).write.parquet(snapshot)


def logins_table(spark: SparkSession, out: str) -> DataFrame:
    return read_sums(spark, f"{out}/counts", ["user_name"], "cnt", "user_name string, cnt long")


def stream_hourly_action_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None, timeout: float | None = None
) -> StreamingQuery:
    """Counts per event-time hour and action; rows more than 2 hours late go to ``out/late``.

    Each batch adds the counts of its new lines (``hourly_counts_table``).  An
    hour is closed once arrivals have reached its end + 2 hours, whatever times
    other lines are stamped with.  The batch that closes it writes its counts to
    ``out/final`` (``final_hourly_counts``), once: a line whose file lands after
    that still counts in the current table, but not there.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("logged_at")
    is_late = F.col("logged_at").isNull() | (delay > L.LATE_AFTER_SECONDS * 1_000_000)

    def batch(df: DataFrame, batch_id: int) -> None:
        new = _new_lines(df, out, batch_id)
        parsed = L.parse_log_lines(new).filter(F.col("fields_ok"))
        _write_batch(parsed.filter(is_late).select(*PARSED_SCHEMA_COLS), f"{out}/late", batch_id)
        counts = parsed.filter(~is_late).groupBy(F.window("logged_at", "1 hour").alias("w"), "action").agg(F.count(F.lit(1)).alias("cnt"))
        _write_batch(counts.select(F.col("w.start").alias("window_start"), "action", "cnt"), f"{out}/counts", batch_id)
        _close_hours(new, out, batch_id)
        new.unpersist()

    return _run(read_stream(spark, source, "activity_log", files_per_batch).writeStream.foreachBatch(batch), checkpoint, available_now, timeout)


def _close_hours(new: DataFrame, out: str, batch_id: int) -> None:
    """Write the counts of the hours that this batch's arrivals close.

    The latest arrival so far is handed on from batch to batch, so a replayed
    batch closes the same hours again, under its own folder.
    """
    spark = new.sparkSession
    before = _read_log(spark, f"{out}/arrivals/batch_id={batch_id - 1}", "latest long").agg(F.max("latest")).first()[0]
    now = new.agg(F.max(F.unix_micros("received_at"))).first()[0]
    latest = max((t for t in (before, now) if t is not None), default=None)
    open_for = (3600 + L.LATE_AFTER_SECONDS) * 1_000_000
    start = F.col("window_start")
    closing = start <= F.timestamp_micros(F.lit(None if latest is None else latest - open_for).cast("long"))
    if before is not None:
        closing &= start > F.timestamp_micros(F.lit(before - open_for).cast("long"))
    _write_batch(hourly_counts_table(spark, out).filter(closing), f"{out}/final", batch_id)
    _write_batch(spark.createDataFrame([(latest,)], "latest long"), f"{out}/arrivals", batch_id)


def final_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts of closed hours, as the batches that closed them wrote them."""
    return read_appends(spark, f"{out}/final", HOURLY_SCHEMA)


HOURLY_SCHEMA = "window_start timestamp, action string, cnt long"


def hourly_counts_table(spark: SparkSession, out: str) -> DataFrame:
    return read_sums(spark, f"{out}/counts", ["window_start", "action"], "cnt", HOURLY_SCHEMA)


def stream_pageview_upsert(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None, timeout: float | None = None
) -> StreamingQuery:
    """Merge each batch's per-url access counts into the pageview table (additive, replay-safe)."""
    access = read_stream(spark, source, "page_access", files_per_batch)

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(df.groupBy("url").agg(F.count(F.lit(1)).alias("pageview")), out, batch_id)

    return _run(access.writeStream.foreachBatch(batch), checkpoint, available_now, timeout)


def pageview_table(spark: SparkSession, out: str) -> DataFrame:
    """Current pageview per url: the sum of the per-batch increments."""
    return read_sums(spark, out, ["url"], "pageview", "url string, pageview long")


def stream_word_count(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None, timeout: float | None = None
) -> StreamingQuery:
    """Keep word counts current while corpus lines arrive; changed counts are upserted per batch."""
    lines = read_stream(spark, source, "corpus_lines", files_per_batch)
    counts = lines.select(F.explode(tokens(F.col("line"), "words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, i: _write_batch(df, out, i))
    return _run(writer, checkpoint, available_now, timeout)


def word_count_table(spark: SparkSession, out: str) -> DataFrame:
    return read_upserts(spark, out, ["word"], "word string, cnt long")


TASK_SCHEMA = "job_id string, task_id string, kind string, start long, shuffle_end long, sort_end long, finish long, bytes long"


def stream_task_table(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None, timeout: float | None = None
) -> StreamingQuery:
    """Maintain the per-task table as history lines arrive in any order; the largest ``seq`` wins per field."""
    lines = read_stream(spark, source, "task_history", files_per_batch)
    table = T.task_table(lines)
    writer = table.writeStream.outputMode("update").foreachBatch(lambda df, i: _write_batch(df, out, i))
    return _run(writer, checkpoint, available_now, timeout)


def task_table_current(spark: SparkSession, out: str) -> DataFrame:
    return read_upserts(spark, out, ["job_id", "task_id"], TASK_SCHEMA)


# --- reference SQL (DuckDB) of the final tables ------------------------------------

HOURLY_ACTION_COUNTS_SQL = f"""WITH {LOG_READING}
SELECT date_trunc('hour', logged_at) AS window_start, action, count(*)::BIGINT AS cnt
FROM log_reading
WHERE logged_at IS NOT NULL AND epoch_us(received_at) - epoch_us(logged_at) <= 7200000000
GROUP BY 1, 2"""
