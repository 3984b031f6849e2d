"""Activity per day, kept current from deliveries that may hold late lines.

``update_daily_activity`` takes the lines that arrived on one date.  Its store
holds four tables to which every run only appends:

* ``runs`` - the number of each run and the delivery it took, written first;
* ``visits`` - each delivery's rows per user and day they were logged;
* ``first_days`` - users whose first day a delivery set or moved back, with the day known before;
* ``days`` - the result, one row for each day that a run changed.

A delivery that is processed again supersedes its earlier run, so repeating a
run counts nothing twice.  If the lines of a past delivery changed, run the
later ones again too, in order.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.logs import LOGIN, NEW_TWEET

SCHEMAS = {
    "runs": "arrival date, run long",
    "visits": "user_name string, actions long, logins long, tweets long, arrival date, run long, day date",
    "first_days": "user_name string, first_day date, known date, arrival date, run long",
    "days": "day date, actions long, logins long, tweets long, users long, new_users long, run long",
}
PARTITIONS = {"runs": [], "visits": ["arrival", "run", "day"], "first_days": ["arrival", "run"], "days": ["run"]}


def _read(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table of the store; empty before its first run."""
    path = f"{store}/{table}"
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop):
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _append(df: DataFrame, store: str, table: str) -> None:
    df.write.mode("append").parquet(f"{store}/{table}", partitionBy=PARTITIONS[table])


def _current(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table's rows of each delivery's newest run; one small row per run decides that."""
    newest = _read(spark, store, "runs").groupBy("arrival").agg(F.max("run").alias("run"))
    return _read(spark, store, table).join(F.broadcast(newest), ["arrival", "run"], "left_semi")


def daily_activity(spark: SparkSession, store: str) -> DataFrame:
    """``day, actions, logins, tweets, users, new_users`` as of the last run."""
    days = _read(spark, store, "days")
    cols = [c for c in days.columns if c not in ("day", "run")]
    newest = days.groupBy("day").agg(F.max_by(F.struct(*cols), "run").alias("r"))
    # A day whose lines all left a delivery that was processed again has no rows any more.
    return newest.select("day", "r.*").filter("actions > 0")


def update_daily_activity(log: DataFrame, arrival: dt.date, store: str) -> None:
    """Process the lines of ``log`` that arrived on the UTC date ``arrival``.

    A line counts on the UTC date of its ``logged_at``; lines without one don't
    count.  Only days with lines in this delivery, or whose number of new users
    moved, are computed and written.
    """
    spark = log.sparkSession
    here = F.col("arrival") == F.lit(arrival)
    run = (_read(spark, store, "runs").agg(F.max("run")).first()[0] or 0) + 1
    _append(spark.createDataFrame([(arrival, run)], SCHEMAS["runs"]), store, "runs")
    labels = [F.lit(arrival).alias("arrival"), F.lit(run).cast("long").alias("run")]

    start = dt.datetime.combine(arrival, dt.time(), dt.timezone.utc)
    arrived = log.filter((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1))))
    visits = arrived.filter(F.col("logged_at").isNotNull()).groupBy("user_name", F.to_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("action") == LOGIN).alias("logins"), F.count_if(F.col("action") == NEW_TWEET).alias("tweets")
    )
    _append(visits.select("user_name", "actions", "logins", "tweets", *labels, "day"), store, "visits")
    visits = _read(spark, store, "visits")

    # Users who are new, or were active earlier than known so far.
    known = _current(spark, store, "first_days").filter(F.col("arrival") < F.lit(arrival)).groupBy("user_name").agg(F.min("first_day").alias("known"))
    seen = visits.filter(here & (F.col("run") == run)).groupBy("user_name").agg(F.min("day").alias("first_day"))
    moved = seen.join(known, "user_name", "left").filter(F.col("known").isNull() | (F.col("first_day") < F.col("known")))
    _append(moved.select("user_name", "first_day", "known", *labels), store, "first_days")
    firsts = _read(spark, store, "first_days")

    # Every day that this run or an earlier one of the same delivery touched: a few dates.
    changed = [visits.filter(here).select("day"), firsts.filter(here).select("first_day"), firsts.filter(here & F.col("known").isNotNull()).select("known")]
    days = sorted(r[0] for r in reduce(DataFrame.union, changed).distinct().collect())
    rows = _current(spark, store, "visits").filter(F.col("day").isin(days))
    sums = [F.sum(c).alias(c) for c in ("actions", "logins", "tweets")]
    totals = rows.groupBy("day", "user_name").agg(*sums).groupBy("day").agg(*sums, F.count(F.lit(1)).alias("users"))
    first_day = _current(spark, store, "first_days").groupBy("user_name").agg(F.min("first_day").alias("day"))
    new = first_day.filter(F.col("day").isin(days)).groupBy("day").agg(F.count(F.lit(1)).alias("new_users"))
    table = spark.createDataFrame([(day,) for day in days], "day date").join(totals, "day", "left").join(new, "day", "left")
    _append(table.na.fill(0).withColumn("run", F.lit(run).cast("long")), store, "days")
