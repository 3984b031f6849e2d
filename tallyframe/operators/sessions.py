"""Sessions: each user's rows cut where a gap in time is longer than allowed.

Rows of one user that fall into the same block of ``gap`` length always belong
to one session, so rows are first folded into one row per user, block and
address.  Only blocks are then put in order.  A user has at most one block for
each ``gap`` of the time covered, however many rows the log holds, so a very
active user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import stored
from tallyframe.operators.logs import LOGIN

GAP_SECONDS = 30 * 60


def user_sessions(log: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``user_name, session_start, session_end, actions, logins, ips`` of every session.

    A row more than ``gap_seconds`` after the user's row before it starts a new
    session; exactly that long after, it still continues.  Rows without
    ``logged_at`` belong to no session.
    """
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be positive")
    at = F.unix_micros("logged_at")
    gap = F.lit(gap_seconds * 1_000_000)
    rows = log.filter(F.col("logged_at").isNotNull()).select("user_name", "ip", "action", at.alias("at"), (at - F.pmod(at, gap)).alias("block"))
    visits = stored(
        rows.groupBy("user_name", "block", "ip").agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("actions"), F.count_if(F.col("action") == LOGIN).alias("logins")
        ),
        "session_visits",
    )
    by_time = Window.partitionBy("user_name").orderBy("block")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) > gap, F.lit(True))
    blocks = visits.groupBy("user_name", "block").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    opened = blocks.withColumn("opened", F.when(starts, F.col("first")))
    # Starts only grow with time, so the largest so far is the current session's.
    placed = opened.select("user_name", "block", F.max("opened").over(by_time).alias("start"))
    per_ip = visits.join(placed, ["user_name", "block"]).groupBy("user_name", "start", "ip").agg(
        F.max("last").alias("last"), F.sum("actions").alias("actions"), F.sum("logins").alias("logins")
    )
    return per_ip.groupBy("user_name", "start").agg(
        F.max("last").alias("last"), F.sum("actions").alias("actions"), F.sum("logins").alias("logins"), F.count("ip").alias("ips")
    ).select(
        "user_name", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("last").alias("session_end"), "actions", "logins", "ips"
    )
