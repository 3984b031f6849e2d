"""Page rank over a link graph: one join and one aggregation per step.

Every page without links sends its visitors to all pages alike, just as a
random jump does.  The ranks are therefore in proportion to
``y = 1 + 0.85 * (y of the pages linking here, shared among their links)``,
and only pages that have links take part in the iteration.  The others get
their value once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import stored

FOLLOW = 0.85
"""Probability that a visitor follows a link."""
STEPS = 4
"""Steps between two looks at the error; each look also cuts the lineage."""


def page_rank(links: DataFrame, pages: DataFrame, follow: float = FOLLOW, tolerance: float = 2e-4) -> DataFrame:
    """``page, rank`` for each row of ``pages`` (page), whose ranks sum to 1.

    ``links`` holds distinct (source, target) pairs, both of them pages.  Ranks
    are within ``tolerance`` of the exact value, each relative to itself.

    Walks of k links add ``step`` to a page's value.  Join each step with
    ``follow`` times the one before it: when no page's sum shrinks to less than
    ``low`` or more than ``high`` of its last one, all later sums together lie
    between ``low / (1 - low)`` and ``high / (1 - high)`` times this one.  The
    iteration ends when the middle of both is near enough.  The sums also settle
    where pages only link back and forth, as the swings cancel out.  In longer
    circles the bounds may never meet, but all steps together still shrink by
    ``follow`` each time.
    """
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    degrees = stored(links.groupBy("source").agg(F.count(F.lit(1)).alias("links")), "page_degrees")
    shared = stored(links.join(degrees, "source").withColumn("share", F.lit(follow) / F.col("links")).drop("links"), "page_links")
    # Only links to pages that have links themselves carry a value on.
    carrying = shared.join(degrees.select(F.col("source").alias("target")), "target", "left_semi")
    inner = carrying.repartition(partitions, "source").persist()
    numbers = {"value": 1.0, "step": 1.0, "previous": 0.0, "before": 0.0}
    state = degrees.select(F.col("source").alias("page"), *[F.lit(x).alias(c) for c, x in numbers.items()])
    nothing = F.lit(0.0)
    while True:
        for _ in range(STEPS):
            sent = inner.join(state, inner["source"] == state["page"]).select(
                F.col("target").alias("page"), nothing.alias("value"), (F.col("step") * F.col("share")).alias("step"), nothing.alias("previous"), nothing.alias("before")
            )
            kept = state.select("page", "value", nothing.alias("step"), F.col("step").alias("previous"), F.col("previous").alias("before"))
            state = sent.unionByName(kept).groupBy("page").agg(*[F.sum(c).alias(c) for c in numbers])
            state = state.withColumn("value", F.col("value") + F.col("step"))
        state = stored(state, "page_values")
        pair, last = F.col("step") + F.col("previous") * follow, F.col("previous") + F.col("before") * follow
        shrunk = F.when(last > 0, pair / last)
        low, high, worst, left = state.agg(F.min(shrunk), F.max(shrunk), F.max(pair / F.col("value")), F.sum("step")).first()
        rest = nothing
        if not left or left * follow / (1 - follow) < tolerance / 2:  # no page's value is under 1
            break
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            # All later sums hold the later steps 1 + follow times, and this step follow times.
            rest = F.greatest((pair * (least + most) / 2 - F.col("step") * follow) / (1 + follow), nothing)
            if (most - least) / 2 / (1 + follow) * worst < tolerance / 2:
                break
    inner.unpersist()
    linking = state.select(F.col("page").alias("source"), (F.col("value") + rest).alias("value"))
    received = shared.join(linking, "source").groupBy(F.col("target").alias("page")).agg(F.sum(F.col("value") * F.col("share")).alias("received"))
    values = stored(pages.select("page").join(received, "page", "left").select("page", (F.coalesce("received", F.lit(0.0)) + 1).alias("value")), "page_values")
    return values.select("page", (F.col("value") / values.agg(F.sum("value")).scalar()).alias("rank"))
