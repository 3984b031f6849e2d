"""Running totals over rows that are split between tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, group: list[str], split: str, place: str, totals: dict[str, Column]) -> DataFrame:
    """Add one column for each of ``totals``: its sum over all earlier rows of the same ``group``.

    A group's rows are in order of (``split``, ``place``), and a split is as many
    rows as one task should hold.  Each split is summed by itself, and a window
    over one row per split gives what comes before it, so a group of any length
    is spread over its splits.
    """
    keys = [*group, split]
    named = {f"_{name}": amount for name, amount in totals.items()}
    sums = rows.groupBy(*keys).agg(*[F.sum(amount).alias(name) for name, amount in named.items()])
    earlier = Window.partitionBy(*group).orderBy(split).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in named])
    inside = Window.partitionBy(*keys).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    own = rows.select("*", *[F.coalesce(F.sum(amount).over(inside), F.lit(0)).alias(name) for name, amount in totals.items()])
    return own.join(before, keys).select(*rows.columns, *[(F.col(name) + F.col(f"_{name}")).cast("long").alias(name) for name in totals])
