"""Top-N with ties: per-group dense ranks and global top distinct values.

``order="desc"`` keeps the largest values; ``order="asc"`` keeps the
smallest, which is what an evict-the-largest top-N buffer really returns.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ordered(col: str, order: str):
    if order not in ("desc", "asc"):
        raise ValueError("order must be 'desc' or 'asc'")
    return F.col(col).desc() if order == "desc" else F.col(col).asc()


def top_per_group(df: DataFrame, group: str | list[str], value: str, n: int = 3, order: str = "desc") -> DataFrame:
    """Rows whose ``value`` is among the ``n`` best distinct values of their group, with ``rnk``.

    Only distinct values are ranked, and at most ``n`` of them per group are
    joined back, so a group with very many tied rows is never sorted in one task.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(_ordered(value, order))
    ranked = df.select(*group, value).distinct().withColumn("rnk", F.dense_rank().over(w)).filter(F.col("rnk") <= n)
    keys = [*group, value]
    best = ranked.select(*[F.col(c).alias(f"_best_{c}") for c in keys], F.col("rnk").cast("int").alias("rnk"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_best_{c}")) for c in keys])
    return df.join(best, same).drop(*[f"_best_{c}" for c in keys])


def top_groups_per_group(
    df: DataFrame, group: str, value: str, item: str, n: int = 3, order: str = "desc", items: str = "items"
) -> DataFrame:
    """Per group the ``n`` best distinct values, each with the sorted distinct ``item``s tied on it."""
    ranked = top_per_group(df, group, value, n, order)
    return ranked.groupBy(group, value, "rnk").agg(F.array_sort(F.collect_set(item)).alias(items))


def top_values(counts: DataFrame, value: str = "cnt", n: int = 3, order: str = "desc") -> DataFrame:
    """The ``n`` best distinct ``value``s with ``rnk``: a bounded top-k, never a global window over the data."""
    best = counts.select(value).distinct().orderBy(_ordered(value, order)).limit(n)
    w = Window.orderBy(_ordered(value, order))
    return best.withColumn("rnk", F.row_number().over(w).cast("int"))


def top_items_flat(counts: DataFrame, item: str = "word", value: str = "cnt", n: int = 3, order: str = "desc") -> DataFrame:
    """``rnk, value, item`` for every item holding one of the ``n`` best distinct values (unfolded)."""
    return counts.join(F.broadcast(top_values(counts, value, n, order)), value).select("rnk", value, item)


def top_items_folded(
    counts: DataFrame, item: str = "word", value: str = "cnt", n: int = 3, order: str = "desc", items: str = "words"
) -> DataFrame:
    """``rnk, value, items``: the tied items of each of the ``n`` best values, sorted by code point.

    The folded array of a value shared by very many items (count 1 in a
    corpus) is as large as that tie; ``top_items_flat`` is the unfolded form.
    """
    flat = top_items_flat(counts, item, value, n, order)
    return flat.groupBy("rnk", value).agg(F.array_sort(F.collect_list(item)).alias(items))
