"""Groups of linked rows: components of a graph, and pairs of blocks for groups too large for one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import scratch_dir


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and edges a-b, the smallest node that each can reach."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b), the component being its smallest id.

    Stars are hung on ever smaller centres until nothing changes, so the number
    of passes grows with the logarithm of the longest chain.  Joins on a centre
    are plain equi-joins of written tables, which Spark splits where one centre
    has many edges.
    """
    spark = edges.sparkSession
    greater = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None

    def saved(frame: DataFrame) -> DataFrame:
        path = scratch_dir(spark, "components")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    now = saved(greater)
    while True:
        # Neighbours above a node go to the smallest node around it.
        around = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        now = saved(now.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b")).distinct())
        # Neighbours below a node, and the node itself, go to the smallest of them.
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        moved = now.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = saved(moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        before, state = state, tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def block_pairs(rows: DataFrame, size: Column, key: Column, limit: int) -> DataFrame:
    """``rows`` with ``part``, ``low`` and ``high``: every pair of rows of a group meets under one (low, high).

    A group of up to ``limit`` rows stays whole as (0, 0).  A larger one is
    dealt into parts, and each pair of parts is compared by itself; rows of one
    part are to be compared where low equals high.
    """
    parts = F.ceil(size / F.lit(limit)).cast("int")
    dealt = rows.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64(key, F.lit(7)), F.col("parts")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")


def groups_of(batches, keys: list[str]):
    """Arrow tables of successive rows with equal ``keys``, from batches sorted by them."""
    import pyarrow as pa

    held, held_key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in zip([0, *change], [*change, batch.num_rows], strict=True):
            key = tuple(c[start] for c in columns)
            if held and key != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held_key = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
