"""Mixing sources to target weights by fitting each source's word budget exactly.

Only counts of documents by length decide the fit: whole copies of a source,
then an even share of every length, then a bounded knapsack over the last few
thousand words.  Seeded hashes pick which documents of a length are taken.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import scratch_dir

MOST_COPIES = 3
HASH_BUCKETS = 1024
"""Parts into which the documents of one source and length are dealt to be ranked."""


def fill_targets(sizes: Mapping[object, int], weights: Mapping[object, float], most: float = MOST_COPIES) -> dict[object, float]:
    """Share the sum of all sizes by weight; a target stops at ``most`` times its size and the excess is shared again."""
    targets, rest, free = {}, float(sum(sizes.values())), dict(weights)
    while free:
        unit = rest / sum(free.values())
        over = [k for k, w in free.items() if w * unit > most * sizes[k]]
        if not over:
            return targets | {k: w * unit for k, w in free.items()}
        for k in over:
            targets[k] = float(most * sizes[k])
            rest -= targets[k]
            del free[k]
    return targets


def cyclic_weights(sources: Sequence[str | None], cycle: Sequence[float] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights by the sources' code-point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents to take of each length so that their words come as near to ``budget`` as can be, not above.

    An even share of each length comes first, which leaves the knapsack a rest
    of a few times the longest document.
    """
    order = np.argsort(-lengths)
    length, count = lengths[order].astype(object), counts[order].astype(object)  # exact integers
    total = sum(length * count)
    if not total or budget <= 0:
        return np.zeros(len(lengths), np.int64)
    taken = np.array([c * budget // total for c in count], object) if budget < total else count.copy()
    rest = budget - sum(length * taken)
    for i, n in enumerate(length):
        if n and (more := min(count[i] - taken[i], max(0, rest - 2 * length[0]) // n)) > 0:
            taken[i] += more
            rest -= more * n
    # Bounded knapsack: bit s of ``reached`` says that the items so far can sum to s.
    reached, steps, within = 1, [], (1 << (rest + 1)) - 1
    for i, n in enumerate(length):
        left, size = count[i] - taken[i], 1
        while n and left and size * n <= rest and not reached >> rest & 1:
            size = min(size, left)
            new = (reached << (size * n)) & within & ~reached
            steps.append((new, i, size))
            reached |= new
            left, size = left - size, 2 * size
    at = reached.bit_length() - 1
    for new, i, size in reversed(steps):
        if new >> at & 1:
            taken[i] += size
            at -= size * length[i]
    out = np.zeros(len(lengths), np.int64)
    out[order] = taken.astype(np.int64)
    return out


def measure(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """(id, source, size): words of each whole text, a word being a run without ASCII white space."""

    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(id, source, size, source_size, target, copies, taken) for each row; ``taken`` is ``copies`` times ``size``.

    ``weights`` has one for each source, ``cyclic_weights`` by default.  A null
    text has no words, null is a source of its own, and documents without words
    are taken like any other of one length.  The same rows and seed give the
    same mix.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "sizes")
    bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(HASH_BUCKETS)).alias("bucket")
    measure(docs, id_col, source_col, text_col).select("*", bucket).write.parquet(path)
    sized = spark.read.parquet(path)
    # One row for each source.
    sizes = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = fill_targets(sizes, weights or cyclic_weights(list(sizes)))
    sources = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        name = lengths["source"].iloc[0]
        name = None if pd.isna(name) else name
        whole = int(targets[name] // sizes[name]) if sizes[name] else 0
        extra = fit_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(), round(targets[name]) - whole * sizes[name])
        return lengths.assign(whole=whole, extra=extra)[["source", "size", "whole", "extra"]]

    by_bucket = sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n"))
    chosen = by_bucket.groupBy("source", "size").agg(F.sum("n").alias("n")).groupBy("source").applyInPandas(choose, "source string, size long, whole long, extra long")
    def same(a: DataFrame, b: DataFrame, keys: list[str]) -> list:
        return [a[k].eqNullSafe(b[k]) for k in keys]

    before = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    quota = by_bucket.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    quota = quota.join(chosen, same(quota, chosen, ["source", "size"])).select(quota["source"], quota["size"], "bucket", "whole", (F.col("extra") - F.col("before")).alias("extra"))
    rank = F.row_number().over(Window.partitionBy(sized["source"], sized["size"], sized["bucket"]).orderBy(F.xxhash64("id", F.lit(seed + 1)), "id"))
    mixed = sized.join(quota, same(sized, quota, ["source", "size", "bucket"])).select("id", sized["source"], sized["size"], (F.col("whole") + (rank <= F.col("extra")).cast("long")).alias("copies"))
    out = mixed.join(F.broadcast(sources), same(mixed, sources, ["source"]))
    return out.select(F.col("id").alias(id_col), mixed["source"].alias(source_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
