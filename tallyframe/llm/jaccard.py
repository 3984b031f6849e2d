"""Near-duplicate texts by a Chosen-Path join of their shingle sets.

Every run sends each set down a path of sampled MinHash coordinates, which are
tokens that similar sets share.  A bucket splits on the next coordinate only
while it is large; small buckets are compared by brute force on signatures.
Runs are repeated until a pair at the threshold is met with the target recall.
What they link are candidates: the sets of each candidate group then meet once
and are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.links import block_pairs, components, groups_of, local_roots
from tallyframe.llm.shingles import set_keys, shingle_sets, signatures
from tallyframe.session import scratch_dir

COORDINATES = 64
FIRST, DEPTH = 2, 4
"""Splits that every bucket gets, and those after which a bucket is no longer divided; its rows share so many coordinates that all are candidates."""
BUCKET = 500
GROUP = 1000
"""Sets compared with each other in one task; larger groups are compared block by block."""
SLACK = 0.25
"""How far below the threshold an estimate from a signature may lie: five standard errors at 0.8."""
ROWS = 512


def runs_for(recall: float, threshold: float) -> int:
    """Runs after which a pair at the threshold has shared a bucket of DEPTH splits, the most there are, with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))


def _signed(docs: DataFrame, words: int, runs: int) -> DataFrame:
    """(id, key, signature, paths) of each text with at least one word; paths hold each run's bucket keys after FIRST to DEPTH splits."""
    # No two runs share a coordinate, so that a pair missed by one is as likely as any to be met by the next.
    size = max(COORDINATES, runs * DEPTH)
    chosen = np.random.default_rng(5).permutation(size)[: runs * DEPTH].reshape(runs, DEPTH)
    odd = np.uint64(0x9E3779B97F4A7C15)
    levels = DEPTH - FIRST + 1

    def sign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                hashes, offsets = shingle_sets(part.column(1), words)
                signature = signatures(hashes, offsets, size)
                paths = np.zeros((len(part), runs, levels), np.uint64)
                step = np.broadcast_to(np.arange(1, runs + 1, dtype=np.uint64) * odd, (len(part), runs))
                for d in range(DEPTH):
                    step = (step ^ (step >> np.uint64(29))) * odd + signature[:, chosen[:, d]]
                    if d >= FIRST - 1:
                        paths[:, :, d - FIRST + 1] = step
                keep = pa.array(offsets[1:] > offsets[:-1])
                short = signature[:, :COORDINATES].astype(np.uint8)  # the lowest byte tells enough
                keys = [pa.array([x.tobytes() for x in m], pa.binary()) for m in (set_keys(hashes, offsets), short)]
                steps = pa.FixedSizeListArray.from_arrays(pa.array(paths.view(np.int64).ravel()), levels).cast(pa.list_(pa.int64()))
                each = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * runs, pa.int32()), steps)
                yield pa.RecordBatch.from_arrays([part.column(0), *keys, each], ["id", "key", "signature", "paths"]).filter(keep)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, key binary, signature binary, paths array<array<long>>")


def _saved(frame: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _buckets(placed: DataFrame) -> DataFrame:
    """(bucket, id, deep) from rows (id, component, path) for buckets that hold more than one component; ``deep`` marks those no longer divided."""
    levels = [f"level_{i}" for i in range(DEPTH - FIRST + 1)]
    open_sets, found = placed.select("id", "component", *(F.col("path")[i].alias(c) for i, c in enumerate(levels))), None
    for i, level in enumerate(levels):
        sizes = open_sets.groupBy(level).agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        shared = _saved(open_sets.join(_saved(sizes.where("low <> high").select(level, "n"), "bucket-sizes"), level), "buckets")
        last, large = i == len(levels) - 1, F.col("n") > BUCKET
        ended = (shared if last else shared.where(~large)).select(F.col(level).alias("bucket"), "id", large.alias("deep"))
        found = ended if found is None else found.unionByName(ended)
        open_sets = shared.where(large).select("id", "component", *levels[i + 1 :])
        if last or open_sets.isEmpty():
            return found


def _links(buckets: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b): links that join the sets of each bucket whose signatures agree within the slack."""
    deep = buckets.where("deep")
    stars = deep.join(deep.groupBy("bucket").agg(F.min("id").alias("b")), "bucket").select(F.col("id").alias("a"), "b")
    least = (threshold - SLACK) * COORDINATES

    def compare(batches):
        for group in groups_of(batches, ["bucket"]):
            values = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            agree = np.zeros((len(values), len(values)), np.uint8)
            for c in values.T:
                agree += c[:, None] == c
            a, b = np.nonzero(np.triu(agree >= least, 1))
            root = local_roots(len(values), a, b)
            moved = np.flatnonzero(root != np.arange(len(root)))
            ids = group.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(root[moved]))], ["a", "b"])

    small = buckets.where("not deep").select("bucket", "id").join(sets.select("id", "signature"), "id")
    kind = sets.schema["id"].dataType.simpleString()
    return small.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, f"a {kind}, b {kind}").unionByName(stars)


def _candidates(sets: DataFrame, threshold: float, runs: int) -> DataFrame:
    """(id, component) of the sets that any run links.

    The first run finds most groups.  Later runs look only at buckets in which
    two of its components meet, so a large group of copies isn't compared anew in each.
    """
    first = sets.select("id", F.col("id").alias("component"), F.col("paths")[0].alias("path"))
    known = _saved(components(_links(_buckets(first), sets, threshold)), "first-run")
    if runs == 1:
        return known
    placed = sets.join(known, "id", "left").select("id", F.coalesce("component", "id").alias("component"), F.explode(F.slice("paths", 2, runs - 1)).alias("path"))
    more = _links(_buckets(placed), sets, threshold)
    return _saved(components(more.unionByName(known.select(F.col("id").alias("a"), F.col("component").alias("b")))), "candidates")


def _agreeing(hashes: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of the pairs of sets whose exact Jaccard similarity reaches the threshold."""
    sizes = np.array([len(h) for h in hashes])
    tokens, column = np.unique(np.concatenate(hashes), return_inverse=True)
    row = np.repeat(np.arange(len(hashes)), sizes)
    common = np.zeros((len(hashes), len(hashes)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, len(tokens), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(hashes), min(4096, len(tokens) - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has @ has.T
    either = sizes[:, None] + sizes - common
    return common >= threshold * either - 1e-3


def _linked(members: DataFrame, words: int, threshold: float) -> DataFrame:
    """(a, b, n) from rows (id, text, copies, component, size): each set with its local root and the rows it links to."""

    def hashed(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                hashes, offsets = shingle_sets(part.column(1), words)
                sets = pa.array([hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())
                yield part.set_column(1, "text", sets)

    def compare(batches):
        for group in groups_of(batches, ["component", "low", "high"]):
            copies, part = group.column("copies").to_numpy(), group.column("part").to_numpy()
            linked = _agreeing([np.frombuffer(h, np.uint32) for h in group.column("text").to_pylist()], threshold)
            np.fill_diagonal(linked, False)
            if group.column("low")[0] != group.column("high")[0]:
                linked &= part[:, None] != part
            a, b = np.nonzero(np.triu(linked))
            ids = group.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids, ids.take(pa.array(local_roots(len(ids), a, b))), pa.array((linked @ copies).astype(np.int64))], ["a", "b", "n"])

    kind = members.schema["id"].dataType.simpleString()
    order = ["component", "low", "high"]
    sets = members.select("id", "text", "copies", "component", "size").mapInArrow(hashed, f"id {kind}, text binary, copies long, component {kind}, size long")
    return block_pairs(sets, F.col("size"), F.col("id"), GROUP).repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, f"a {kind}, b {kind}, n long")


def similar_texts(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, class_id, n_links, kept) for each row.

    Two rows are linked when the Jaccard similarity of their sets of word
    shingles reaches the threshold; ``n_links`` counts them, copies included.
    ``class_id`` is the smallest id reachable by links, and that row is kept.
    Rows repeated in full are copies of each other; different texts need
    different ids.  Null texts and texts without words link with nothing, very
    long texts count whole, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = runs_for(recall, threshold)
    signed = _saved(_signed(rows, words, runs), "signatures")
    # Equal sets are one set with a number of copies from here on.
    distinct = _saved(signed.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-sets")
    sets = _saved(signed.join(distinct, signed["id"] == distinct["first"], "left_semi").dropDuplicates(["id"]), "sets")

    candidates = _candidates(sets, threshold, runs)
    sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    members = candidates.join(sizes, "component").join(distinct.select(F.col("first").alias("id"), "copies"), "id")
    # Candidates grow with the corpus, so they are never broadcast to their texts.
    linked = _saved(_linked(rows.join(members.hint("merge"), "id").dropDuplicates(["id"]), words, threshold), "links")
    classes = components(linked.select("a", "b"))

    links = linked.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    sets = distinct.join(links, "first", "left").join(classes.withColumnRenamed("id", "first"), "first", "left")
    sets = sets.select("key", F.coalesce("component", "first").alias("class_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    told = signed.select("id", "key").join(_saved(sets, "classes"), "key").drop("key")
    alone = rows.join(signed.select("id"), "id", "left_anti").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return told.unionByName(alone).select(F.col("id").alias(id_col), "class_id", "n_links", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))
