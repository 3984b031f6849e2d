"""Nearest vectors by inner product, found in a neighbour graph.

Vectors are dealt at random to cells of bounded size, and each cell has a graph
of its own, built by NN-descent.  It starts from near vectors in the leaves of a
few random hyperplane trees.  Each round then joins every vector's neighbours,
forward and backward, with one another: vectors that share a neighbour are often
near themselves.

A query enters the graph of every cell at the best of some spread-out vectors and
follows the best links greedily.  Links never leave a cell, so no walk ends at a
vector whose list is elsewhere, and the share of the nearest vectors that is found
doesn't fall as the table grows.  The number of walks is that of queries times
cells.  Vectors are compared as half-precision numbers until the end; results are
scored on the originals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.links import groups_of
from tallyframe.session import scratch_dir

NEAREST, BACKWARD, OFFERS = 32, 24, 20
"""Links kept from and to each vector, and new ones offered to it in a round; the recall is measured."""
TREES, LEAF, CELL = 3, 2_500, 16_000
"""Starting trees, and vectors aimed at for a leaf and a cell; larger leaves are dealt into parts."""
SAMPLE = 10_000
"""Most vectors that the trees are fitted on; every vector is placed."""
BEAM, NARROW, ROUNDS, AUDITED, RECALL = 192, 96, 1, 200, 0.93
"""Vectors that a walk keeps in view in a single cell, and at least that many where several cells share the nearest ones."""
QUERIES = 4_000
"""Queries aimed at for a task."""
SPREAD, ENTRIES = 8, 16
"""One in so many vectors of a cell may be an entry, and each query takes the best ones."""


def _saved(frame: DataFrame, label: str) -> DataFrame:
    path = scratch_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _matrix(column: pa.ChunkedArray | pa.Array, kind=np.float16) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(np.float32)


def _top(rows: DataFrame, by: str, count: int) -> DataFrame:
    """The ``count`` highest-scoring rows (id, near, score) of each ``by``; Spark cuts them before it shuffles."""
    place = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "id", "near"))
    return rows.withColumn("place", place).where(F.col("place") <= count).drop("place")


def _placed(points: DataFrame) -> DataFrame:
    """(id, vector, leaves, cell): half-precision vectors scaled to a length of at most 1, with their leaves and cell."""
    spark = points.sparkSession
    total, longest = points.agg(F.count("*"), F.max("length")).first()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("vector").collect()
    by_size: dict[int, list] = {}
    for (vector,) in sample:
        by_size.setdefault(len(vector), []).append(vector)
    depths = [max(0, int(np.ceil(np.log2(max(min(total, CELL), 1) / LEAF))))] * TREES
    trees = {}
    for size, rows in by_size.items():
        planes = np.random.default_rng(size).normal(size=(size, sum(depths)))
        trees[size] = planes, np.median(np.array(rows) @ planes, axis=0)
    table = spark.sparkContext.broadcast(trees)

    def place(batches):
        for batch in batches:
            vectors, leaves = [], []
            for values in batch.column(1).to_pylist():
                x = np.array(values, np.float64)
                vectors.append((x / longest).astype(np.float16).tobytes())
                if len(x) not in table.value:  # a size so rare that the sample has none
                    sides = np.zeros(sum(depths), bool)
                else:
                    planes, middle = table.value[len(x)]
                    sides = x @ planes > middle
                at, own = 0, []
                for tree, depth in enumerate(depths):
                    code = int(sides[at : at + depth] @ (1 << np.arange(depth))) if depth else 0
                    own.append((tree << 40) + code)
                    at += depth
                leaves.append(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary()), pa.array(leaves, pa.list_(pa.int64()))], ["id", "vector", "leaves"])

    kind = points.schema["id"].dataType.simpleString()
    placed = points.select("id", "vector").mapInArrow(place, f"id {kind}, vector binary, leaves array<long>")
    dealt = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(max(1, -(-total // CELL))))
    # Only vectors of one size are compared.
    return _saved(placed.withColumn("cell", F.shiftleft(F.octet_length("vector").cast("long"), 32) + dealt), "vector-cells")


def _in_parts(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """``rows`` with ``key`` made finer where more than about ``limit`` rows share one."""
    parts = rows.groupBy(key).agg(F.ceil(F.count("*") / (2 * limit)).alias("parts"))
    dealt = rows.join(parts, key).withColumn(key, F.when(F.col("parts") == 1, F.col(key)).otherwise(F.xxhash64(key, F.pmod(F.xxhash64("id", F.lit(3)), "parts"))))
    return dealt.drop("parts")


def _first_links(placed: DataFrame) -> DataFrame:
    """(id, near, score): each vector's nearest ones of its leaves."""
    kind = placed.schema["id"].dataType.simpleString()
    leaves = _in_parts(placed.select("id", "vector", "cell", F.explode("leaves").alias("leaf")).withColumn("leaf", F.xxhash64("cell", "leaf")).drop("cell"), "leaf", LEAF)

    def link(batches):
        for group in groups_of(batches, ["leaf"]):
            x, ids = _matrix(group.column("vector")), group.column("id").to_numpy()
            count = min(NEAREST // 2, len(ids) - 1)
            for start in range(0, len(ids) if count else 0, 1024):
                close = x[start : start + 1024] @ x.T
                rows = np.arange(len(close))
                close[rows, rows + start] = -np.inf
                near = np.argpartition(-close, count - 1, axis=1)[:, :count]
                score = np.take_along_axis(close, near, 1)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[start : start + 1024], count)), pa.array(ids[near.ravel()]), pa.array(score.ravel())], ["id", "near", "score"])

    found = leaves.repartition("leaf").sortWithinPartitions("leaf").mapInArrow(link, f"id {kind}, near {kind}, score float")
    return _saved(_top(found.repartition("id").dropDuplicates(["id", "near"]), "id", NEAREST), "vector-links")


def _cells(placed: DataFrame, links: DataFrame) -> DataFrame:
    """(cell, id, vector, near, worst): each vector with its own links and the best of those that lead to it.

    ``worst`` is the score that a new link of the vector must beat.
    """
    backward = _top(links.select(F.col("near").alias("id"), F.col("id").alias("near"), "score"), "id", BACKWARD)
    worst = F.when(F.count("own") >= NEAREST, F.min("own")).otherwise(F.lit(float("-inf"))).cast("float")
    both = links.withColumn("own", F.col("score")).unionByName(backward.withColumn("own", F.lit(None).cast("float")))
    lists = both.groupBy("id").agg(F.collect_set("near").alias("near"), worst.alias("worst"))
    # A vector alone in its cell has no links.
    filled = {"near": F.coalesce("near", F.array().cast(lists.schema["near"].dataType)), "worst": F.coalesce("worst", F.lit(float("-inf")).cast("float"))}
    return _saved(placed.select("cell", "id", "vector").join(lists, "id", "left").withColumns(filled), "vector-lists").select("cell", "id", "vector", "near", "worst")


class _Cell:
    """A cell's vectors in order of their ids, and their lists as places among them (filled up with the vector itself)."""

    def __init__(self, group: pa.Table):
        group = group.sort_by("id")
        self.ids, self.x, self.worst = group.column("id").to_numpy(), _matrix(group.column("vector")), group.column("worst").to_numpy()
        near = group.column("near").combine_chunks()
        ends = near.offsets.to_numpy()
        sizes = np.diff(ends)
        self.near = np.repeat(np.arange(len(self.ids))[:, None], NEAREST + BACKWARD, axis=1)
        row = np.repeat(np.arange(len(sizes)), sizes)
        self.near[row, np.arange(len(row)) - np.repeat(ends[:-1] - ends[0], sizes)] = np.searchsorted(self.ids, near.flatten().to_numpy())


def _descend(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``links`` improved by comparing all neighbours of each vector with one another."""
    kind = placed.schema["id"].dataType.simpleString()

    def join(batches):
        for group in groups_of(batches, ["cell"]):
            cell = _Cell(group)
            n, held = len(cell.ids), []
            for start in range(0, len(cell.near), 256):
                near = cell.near[start : start + 256]
                x = cell.x[near]
                close = x @ x.transpose(0, 2, 1)
                a, b = np.broadcast_to(near[:, :, None], close.shape), np.broadcast_to(near[:, None, :], close.shape)
                better = (close > cell.worst[a]) & (a != b)
                held.append((a[better].astype(np.int64) * n + b[better], close[better]))
                if len(held) >= 32 or start + 256 >= len(cell.near):  # keep the best of each vector so far
                    pairs, first = np.unique(np.concatenate([p for p, _ in held]), return_index=True)
                    score = np.concatenate([s for _, s in held])[first]
                    order = np.lexsort((-score, pairs // n))
                    pairs, score = pairs[order], score[order]
                    owner = pairs // n
                    kept = np.arange(len(owner)) - np.searchsorted(owner, owner) < OFFERS
                    held = [(pairs[kept], score[kept])]
            pairs, score = held[0] if held else (np.zeros(0, np.int64), np.zeros(0, np.float32))
            yield pa.RecordBatch.from_arrays([pa.array(cell.ids[pairs // n]), pa.array(cell.ids[pairs % n]), pa.array(score, pa.float32())], ["id", "near", "score"])

    found = _cells(placed, links).repartition("cell").sortWithinPartitions("cell").mapInArrow(join, f"id {kind}, near {kind}, score float")
    merged = links.unionByName(found).repartition("id").dropDuplicates(["id", "near"])
    return _saved(_top(merged, "id", NEAREST), "vector-links")


def _follow(cell: _Cell, query: np.ndarray, entries: np.ndarray, beam_size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``count`` best vectors met on a greedy walk from ``entries``."""
    seen = np.zeros(len(cell.ids), bool)
    seen[entries] = True
    beam, score = entries, cell.x[entries] @ query
    walked = np.zeros(len(cell.ids), bool)
    while True:
        ahead = beam[~walked[beam]][: beam_size // 4]
        if not len(ahead):
            return beam[:count], score[:count]
        walked[ahead] = True
        new = cell.near[ahead].ravel()
        new = np.unique(new[~seen[new]])
        seen[new] = True
        beam, score = np.concatenate([beam, new]), np.concatenate([score, cell.x[new] @ query])
        order = np.argsort(-score, kind="stable")[:beam_size]
        beam, score = beam[order], score[order]


def _search(placed: DataFrame, cells: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """(id, near, score): the best ``count`` vectors that each query ``id`` finds in all cells."""
    kind = placed.schema["id"].dataType.simpleString()
    size = F.octet_length("vector").alias("size")
    every = cells.groupBy("cell", size).agg(F.count("*").alias("held"))
    shared = every.groupBy("size").agg(F.count("*").alias("cells"))
    asked = placed.join(queries, "id", "left_semi").select("id", "vector", size)
    # The queries of a cell are dealt to several tasks, each of which gets the cell.
    parts = asked.groupBy("size").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("parts"))
    homes = _saved(every.join(shared, "size").join(parts, "size").select("size", "cell", "cells", "parts"), "vector-homes")
    nothing = {"near": F.lit(None).cast(cells.schema["near"].dataType), "worst": F.lit(None).cast("float"), "asks": F.lit(True)}
    asked = asked.join(F.broadcast(homes), "size").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).withColumns(nothing)
    sent = cells.join(F.broadcast(homes), "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("asks", F.lit(False))
    columns = ["cell", "part", "cells", "asks", "id", "vector", "near", "worst"]
    rows = sent.select(columns).unionByName(asked.select(columns))

    def follow(batches):
        for group in groups_of(batches, ["cell", "part"]):
            asks = group.column("asks")
            queries, cell = group.filter(asks), _Cell(group.filter(pa.compute.invert(asks)))
            # The more cells share the nearest vectors, the fewer each of them holds.
            beam_size = max(NARROW, BEAM // group.column("cells")[0].as_py())
            spread = np.arange(0, len(cell.ids), SPREAD)
            for start in range(0, queries.num_rows, 1024):
                own = queries.slice(start, 1024)
                ids, x = own.column("id").to_numpy(), _matrix(own.column("vector"))
                entries = spread[np.argsort(-(x @ cell.x[spread].T), axis=1)[:, :ENTRIES]] if len(spread) > ENTRIES else np.repeat(spread[None], len(ids), axis=0)
                itself = np.minimum(np.searchsorted(cell.ids, ids), len(cell.ids) - 1)
                found = [_follow(cell, q, np.union1d(e, i) if cell.ids[i] == name else e, beam_size, count) for name, q, e, i in zip(ids, x, entries, itself, strict=True)]
                owners = np.repeat(ids, [len(b) for b, _ in found])
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(cell.ids[np.concatenate([b for b, _ in found])]), pa.array(np.concatenate([s for _, s in found]))], ["id", "near", "score"])

    order = ["cell", "part"]
    found = rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(follow, f"id {kind}, near {kind}, score float")
    return _saved(_top(found, "id", count), "vectors-found")


def _recall(placed: DataFrame, found: DataFrame, count: int) -> float:
    """Share of the true ``count`` nearest vectors that ``found`` has, over up to ``AUDITED`` of its queries."""
    spark = placed.sparkSession
    few = found.select("id").distinct().orderBy(F.xxhash64("id")).limit(AUDITED)
    asked = [(r.id, r.vector) for r in placed.join(few, "id").select("id", "vector").collect()]
    if not asked:
        return 1.0
    table = spark.sparkContext.broadcast(asked)
    kind = placed.schema["id"].dataType.simpleString()

    def compare(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            sizes = np.array([len(v) for v in batch.column(1).to_pylist()])
            for size in set(sizes):
                rows = np.flatnonzero(sizes == size)
                same = [(i, v) for i, v in table.value if len(v) == size]
                if not same:
                    continue
                close = _matrix(pa.array([v for _, v in same])) @ _matrix(batch.column(1).take(pa.array(rows))).T
                close[np.array([i for i, _ in same])[:, None] == ids[rows]] = -np.inf
                most = min(count, len(rows))
                near = np.argpartition(-close, most - 1, axis=1)[:, :most]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat([i for i, _ in same], most)), pa.array(ids[rows[near.ravel()]]), pa.array(np.take_along_axis(close, near, 1).ravel())], ["id", "near", "score"])

    every = placed.select("id", "vector").mapInArrow(compare, f"id {kind}, near {kind}, score float").where(F.col("score") > F.lit(float("-inf")))
    true = _top(every, "id", count).select("id", "near")
    hits, total = true.join(found.select("id", "near", F.lit(1).alias("hit")), ["id", "near"], "left").agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def nearest_vectors(vectors: DataFrame, asked, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id_col, score): the ``count`` vectors of the largest inner product with each row that ``asked`` selects.

    Ranks start at 1; equal scores go by the smaller id, and a query never finds
    itself.  Scores are the double-precision inner products of the vectors as
    given.  Ids are unique numbers; other columns are ignored.  Vectors that are
    null, empty, zero or hold null or non-finite components take no part, and
    vectors of different sizes are never compared.  Equal vectors share one place
    in the graph, and a group of any number of them is whole: each query gets its
    members with the smallest ids.  An empty table gives an empty result.

    The search is measured against brute force on up to ``AUDITED`` queries.
    Below a recall of ``RECALL`` the graph is improved and searched again; a
    search that still stays below 0.9 fails.
    """
    values = F.transform(vector_col, lambda v: v.cast("double") + 0.0)
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), values.alias("vector"), asked.alias("asks")).where(finite & F.exists("vector", lambda v: v != 0))
    points = _saved(rows.groupBy("vector").agg(F.min("id").alias("id")), "vectors")
    # Copies of a query's vector all find the same, so only one of them searches.
    members = _saved(rows.join(points.withColumnRenamed("id", "near"), "vector").select("id", "near", F.coalesce("asks", F.lit(False)).alias("asks")), "vector-copies")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    placed = _placed(points.withColumn("length", length))
    links = _first_links(placed)
    queries = members.where("asks").select(F.col("near").alias("id")).distinct()
    wanted = 2 * count
    for _ in range(4):
        for _ in range(ROUNDS):
            links = _descend(placed, links)
        found = _search(placed, _cells(placed, links), queries, wanted)
        recall = _recall(placed, found.where("id <> near"), count)
        if recall >= RECALL:
            break
    if recall < 0.9:
        raise RuntimeError(f"the search found only {recall:.0%} of the nearest vectors")

    place = F.row_number().over(Window.partitionBy("near").orderBy("id"))
    copies = members.withColumn("place", place).where(F.col("place") <= count + 1).select("near", F.col("id").alias("vec"))
    products = F.aggregate(F.zip_with("a", "b", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    pairs = found.select("id", "near").join(points.withColumnRenamed("vector", "a"), "id").join(points.select(F.col("id").alias("near"), F.col("vector").alias("b")), "near")
    scored = _saved(pairs.select("id", "near", products.alias("score")), "vector-scores")
    best = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "vec"))
    expanded = scored.join(copies, "near").withColumn("place", best).where(F.col("place") <= count + 1).select(F.col("id").alias("near"), "vec", "score")
    # One more than wanted is kept, as a query may be among its own results.
    answers = members.where("asks").select(F.col("id").alias("query_id"), "near").join(expanded, "near").where("query_id <> vec")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", F.col("vec").alias(id_col), "score")
