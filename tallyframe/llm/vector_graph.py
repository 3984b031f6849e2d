"""Near-duplicate vectors by a robust-pruned flat graph.

Vectors of one label are dealt to overlapping shards by their nearest centres.
Each shard links its vectors to near ones that point into different directions
(robust pruning), and the adjacency lists of all shards are united.  Every
vector is then looked up from its shards' medoids by greedy search, and the hit
region is widened along the graph until no neighbour lies in range.  All pairs
are verified in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.links import block_pairs, components, groups_of, local_roots
from tallyframe.session import scratch_dir

SHARD = 1_000
"""Vectors aimed at for each centre; each vector belongs to its two nearest."""
LARGEST = 2_500
"""Vectors of a shard beyond which its parts are compared pair by pair."""
SAMPLE = 50_000
"""Most vectors that the centres are fitted on; every vector is indexed."""
NEAREST, FAR, DEGREE, ALPHA, BEAM = 48, 16, 16, 1.2, 12
AUDITED = 500


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _read(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) of comparable rows: unit vectors as packed doubles."""

    def pack(batches):
        for batch in batches:
            keep, units = [], []
            for i, values in enumerate(batch.column(2).to_pylist()):
                x = np.array([np.nan if v is None else v for v in values or []], np.float64)
                norm = np.sqrt((x * x).sum()) if np.isfinite(x).all() else 0.0
                if norm > 0 and np.isfinite(norm):
                    keep.append(i)
                    units.append((x / norm + 0.0).tobytes())
            rows = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(units, pa.binary())], ["id", "label", "vector"])

    kinds = [vectors.schema[c].dataType.simpleString() for c in (id_col, label_col)]
    rows = vectors.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    # Vectors of different dimension are never compared.
    return rows.mapInArrow(pack, f"id {kinds[0]}, label {kinds[1]}, vector binary").withColumn("label", F.struct("label", F.octet_length("vector").alias("size")))


def fit_centres(vectors: np.ndarray, count: int, passes: int = 6) -> np.ndarray:
    """Unit centres by spherical k-means from a seeded start."""
    centres = vectors[np.random.default_rng(1).choice(len(vectors), count, replace=False)].copy()
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def build_graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) of a robust-pruned graph over unit vectors, in both directions."""
    n = len(x)
    if n < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    near = min(NEAREST, n - 1)
    x = x.astype(np.float32)
    close = x @ x.T
    np.fill_diagonal(close, -2)
    found = np.argpartition(-close, near - 1, axis=1)[:, :near]
    far = np.random.default_rng(2).integers(0, n, (n, FAR))
    candidates = np.concatenate([found, far], axis=1)
    distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(close, candidates, 1), 0))
    order = np.argsort(distance, axis=1)
    candidates, distance = np.take_along_axis(candidates, order, 1), np.take_along_axis(distance, order, 1)
    a, b = [], []
    for start in range(0, n, 512):
        own, away = candidates[start : start + 512], distance[start : start + 512]
        rows = np.arange(len(own))
        alive = own != (rows + start)[:, None]
        for _ in range(DEGREE):
            left = alive.any(axis=1)
            if not left.any():
                break
            place = alive.argmax(axis=1)
            chosen = own[rows, place]
            a.append((rows + start)[left])
            b.append(chosen[left])
            between = np.sqrt(np.maximum(2 - 2 * close[chosen[:, None], own], 0))
            alive &= (ALPHA * between > away) & (own != chosen[:, None])
    a, b = np.concatenate(a), np.concatenate(b)
    edges = np.unique(np.concatenate([a * n + b, b * n + a]))
    return edges // n, edges % n


def search_range(x: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of the pairs with a cosine of at least ``threshold`` that every vector finds through the graph."""
    n = len(x)
    hits = np.zeros((n, n), bool)
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    start = np.searchsorted(a, np.arange(n + 1))
    degree = np.diff(start)
    width = max(int(degree.max(initial=0)), 1)
    table = np.repeat(np.arange(n)[:, None], width, axis=1)  # short lists are filled up with the node itself
    table[a, np.arange(len(a)) - start[a]] = b
    medoid = int((x @ x.mean(axis=0)).argmax())
    chunk = max(1, min(512, 40_000 // width))
    for first in range(0, n, chunk):
        q = np.arange(first, min(first + chunk, n))
        rows = np.arange(len(q))[:, None]
        seen = np.zeros((len(q), n), bool)
        seen[:, medoid] = True
        beam = np.full((len(q), BEAM), medoid)
        score = np.full((len(q), BEAM), -3.0)
        score[:, 0] = x[q] @ x[medoid]
        done = score < -2
        while not done.all():
            best = np.where(done, -9, score).argmax(axis=1)
            active = ~done[rows[:, 0], best]
            node = beam[rows[:, 0], best]
            done[rows[:, 0], best] = True
            ahead = table[node]
            value = np.where(seen[rows, ahead] | ~active[:, None], -3.0, np.einsum("qrd,qd->qr", x[ahead], x[q]))
            seen[rows[active], ahead[active]] = True
            every, scores, ended = np.concatenate([beam, ahead], 1), np.concatenate([score, value], 1), np.concatenate([done, value < -2], 1)
            top = np.argsort(-scores, axis=1)[:, :BEAM]
            beam, score, done = every[rows, top], scores[rows, top], ended[rows, top]
        found = score >= threshold
        who, node = np.nonzero(found)[0], beam[found]
        seen[:] = False
        seen[who, node] = True
        while len(who):  # widen the region along the graph
            hits[q[who], node] = True
            ahead = table[node]
            who = np.repeat(who, width)
            pair = np.unique(who * n + ahead.ravel())
            who, node = pair // n, pair % n
            new = ~seen[who, node]
            who, node = who[new], node[new]
            seen[who, node] = True
            inside = np.einsum("nd,nd->n", x[q[who]], x[node]) >= threshold
            who, node = who[inside], node[inside]
    hits |= hits.T
    np.fill_diagonal(hits, False)
    return hits


def _sharded(distinct: DataFrame) -> DataFrame:
    """``distinct`` once for each shard and pair of parts: (id, label, vector, copies, homes, shard, part, low, high)."""
    spark = distinct.sparkSession
    # One row for each label.
    sizes = {r.label: r.n for r in distinct.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = min(1.0, SAMPLE / max(sum(sizes.values()), 1))
    sample: dict = {}
    for r in distinct.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("label", "vector").collect():
        sample.setdefault(r.label, []).append(np.frombuffer(r.vector, np.float64))
    centres = {label: fit_centres(np.array(x), k) for label, x in sample.items() if (k := min(-(-sizes[label] // SHARD), len(x) // 8)) > 1}
    table = spark.sparkContext.broadcast({tuple(label): c for label, c in centres.items()})

    def assign(batches):
        for batch in batches:
            homes: list = [[0]] * batch.num_rows
            labels = [tuple(label.values()) for label in batch.column(1).to_pylist()]
            for label in set(labels) & set(table.value):
                rows = [i for i, x in enumerate(labels) if x == label]
                near = np.argsort(-(_matrix(batch.column(2).take(pa.array(rows))) @ table.value[label].T), axis=1)[:, :2]
                for i, home in zip(rows, np.sort(near, axis=1).tolist(), strict=True):
                    homes[i] = home
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(homes, pa.list_(pa.int32()))], [*batch.schema.names, "homes"])

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    schema = ", ".join(f"{c} {kinds[c]}" for c in ("id", "label", "vector", "copies")) + ", homes array<int>"
    path = scratch_dir(spark, "vector-homes")
    distinct.select("id", "label", "vector", "copies").mapInArrow(assign, schema).write.parquet(path)
    housed = spark.read.parquet(path).withColumn("shard", F.explode("homes"))
    counts = housed.groupBy("label", "shard").agg(F.count("*").alias("size"))
    return block_pairs(housed.join(counts, ["label", "shard"]), F.col("size"), F.col("id"), LARGEST).withColumn("home", F.xxhash64("label", "shard"))


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for each row.

    Rows are linked when their labels are equal and the cosine of their vectors
    reaches the threshold; ``n_links`` counts them, equal vectors included.
    ``component_id`` is the smallest id reachable by links, and that row is
    kept.  Ids are unique numbers.  Rows without a label, and vectors that are
    null, zero or hold null or non-finite components, link with nothing.  An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    path = scratch_dir(spark, "units")
    _read(vectors, id_col, vector_col, label_col).write.parquet(path)
    units = spark.read.parquet(path)
    path = scratch_dir(spark, "distinct-vectors")
    units.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).write.parquet(path)
    distinct = spark.read.parquet(path)
    kind = units.schema["id"].dataType.simpleString()
    order = ["home", "low", "high"]
    dealt = _sharded(distinct).select("id", "vector", "copies", "homes", "shard", "part", *order)

    def build(batches):
        for group in groups_of(batches, order):
            a, b = build_graph(_matrix(group.column("vector")))
            ids = group.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["id", "near"])

    path = scratch_dir(spark, "vector-graph")
    dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(build, f"id {kind}, near {kind}").write.parquet(path)
    united = spark.read.parquet(path).groupBy("id").agg(F.collect_set("near").alias("near"))

    def search(batches):
        for group in groups_of(batches, order):
            x, ids = _matrix(group.column("vector")), group.column("id").to_numpy()
            near = group.column("near").to_pylist()
            sorted_ids = np.argsort(ids)
            a = np.repeat(np.arange(len(ids)), [len(e or ()) for e in near])
            b = np.array([i for e in near for i in e or ()], ids.dtype)
            place = np.minimum(np.searchsorted(ids, b, sorter=sorted_ids), len(ids) - 1)
            held = ids[sorted_ids[place]] == b  # the others live in other shards
            linked = search_range(x, a[held], sorted_ids[place][held], threshold)
            root = local_roots(len(ids), *np.nonzero(np.triu(linked)))
            # A pair that meets more than once counts where it meets first.
            a, b = np.nonzero(linked)
            homes = np.array([(h[0], h[-1]) for h in group.column("homes").to_pylist()])
            shard = group.column("shard")[0].as_py()
            first = np.minimum.reduce([np.where((homes[b] == homes[a, i, None]).any(axis=1), homes[a, i], np.iinfo(np.int64).max) for i in range(2)])
            part = group.column("part").to_numpy()
            counted = (first == shard) & ((part[a] != part[b]) | (group.column("low")[0].as_py() == group.column("high")[0].as_py()))
            n = np.bincount(a[counted], group.column("copies").to_numpy()[b[counted]], len(ids)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root]), pa.array(n)], ["a", "b", "n"])

    path = scratch_dir(spark, "vector-links")
    ready = dealt.join(united, "id", "left").repartition(*order).sortWithinPartitions(*order)
    ready.mapInArrow(search, f"a {kind}, b {kind}, n long").write.parquet(path)
    linked = spark.read.parquet(path)
    classes = components(linked.select("a", "b"))
    links = linked.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    told = distinct.join(links, "id", "left").join(classes, "id", "left")
    path = scratch_dir(spark, "vector-classes")
    told.select("label", "vector", F.coalesce("component", "id").alias("component_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")).write.parquet(path)
    found = units.join(spark.read.parquet(path), ["label", "vector"]).select("id", "n_links", "component_id")
    every = vectors.select(F.col(id_col).alias("id"))
    alone = every.join(units.select("id"), "id", "left_anti").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def audit_recall(vectors: DataFrame, found: DataFrame, threshold: float = 0.93, queries: int = AUDITED, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> float:
    """Share of the true links of up to ``queries`` rows, ids divisible by 50 first, that ``found`` counts; 1 without links."""
    units = _read(vectors, id_col, vector_col, label_col)
    asked = units.orderBy(F.col("id") % 50 != 0, F.xxhash64("id")).limit(queries).collect()
    table = vectors.sparkSession.sparkContext.broadcast([(r.id, tuple(r.label), r.vector) for r in asked])

    def count(batches):
        by_label: dict = {}
        for _, label, vector in table.value:
            by_label.setdefault(label, []).append(np.frombuffer(vector, np.float64))
        total = 0
        for batch in batches:
            labels = [tuple(label.values()) for label in batch.column(1).to_pylist()]
            for label in set(labels) & set(by_label):
                x = _matrix(batch.column(2).take(pa.array([i for i, v in enumerate(labels) if v == label])))
                total += int((x @ np.array(by_label[label]).T >= threshold).sum())
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["n"])

    true = units.mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0
    true -= len(asked)  # each finds itself
    if not true:
        return 1.0
    ids = vectors.sparkSession.createDataFrame([(r.id,) for r in asked], f"{id_col} long")
    return (found.join(F.broadcast(ids), id_col).agg(F.sum("n_links")).first()[0] or 0) / true
