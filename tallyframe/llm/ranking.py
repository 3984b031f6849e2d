"""The best documents for each query text, skipping those that can't reach the top.

Documents are stored in blocks.  A block holds, for each term of the queries, the
documents with the term and their impacts, the largest impact, and for chosen
pairs of terms the largest joint impact of any document.  While a block is
searched, the terms that weigh least are set aside as long as their bounds
together stay under the score of the last place.  Documents that hold only such
terms are never scored.  A pair's joint impact is mostly well below the sum of
both terms' own maxima, so more terms can be set aside.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.textbytes import flat, portions, spans, strings
from tallyframe.session import scratch_dir

BLOCK = 2_048
"""Documents of a block."""
CHUNK = 4 << 20
"""Bytes of text tokenized at once; a longer text is taken by itself, whole."""
QUERY_BYTES = 8 << 20
"""Bytes of query text that are searched, and sent to every task, at a time."""
FIRST_LOOK = 16
"""One block in so many is searched first, to have scores to beat."""

_TERM = np.zeros(256, bool)
_TERM[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True
"""Digits, letters and everything beyond ASCII; upper case is folded before."""


def _terms(column: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """(terms, row of each)."""
    data, offsets = flat(column)
    data = data + ((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) * np.uint8(0x20)
    inside = _TERM[data]
    begins, ends = spans(inside, offsets)
    return strings(data, inside, begins, ends), np.searchsorted(offsets, begins, side="right") - 1


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, pa.int32()))


def _term_counts(docs: DataFrame, vocabulary: pa.Array, id_col: str, text_col: str) -> DataFrame:
    """(doc, n, terms, counts): the number of all terms, and the places in ``vocabulary`` and counts of those it has."""
    kind = docs.schema[id_col].dataType.simpleString()
    table = docs.sparkSession.sparkContext.broadcast(vocabulary.to_pylist())

    def count(batches):
        known = pa.array(table.value, pa.large_binary())
        for batch in batches:
            for start, end in portions(batch.column(1), CHUNK):
                terms, row = _terms(batch.column(1).slice(start, end - start))
                rows = end - start
                place = pa.compute.index_in(terms, value_set=known).fill_null(-1).to_numpy()
                pairs, times = np.unique((row * len(known) + place)[place >= 0], return_counts=True)
                sizes = np.bincount(pairs // max(len(known), 1), minlength=rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, rows), pa.array(np.bincount(row, minlength=rows), pa.int64()), _lists(pairs % max(len(known), 1), sizes), _lists(times, sizes)],
                    ["doc", "n", "terms", "counts"],
                )

    path = scratch_dir(docs.sparkSession, "term-counts")
    docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(count, f"doc {kind}, n long, terms array<int>, counts array<int>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _write_blocks(counted: DataFrame, weights: np.ndarray, pairs: np.ndarray, texts: int, words: int) -> DataFrame:
    """(block, docs, starts, places, impacts, joint): documents in blocks.

    Term t's documents are places[starts[t]:starts[t + 1]] of ``docs``, and
    joint[i] is the largest summed impact of the terms of pairs[i] in one document.
    """
    spark = counted.sparkSession
    kind = counted.schema["doc"].dataType.simpleString()
    table = spark.sparkContext.broadcast((weights, pairs))

    def lay_out(batches):
        weights, pairs = table.value
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                terms, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                place = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(batch.column(2)).to_numpy())
                size = 75 + (25 * batch.column(1).to_numpy() * texts) // words
                impacts = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * size[place]))
                order = np.lexsort((place, terms))
                terms, place, impacts = terms[order], place[order], impacts[order]
                starts = np.searchsorted(terms, np.arange(len(weights) + 1))
                joint, own = np.zeros(len(pairs), np.int64), np.zeros(batch.num_rows, np.int64)
                for i, (a, b) in enumerate(pairs):
                    first, second = slice(starts[a], starts[a + 1]), slice(starts[b], starts[b + 1])
                    own[place[first]] = impacts[first]
                    together = own[place[second]] + impacts[second]
                    joint[i] = max(impacts[first].max(initial=0), together.max(initial=0))
                    own[place[first]] = 0
                packed = [pa.array([v.astype(k).tobytes()], pa.binary()) for v, k in ((starts, np.int32), (place, np.int32), (impacts, np.int64), (joint, np.int64))]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0)), *packed], ["docs", "starts", "places", "impacts", "joint"])

    path = scratch_dir(spark, "ranking-blocks")
    counted.where("n > 0").mapInArrow(lay_out, f"docs array<{kind}>, starts binary, places binary, impacts binary, joint binary").write.parquet(path)
    return spark.read.parquet(path)


def _best(blocks: DataFrame, queries: list, count: int, floor: list[int]) -> DataFrame:
    """(query, doc, score): the ``count`` best documents of each query, from those that score at least its ``floor``.

    ``queries`` are (terms, times, pair of each two terms) in order of rising weight.
    """
    spark = blocks.sparkSession
    element = blocks.schema["docs"].dataType.elementType.simpleString()
    table = spark.sparkContext.broadcast((queries, floor))

    def search(batches):
        queries, floor = table.value
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                docs = batch.column(0)[row].values.to_numpy()
                starts, places, impacts, joint = (np.frombuffer(batch.column(i)[row].as_py(), k) for i, k in ((1, np.int32), (2, np.int32), (3, np.int64), (4, np.int64)))
                top = np.zeros(len(starts) - 1, np.int64)
                held = np.flatnonzero(np.diff(starts))
                if len(held):
                    top[held] = np.maximum.reduceat(impacts, starts[held])
                for q, (terms, times, pairs) in enumerate(queries):
                    ids, scores = found[q]
                    least = max(floor[q], int(scores[-1]) if len(scores) == count else 1)
                    # Bounds of the first 1, 2, 3... terms: whole pairs by their joint impact, an odd last term by its own.
                    single = top[terms] * times
                    whole = np.minimum(joint[pairs] * np.maximum(times[0 : 2 * len(pairs) : 2], times[1::2]), single[0 : 2 * len(pairs) : 2] + single[1::2])
                    before = np.concatenate([[0], np.cumsum(whole)])
                    bounds = before[np.arange(1, len(terms) + 1) // 2] + np.where(np.arange(len(terms)) % 2 == 0, single, 0)
                    aside = int(np.searchsorted(bounds, least))
                    if aside == len(terms):
                        continue
                    score = np.zeros(len(docs), np.int64)
                    for t in range(aside, len(terms)):
                        span = slice(starts[terms[t]], starts[terms[t] + 1])
                        score[places[span]] += impacts[span] * times[t]
                    alive = (score > 0) & (score + (bounds[aside - 1] if aside else 0) >= least)
                    if not alive.any():
                        continue
                    for t in range(aside):
                        span = slice(starts[terms[t]], starts[terms[t] + 1])
                        score[places[span]] += impacts[span] * times[t]
                    kept = np.flatnonzero(alive & (score >= least))
                    ids, scores = np.concatenate([ids, docs[kept]]), np.concatenate([scores, score[kept]])
                    order = np.lexsort((ids, -scores))[:count]
                    found[q] = ids[order], scores[order]
        sizes = [len(ids) for ids, _ in found]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(queries)), sizes), pa.int32()), pa.array(np.concatenate([i for i, _ in found])), pa.array(np.concatenate([s for _, s in found]))], ["query", "doc", "score"])

    found = blocks.mapInArrow(search, f"query int, doc {element}, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_col, rank, id_col, score): the ``count`` documents that score highest for each item's text.

    Terms are runs of letters, digits and characters beyond ASCII, with A to Z in
    lower case.  A rare term weighs more, a repeated one ever less, and all count
    less in a long document; repeats in the item's text count in full.  Scores are
    whole numbers above 0; ranks start at 1 and equal scores go by the smaller id.

    Null and empty texts match nothing, as documents and as items, and texts of
    any length are used whole.  Documents' ids are unique numbers.  Rows of
    ``items`` that repeat an id and text are one item; texts that share an id are
    ranked each by itself.  Empty tables give an empty result.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    parts = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    results = []
    for part in range(parts):
        mine = asked.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        terms, row = _terms(pa.array([r.text for r in mine], pa.string()))
        coded = terms.dictionary_encode()
        vocabulary, places = coded.dictionary, coded.indices.to_numpy()
        counted = _term_counts(docs, vocabulary, id_col, text_col)
        texts, words = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not texts or not len(vocabulary):
            continue
        held = np.zeros(len(vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

        queries, pairs = [], {}
        for i in range(len(mine)):
            times = Counter(places[row == i].tolist())
            order = sorted(times, key=lambda t: (weights[t] * times[t], t))
            two = [pairs.setdefault((a, b), len(pairs)) for a, b in zip(order[::2], order[1::2])]
            queries.append((np.array(order, np.int64), np.array([times[t] for t in order], np.int64), np.array(two, np.int64)))
        blocks = _write_blocks(counted, weights, np.array(list(pairs), np.int64).reshape(-1, 2), texts, words)
        floor = [1] * len(queries)
        first = blocks.where(F.pmod(F.xxhash64("joint", "starts"), F.lit(FIRST_LOOK)) == 0)
        for query, score in _best(first, queries, count, floor).where(F.col("rank") == count).select("query", "score").collect():
            floor[query] = score
        named = spark.createDataFrame([(i, r.item) for i, r in enumerate(mine)], f"query int, item {asked.schema['item'].dataType.simpleString()}")
        results.append(_best(blocks, queries, count, floor).join(F.broadcast(named), "query"))
    if not results:
        kinds = asked.schema["item"].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
        return spark.createDataFrame([], f"`{item_col}` {kinds[0]}, rank int, `{id_col}` {kinds[1]}, score long")
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    return every.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
