"""Best-fit packing of tokenised documents into sequences of fixed capacity.

How many pieces there are of each length fixes the whole packing, and there are
at most ``capacity`` lengths.  So the plan is made on that histogram: pieces
above a third of the capacity fit at most twice into a sequence and are matched
greedily, largest with the largest that fits beside it; smaller ones then go to
the tightest remaining gaps.  Each piece finds its place from its number among
the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.encoding import id_encoder, text_slices
from tallyframe.session import scratch_dir

Placement = tuple[int, int, int, int, int, int]
"""length, first piece of that length, number of pieces, first sequence, pieces in each sequence, offset of the first"""


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Where the pieces of each length go; ``counts`` has their number by length (1 to ``capacity``)."""
    left = {n: c for n, c in counts.items() if c}
    placed: dict[int, int] = defaultdict(int)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free room: runs of sequences
    plan: list[Placement] = []
    sequences = 0

    def place(length: int, pieces: int, first: int, each: int, offset: int) -> None:
        plan.append((length, placed[length], pieces, first, each, offset))
        placed[length] += pieces
        left[length] -= pieces

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        for partner in (p for p in large if p <= min(length, capacity - length)):
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if pairs:
                if partner == length:
                    place(length, 2 * pairs, sequences, 2, 0)
                else:
                    place(length, pairs, sequences, 1, 0)
                    place(partner, pairs, sequences, 1, length)
                gaps[capacity - length - partner].append((sequences, pairs))
                sequences += pairs
            if not left[length]:
                break
        if alone := left[length]:
            place(length, alone, sequences, 1, 0)
            gaps[capacity - length].append((sequences, alone))
            sequences += alone

    def fill(length: int, gap: int, first: int, run: int) -> None:
        """Put pieces into a run of sequences with this gap until either ends."""
        each = gap // length
        if full := min(run, left[length] // each):
            place(length, full * each, first, each, capacity - gap)
            gaps[gap - each * length].append((first, full))
        if full < run and (rest := left[length]):
            place(length, rest, first + full, rest, capacity - gap)
            gaps[gap - rest * length].append((first + full, 1))
            full += 1
        if full < run:
            gaps[gap].append((first + full, run - full))

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        for gap in range(length, capacity):
            while gaps[gap] and left[length]:
                fill(length, gap, *gaps[gap].pop())
            if not left[length]:
                break
        if left[length]:
            new = -(-left[length] // (capacity // length))
            fill(length, capacity, sequences, new)
            sequences += new
    return plan


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, nth, id, piece, start, length, ids_crc32): each document's ids with ``end_id``, cut only where they pass the capacity.

    ``nth`` numbers the pieces of one length within a task's output.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    table = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches):
        encode, part = id_encoder(table.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for ids, texts in text_slices(batch):
                rows, which = [], []
                for i, coded in enumerate(encode(texts)):
                    tokens = coded + end
                    for piece, at in enumerate(range(0, len(tokens), width)):
                        held = tokens[at : at + width]
                        length = len(held) // 4
                        which.append(i)
                        rows.append((part, seen[length], piece, at // 4, length, zlib.crc32(held)))
                        seen[length] += 1
                part_, nth, piece, start, length, crc = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([part_, nth, ids.take(pa.array(which)), piece, start, length, crc], ["part", "nth", "id", "piece", "start", "length", "ids_crc32"])

    schema = f"part long, nth long, id {kind}, piece long, start long, length long, ids_crc32 long"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every document.

    A null text counts as empty and so is a piece with the end id alone.
    Repeated rows are packed as often as they occur, an empty table gives an
    empty result, and other columns are not read.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "pieces")
    cut_documents(docs, tokenizer_json, end_id, capacity, id_col, text_col).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    # At most ``capacity`` rows.
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 6)
    table = spark.sparkContext.broadcast(plan)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    numbered = pieces.join(bases, ["part", "length"]).select("id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("nth")).alias("number"))

    def place(batches):
        plan = table.value
        key = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in (3, 5))
            found = plan[np.searchsorted(key, (length << 48) + number, side="right") - 1]
            nth = number - found[:, 1]
            sequence = found[:, 3] + nth // found[:, 4]
            offset = found[:, 5] + nth % found[:, 4] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(place, schema).withColumnRenamed("id", id_col)
