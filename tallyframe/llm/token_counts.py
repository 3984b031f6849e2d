"""Token counts by a two-tier lookup on the map side.

A compact table with the token numbers of the corpus's frequent pieces goes to
every task; a worker encodes any other piece once and remembers it.  Texts are
never exploded into rows, so no piece is shuffled.
"""

from __future__ import annotations

import uuid
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.encoding import PieceEncoder, text_slices, worker_memo

FREQUENT = 50_000
"""Pieces in the broadcast table: a few MB whatever the size of the corpus."""
PER_TASK = 4_096
"""Most frequent pieces that each task reports."""
COUNTED = 400_000
"""Distinct pieces a task counts before it forgets those seen once."""


def frequent_pieces(docs: DataFrame, text_col: str = "text", keep: int = FREQUENT) -> list[str]:
    """The pieces between spaces that are frequent in the whole corpus, from bounded summaries of every task.

    Only speed depends on the choice: a piece that is left out is encoded where it occurs.
    """

    def summarise(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    seen.update(text.split(" "))
                if len(seen) > COUNTED:
                    seen = Counter({k: n for k, n in seen.items() if n > 1})
                    if len(seen) > COUNTED // 2:
                        seen = Counter(dict(seen.most_common(COUNTED // 4)))
        top = seen.most_common(PER_TASK)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "seen"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(summarise, "piece string, seen long")
    top = found.groupBy("piece").agg(F.sum("seen").alias("seen")).orderBy(F.desc("seen"), "piece").limit(keep)
    return [r.piece for r in top.collect()]


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """(id, n_bytes, n_tokens) for each row: UTF-8 bytes and tokens of the whole text.

    Counts equal those of the vocabulary's library without begin or end tokens.
    A null text counts as empty, an empty table gives an empty result, repeated
    rows give repeated results, and other columns are not read.
    """
    spark = docs.sparkSession
    pieces = frequent_pieces(docs, text_col, frequent)
    lengths = PieceEncoder(tokenizer_json, len).values_of(pieces)
    table = spark.sparkContext.broadcast((tokenizer_json, lengths))
    version = uuid.uuid4().hex  # of this table, for workers that have served another
    out = pa.schema([("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def count(batches):
        encoder = worker_memo("counts", version, lambda: PieceEncoder(table.value[0], len, table.value[1]))
        for batch in batches:
            for ids, texts in text_slices(batch):
                counts = [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array([sum(n) for n in encoder(texts)], pa.int64())]
                yield pa.RecordBatch.from_arrays([ids, *counts], ["id", *out.names])

    kind = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
