"""Tokenised corpora as files of Simple-8b blocks, in the order of the document ids.

A block is one row of a Parquet file: the ids of its documents, the offset of
each document among the block's values, and the packed words.  Parquet gives
the files their safe commit and lets readers skip the payload.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import simple8b
from tallyframe.llm.encoding import id_encoder, sized_slices

BLOCK_VALUES = 65_536
"""Token ids after which a block ends; a document is never split over blocks."""


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ``path`` in ascending id order.

    A null text counts as empty and so holds the end id alone.  Null ids come
    first, rows with the same id stay side by side, and an empty table gives a
    readable folder without blocks.  Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    table = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    columns = ["part", "block", "start", "n_values", "ids", "offsets", "words", "exceptions"]

    def blocks(batches):
        encode, part = id_encoder(table.value), TaskContext.get().partitionId()
        ids, texts, size, block, start = [], [], 0, 0, 0

        def packed():
            values = np.frombuffer(b"".join(texts), "<u4")
            offsets = np.cumsum([0, *(len(t) // 4 for t in texts)])
            words, exceptions = simple8b.encode(values)
            row = [part, block, start, len(values), pa.concat_arrays(ids), offsets, words.astype("<u8").tobytes(), exceptions.astype("<u8").tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(row[4].type), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row[:4], kinds[:4], strict=True)] + [pa.ListArray.from_arrays([0, len(row[4])], row[4]), pa.array([offsets.tolist()], kinds[5]), *(pa.array([x], pa.binary()) for x in row[6:])], columns)

        for batch in batches:
            for found, slice_texts in sized_slices(batch):
                coded, since = encode(slice_texts), 0
                for i, x in enumerate(coded):
                    texts.append(x + end)
                    size += len(x) // 4 + 1
                    if size >= BLOCK_VALUES:
                        ids.append(found.slice(since, i + 1 - since))
                        since = i + 1
                        yield packed()
                        block, start = block + 1, start + size
                        ids, texts, size = [], [], 0
                if since < len(coded):
                    ids.append(found.slice(since))
        if texts:
            yield packed()

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    schema = f"part int, block int, start long, n_values long, ids array<{kind}>, offsets array<long>, words binary, exceptions binary"
    ordered.mapInArrow(blocks, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(part, block, id, start, tokens) for each document, in files' order by start.

    ``start`` counts the ids of all documents before it; ``tokens`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def unpack(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, ids, offsets, words, exceptions = (batch.column(i)[row] for i in range(6))
                values = simple8b.decode(np.frombuffer(words.as_py(), "<u8"), np.frombuffer(exceptions.as_py(), "<u8")).astype("<u4")
                at = np.array(offsets.values)
                tokens = [values[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                n = len(tokens)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, part.as_py(), np.int32)), ids.values, pa.array(start.as_py() + at[:-1]), pa.array(tokens, pa.binary())], ["part", "id", "start", "tokens"])

    documents = blocks.select("part", "start", "ids", "offsets", "words", "exceptions").mapInArrow(unpack, f"part int, id {kind}, start long, tokens binary")
    # One row for each file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_values").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return documents.join(F.broadcast(parts), "part").select("id", (F.col("start") + F.col("base")).alias("start"), "tokens")


def crc32_of(tokens: bytes) -> int:
    """Unsigned CRC-32 of packed ids."""
    return zlib.crc32(tokens)
