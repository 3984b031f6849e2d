"""Exact duplicates of texts, safe for groups of any size.

Equal texts are first merged within each task, then among rows with the same
salt, then over all salts.  Every merge groups by the whole text next to its
digest, so two texts with one digest are never taken for copies, and a text
that fills a third of the table reaches no task more than once per salt and
task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import scratch_dir

SALTS = 16


def sha256_hex(text: bytes) -> str:
    """Lower-case hex digest."""
    return hashlib.sha256(text).hexdigest()


def _digested(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[bytes], str], with_text: bool) -> DataFrame:
    """(id, digest[, text]) with A-Z in lower case and null as empty."""

    def normalise(batches):
        for batch in batches:
            text = pc.ascii_lower(batch.column(1).fill_null(""))
            digests = pa.array([digest(t) for t in text.cast(pa.binary()).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), digests, *[text] * with_text], ["id", "digest", *["text"] * with_text])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, digest string" + ", text string" * with_text
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(normalise, schema)


def _winners(digested: DataFrame, salts: int) -> DataFrame:
    """(digest, text, keep_id, group_size): one row for each distinct text."""
    salted = digested.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
    merged = salted.groupBy("digest", "salt", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("n"))
    return merged.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS, digest: Callable[[bytes], str] = sha256_hex) -> DataFrame:
    """(id, keep_id, group_size, kept, digest) for each row.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty.  The row with the largest id of a group is kept.  Rows that
    repeat that id are all marked as kept, and a group whose ids are all null
    keeps its rows.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "distinct-texts")
    _winners(_digested(docs, id_col, text_col, digest, True), salts).drop("text").write.parquet(path)
    winners = spark.read.parquet(path)
    shared = winners.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
    members = _digested(docs, id_col, text_col, digest, False)
    if shared.isEmpty():
        found = members.join(winners, "digest")
    else:  # different texts with one digest: only the text tells their groups apart
        clashing = _digested(docs, id_col, text_col, digest, True).join(shared, "digest", "left_semi")
        told_apart = clashing.join(_winners(clashing, salts), ["digest", "text"]).drop("text")
        found = members.join(winners.join(shared, "digest", "left_anti"), "digest").unionByName(told_apart)
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
