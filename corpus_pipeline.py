"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns what it keeps of ``docs``
with the same columns; the last returns the packed pieces.  ``run`` writes each
stage's result as Parquet and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import exact_dedup, jaccard, mixing, packing, toxicity
from tallyframe.llm.queries import TOKEN_LIMIT, TOXIC_SCORE, WORD_VOCABULARY, toxicity_model, vocabulary
from tallyframe.session import scratch_dir
from tallyframe.sources.tables import load_table


def _with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join rows by document id, a null id included."""
    ids = ids.withColumnRenamed("doc_id", "_id")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_id"]), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier doesn't reject."""
    scored = toxicity.score_texts(docs, toxicity_model(spark, docs, tables_dir), score_col="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_SCORE).drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts; a row that repeats another in full goes too."""
    kept = exact_dedup.duplicate_groups(docs).where("kept").select("doc_id")
    return _with_ids(docs, kept, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    dropped = jaccard.similar_texts(docs).where("not kept").select("doc_id")
    return _with_ids(docs, dropped, "left_anti")


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all up to three times."""
    copies = mixing.mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    taken = _with_ids(docs, copies, "inner")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*(docs[c] for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's pieces in full sequences."""
    return packing.pack_documents(docs, vocabulary(WORD_VOCABULARY), end_id=0, capacity=TOKEN_LIMIT)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over the table of documents."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
