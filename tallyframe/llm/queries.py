"""The training-data jobs over a folder of tables, with production parameters."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import exact_dedup, extraction, jaccard, mixing, neighbours, packing, ranking, repeats, token_counts, token_files, toxicity, vector_graph
from tallyframe.llm.encoding import read_tokenizer
from tallyframe.session import scratch_dir
from tallyframe.sources.tables import load_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048


def vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer file's JSON from ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return mixing.mix_sources(load_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it stays."""
    return exact_dedup.duplicate_groups(load_table(spark, tables_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it passes the token limit."""
    counted = token_counts.count_tokens(load_table(spark, tables_dir, "documents"), vocabulary(WORD_VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from the token files of all documents."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(load_table(spark, tables_dir, "documents"), path, vocabulary(BYTE_VOCABULARY), end_id=2)

    def checked(batches):
        for batch in batches:
            tokens = batch.column(2).to_pylist()
            sums = [pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(map(zlib.crc32, tokens), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_token_files(spark, path).mapInArrow(checked, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 2048 tokens."""
    return packing.pack_documents(load_table(spark, tables_dir, "documents"), vocabulary(WORD_VOCABULARY), end_id=0, capacity=TOKEN_LIMIT)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates, five-word shingles with a Jaccard similarity of at least 0.8."""
    return jaccard.similar_texts(load_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its number of characters."""
    return extraction.extract_text(load_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


TOXIC_SCORE = 0.7


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of the ids, by their checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """The model learned from the labelled documents that aren't held out."""
    labels = load_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(docs, labels.select("doc_id", "toxic"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(docs, toxicity_model(spark, docs, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links to others of its label with a cosine of at least 0.93, and its group."""
    return vector_graph.similar_vectors(load_table(spark, tables_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest_vectors(load_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_words(docs: DataFrame) -> DataFrame:
    """The number of periodic runs in each document, the longest one, and digests of all runs and of the text without repeats."""
    # Of the longest runs the first one; an array of structs compares field by field.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    found = repeats.periodic_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.less")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranking.rank_documents(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
