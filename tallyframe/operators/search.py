"""Word search over an inverted index that is written once and read in parts.

The index holds one row for each word and document.  Its folders are dealt by
the word's hash and sorted by word, so a query lists only the folders of its
words and, within them, skips row groups of other words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import tokens
from tallyframe.operators.joins import stored
from tallyframe.operators.text import inverted_index_postings

BUCKETS = 32


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_index(lines: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write the postings of ``lines`` (doc_name, line), and how many documents hold each word, below ``path``.

    A word found in very many documents fills several files of its folder.
    """
    postings = inverted_index_postings(lines).filter(F.col("word") != "").withColumn("bucket", _bucket(F.col("word"), buckets))
    order = ["bucket", "word", "doc"]
    postings.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(f"{path}/postings")
    written = lines.sparkSession.read.parquet(f"{path}/postings")
    counts = written.groupBy("bucket", "word").agg(F.count(F.lit(1)).alias("docs"), F.sum("cnt").alias("cnt"))
    counts.repartition("bucket").sortWithinPartitions("bucket", "word").write.partitionBy("bucket").parquet(f"{path}/words")
    lines.sparkSession.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{path}/layout")


def read_words(spark: SparkSession, path: str, table: str, words: list[str]) -> DataFrame:
    """The rows of ``words``, read from the folders that hold them."""
    buckets = spark.read.parquet(f"{path}/layout").first()[0]
    wanted = spark.createDataFrame([(w,) for w in words], "word string").select(_bucket(F.col("word"), buckets)).distinct()
    return spark.read.parquet(f"{path}/{table}").filter(F.col("bucket").isin([r[0] for r in wanted.collect()]) & F.col("word").isin(words)).drop("bucket")


def search(spark: SparkSession, path: str, queries: list[tuple[int, str]], k: int = 10) -> DataFrame:
    """``query, rnk, doc_name, hits``: the ``k`` documents that hold all words of a query most often.

    ``queries`` are (number, text) pairs.  Equal hits go by document name.  Each
    query starts from the word found in the fewest documents; the longer posting
    lists are cut to those documents before they are added up.
    """
    asked = spark.createDataFrame(list(queries), "query int, text string").select("query", F.explode(F.array_distinct(tokens(F.col("text"), "index"))).alias("word"))
    terms = sorted((r.query, r.word) for r in asked.filter(F.col("word") != "").collect())
    words = sorted({word for _, word in terms})
    if not words:
        return spark.createDataFrame([], "query int, rnk int, doc_name string, hits long")
    docs = {r.word: r.docs for r in read_words(spark, path, "words", words).collect()}
    found = {query for query, _ in terms} - {query for query, word in terms if word not in docs}
    rarest = {query: min((docs[w], w) for q, w in terms if q == query)[1] for query in found}
    table = spark.createDataFrame([(q, w, rarest[q] == w) for q, w in terms if q in found], "query int, word string, rarest boolean")
    hits = read_words(spark, path, "postings", words).join(F.broadcast(table), "word")
    first = stored(hits.filter("rarest").select("query", "doc", "cnt"), "search_candidates")
    others = hits.filter("not rarest").select("query", "doc", "cnt").join(first, ["query", "doc"], "left_semi")
    sizes = table.groupBy("query").agg(F.count(F.lit(1)).alias("words"))
    whole = first.unionByName(others).groupBy("query", "doc").agg(F.count(F.lit(1)).alias("words"), F.sum("cnt").alias("hits"))
    matching = whole.join(F.broadcast(sizes), ["query", "words"])
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.col("hits").desc(), "doc"))
    return matching.withColumn("rnk", best).filter(F.col("rnk") <= k).select("query", "rnk", F.col("doc").alias("doc_name"), "hits")
