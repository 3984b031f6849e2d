"""Corpus jobs over ``corpus_lines`` (``doc_name, line_no, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import logs as L
from tallyframe.operators import text as X
from tallyframe.operators.ranking import top_items_flat, top_items_folded
from tallyframe.operators.search import search, write_index
from tallyframe.plans.sqltext import INDEX, NONWS_RUN, SPACE, SPACE_TAB, runs_sql, split_sql, word_count_sql
from tallyframe.session import scratch_dir
from tallyframe.sources.files import read_lines, read_tsv, write_text, write_text_gzip
from tallyframe.sources.ordered import total_sort
from tallyframe.sources.sequence import read_sequence_file, write_sequence_file
from tallyframe.sources.tables import load_table

# Pattern and group of the corpus grep jobs.
GREP_PATTERN = "[a-z]*ren[a-z]*"
GREP_GROUP = 0


def corpus(spark: SparkSession, tables_dir: str | list[str]) -> DataFrame:
    dirs = [tables_dir] if isinstance(tables_dir, str) else list(tables_dir)
    frames = [load_table(spark, d, "corpus_lines") for d in dirs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def word_count(spark: SparkSession, tables_dir: str | list[str]) -> DataFrame:
    """Occurrences of each run of non-blank characters; several input folders act as one input."""
    return X.word_count(corpus(spark, tables_dir), "words")


def word_count_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tokens cut at each whitespace character (empty tokens kept), written as gzip text."""
    out = out_dir or scratch_dir(spark, "word_count_split")
    counts = X.word_count(corpus(spark, tables_dir), "split")
    write_text_gzip(counts, out, cols=["word", "cnt"])
    return counts


def word_count_sequence_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whitespace-split count written as a (Text word, IntWritable count) SequenceFile."""
    out = out_dir or scratch_dir(spark, "word_count_sequence_file")
    write_sequence_file(X.word_count(corpus(spark, tables_dir), "split"), out, "word", "cnt", "string", "int")
    return read_sequence_file(spark, out, "word", "cnt", "string", "int").select(
        "word", F.col("cnt").cast("long").alias("cnt")
    )


def word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens cut at each space character only."""
    return X.word_count(corpus(spark, tables_dir), "space")


def top_words(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The words holding the ``n`` largest distinct frequencies, ties folded into sorted arrays."""
    counts = X.word_count(corpus(spark, tables_dir), "split_nonempty")
    return top_items_folded(counts, "word", "cnt", n, "desc", "words").select("rnk", "cnt", "words")


def bottom_words(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The words holding the ``n`` smallest distinct frequencies, ties folded."""
    counts = X.word_count(corpus(spark, tables_dir), "split_nonempty")
    return top_items_folded(counts, "word", "cnt", n, "asc", "words").select("rnk", "cnt", "words")


SEARCHES = [(1, "ka lo"), (2, "ren vin sa"), (3, "appendix draft")]


def document_search(
    spark: SparkSession, tables_dir: str, searches: list[tuple[int, str]] | None = None, k: int = 10, index: str | None = None
) -> DataFrame:
    """The ``k`` documents that hold all words of each search most often.

    ``index`` is the folder of an index written earlier; without it the corpus
    is indexed first.
    """
    if index is None:
        index = scratch_dir(spark, "search_index")
        write_index(corpus(spark, tables_dir), index)
    return search(spark, index, SEARCHES if searches is None else searches, k)


def inverted_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per word, its documents with occurrence counts; also written as ``word<TAB>doc:cnt---doc:cnt``."""
    out = out_dir or scratch_dir(spark, "inverted_index")
    path = scratch_dir(spark, "inverted_index_table")
    X.inverted_index(corpus(spark, tables_dir)).write.parquet(path)
    index = spark.read.parquet(path)
    write_text(X.postings_text(index), out)
    return index


def inverted_index_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word and document with the word's count there, for words found in too many documents for one row."""
    return X.inverted_index_postings(corpus(spark, tables_dir))


def top_words_flat(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The words with the ``n`` largest (side ``top``) and smallest (``bottom``) distinct frequencies, one row each."""
    counts = X.word_count(corpus(spark, tables_dir), "split_nonempty")
    sides = [top_items_flat(counts, "word", "cnt", n, order).select(F.lit(side).alias("side"), "rnk", "cnt", "word") for side, order in (("top", "desc"), ("bottom", "asc"))]
    return sides[0].unionByName(sides[1])


def extract_matches(spark: SparkSession, tables_dir: str, pattern: str = GREP_PATTERN, group: int = GREP_GROUP) -> DataFrame:
    """One row per regex match in the corpus with its place in the line."""
    lines = corpus(spark, tables_dir).select("doc_name", "line_no", "line")
    return X.extract_matches(lines, pattern, group, keep=["doc_name", "line_no"])


def grep(spark: SparkSession, inputs, output: str, pattern: str, group: int = 0, files: int | None = None) -> DataFrame:
    """The named grep program: count matches in text ``inputs``, write them sorted to ``output``.

    The sorted counts are one ordered output (``files`` range-ordered part
    files, by default as many as the data needs) of ``match<TAB>cnt`` rows ordered by count
    descending, then match.  Returns ``position, match, cnt``.
    """
    counts = X.grep_count(read_lines(spark, inputs), pattern, group)
    return _sorted_counts(counts, output, files)


def _sorted_counts(counts: DataFrame, output: str, files: int | None = None) -> DataFrame:
    ordered = total_sort(counts, f"{output}/ordered", [F.col("cnt").desc(), F.col("match").asc()], files)
    ordered = ordered.select("position", "match", "cnt")
    write_text(ordered.orderBy("position").select("match", "cnt"), f"{output}/text", cols=["match", "cnt"])
    return ordered


def grep_count(spark: SparkSession, tables_dir: str, pattern: str = GREP_PATTERN, group: int = GREP_GROUP, out_dir: str | None = None) -> DataFrame:
    """Counts of each matched string over the corpus, most frequent first, as one ordered output."""
    out = out_dir or scratch_dir(spark, "grep_count")
    counts = X.grep_count(corpus(spark, tables_dir), pattern, group)
    return _sorted_counts(counts, out)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per whitespace-split token with its 1-based place in the line."""
    return X.tokenize(corpus(spark, tables_dir), "split", keep=["doc_name", "line_no"])


def _lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.word_lengths(corpus(spark, tables_dir), "words")


def word_length_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean code-point length of word occurrences."""
    return X.word_length_mean(_lengths(spark, tables_dir))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per length."""
    return X.word_length_histogram(_lengths(spark, tables_dir))


def word_length_median(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact lower median of word lengths; the length histogram is the job's file output."""
    out = out_dir or scratch_dir(spark, "word_length_median")
    write_text(X.word_length_histogram(_lengths(spark, tables_dir)), out, cols=["length", "cnt"])
    hist = read_tsv(spark, out, "length int, cnt long")
    return X.lower_median_from_histogram(hist)


def word_length_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population standard deviation of word lengths."""
    return X.word_length_stddev(_lengths(spark, tables_dir))


def approx_word_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of word lengths from a quantile sketch."""
    return X.approx_length_quantiles(_lengths(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words."""
    words = corpus(spark, tables_dir).select(F.explode(X.tokens(F.col("line"), "words")).alias("word"))
    return X.approx_distinct(words, "word").withColumnRenamed("estimate", "words_estimate")


def aggregate_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count through the declarative long-sum aggregator."""
    return X.aggregate_word_count(corpus(spark, tables_dir))


def word_frequency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics over per-word frequencies from the value-histogram aggregator."""
    return X.word_frequency_summary(corpus(spark, tables_dir), "space_tab")


def salted_word_count(
    spark: SparkSession, tables_dir: str, hot_words: list[str] | None = None, buckets: int = 8, out_dir: str | None = None
) -> DataFrame:
    """Whitespace-split word count in two jobs: salted partial counts as text, then their merge.

    Without ``hot_words`` the hot words are picked from a token sample.
    """
    out = out_dir or scratch_dir(spark, "salted_word_count")
    lines = corpus(spark, tables_dir)
    toks = X.tokenize(lines, "split", keep=["doc_name", "line_no"]).withColumnRenamed("token", "word")
    hot = L.sampled_hot_keys(toks, "word") if hot_words is None else hot_words
    partial = L.salted_count(toks, "word", hot, buckets, ["doc_name", "line_no", "token_no"])
    write_text(partial, f"{out}/partial", cols=["word", "cnt"])
    return merge_partial_counts(spark, f"{out}/partial")


def merge_partial_counts(spark: SparkSession, paths) -> DataFrame:
    """Sum ``word<TAB>count`` text lines per word; lines without exactly two fields are skipped."""
    from tallyframe.functions.text import field, whitespace_fields

    lines = read_lines(spark, paths).withColumn("_f", whitespace_fields(F.col("line")))
    two = lines.filter(F.size("_f") == 2)
    parts = two.select(field(F.col("_f"), 0).alias("word"), field(F.col("_f"), 1).try_cast("long").alias("cnt"))
    return L.merge_counts(parts.filter(F.col("cnt").isNotNull()), key="word")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose whole text repeats a document with a smaller name."""
    return X.duplicate_documents(corpus(spark, tables_dir))


# --- reference SQL (DuckDB) of what the jobs above return ---------------------

WORD_COUNT_SQL = word_count_sql(runs_sql("line"))
WORD_COUNT_SPLIT_SQL = word_count_sql(split_sql("line"))
WORD_COUNT_SPACE_SQL = word_count_sql(split_sql("line", SPACE))
TOKENIZE_LINES_SQL = f"""SELECT doc_name, line_no, t.i::INT AS token_no, t.token
FROM (SELECT doc_name, line_no, {split_sql('line')} AS toks FROM corpus_lines),
     LATERAL (SELECT generate_subscripts(toks, 1) AS i, unnest(toks) AS token) t"""
_LENGTHS = f"(SELECT length(w) AS length FROM (SELECT unnest({runs_sql('line')}) AS w FROM corpus_lines))"
WORD_LENGTH_MEAN_SQL = f"""SELECT count(*)::BIGINT AS n, coalesce(sum(length), 0)::BIGINT AS total_len,
       (sum(length) / count(*))::DOUBLE AS mean FROM {_LENGTHS}"""
WORD_LENGTH_HISTOGRAM_SQL = f"SELECT length::INT AS length, count(*)::BIGINT AS cnt FROM {_LENGTHS} GROUP BY 1"
WORD_LENGTH_MEDIAN_SQL = f"SELECT quantile_disc(length, 0.5)::BIGINT AS median FROM {_LENGTHS}"
WORD_LENGTH_STDDEV_SQL = f"""SELECT count(*)::BIGINT AS n, coalesce(sum(length), 0)::BIGINT AS total_len,
       coalesce(sum(length * length), 0)::BIGINT AS total_sq, stddev_pop(length)::DOUBLE AS stddev FROM {_LENGTHS}"""
EXTRACT_MATCHES_SQL = f"""SELECT doc_name, line_no, t.i::INT AS match_no, t.match
FROM (SELECT doc_name, line_no, regexp_extract_all(line, '{GREP_PATTERN}') AS ms FROM corpus_lines),
     LATERAL (SELECT generate_subscripts(ms, 1) AS i, unnest(ms) AS match) t"""
GREP_COUNT_SQL = f"""WITH c AS (SELECT match, count(*)::BIGINT AS cnt
  FROM (SELECT unnest(regexp_extract_all(line, '{GREP_PATTERN}')) AS match FROM corpus_lines) GROUP BY match)
SELECT row_number() OVER (ORDER BY cnt DESC, match)::BIGINT AS position, match, cnt FROM c"""


def _top_words_sql(order: str) -> str:
    return f"""WITH c AS ({word_count_sql(runs_sql('line', NONWS_RUN))}),
v AS (SELECT DISTINCT cnt FROM c ORDER BY cnt {order} LIMIT 3),
r AS (SELECT cnt, row_number() OVER (ORDER BY cnt {order})::INT AS rnk FROM v)
SELECT r.rnk, r.cnt, list(c.word ORDER BY c.word) AS words FROM c JOIN r USING (cnt) GROUP BY r.rnk, r.cnt"""


TOP_WORDS_SQL = _top_words_sql("DESC")
BOTTOM_WORDS_SQL = _top_words_sql("ASC")
TOP_WORDS_FLAT_SQL = f"""SELECT 'top' AS side, rnk, cnt, unnest(words) AS word FROM ({TOP_WORDS_SQL})
UNION ALL SELECT 'bottom' AS side, rnk, cnt, unnest(words) AS word FROM ({BOTTOM_WORDS_SQL})"""
INVERTED_INDEX_POSTINGS_SQL = f"""SELECT word, doc_name AS doc, count(*)::BIGINT AS cnt
FROM (SELECT doc_name, unnest({split_sql('line', INDEX)}) AS word FROM corpus_lines) GROUP BY word, doc_name"""
INVERTED_INDEX_SQL = f"""WITH p AS (SELECT word, doc_name AS doc, count(*)::BIGINT AS cnt
  FROM (SELECT doc_name, unnest({split_sql('line', INDEX)}) AS word FROM corpus_lines) GROUP BY word, doc_name)
SELECT word, list({{'doc': doc, 'cnt': cnt}} ORDER BY doc) AS postings FROM p GROUP BY word"""
WORD_FREQUENCY_SUMMARY_SQL = f"""WITH c AS ({word_count_sql(split_sql('line', SPACE_TAB))})
SELECT count(*)::BIGINT AS n_unique, min(cnt)::BIGINT AS min,
       (SELECT cnt FROM c ORDER BY cnt LIMIT 1 OFFSET (SELECT count(*) // 2 FROM c))::BIGINT AS median,
       max(cnt)::BIGINT AS max, avg(cnt)::DOUBLE AS mean, stddev_pop(cnt)::DOUBLE AS stddev FROM c"""
AGGREGATE_WORD_COUNT_SQL = WORD_COUNT_SQL
SALTED_WORD_COUNT_SQL = WORD_COUNT_SPLIT_SQL
WORD_COUNT_SEQUENCE_FILE_SQL = WORD_COUNT_SPLIT_SQL
MERGE_PARTIAL_COUNTS_SQL = WORD_COUNT_SPLIT_SQL
MULTI_FILE_WORD_COUNT_SQL = WORD_COUNT_SQL
DUPLICATE_DOCUMENTS_SQL = """WITH d AS (SELECT doc_name, string_agg(line_no::VARCHAR || ':' || line, chr(10) ORDER BY line_no) AS body,
                  count(*) AS n FROM corpus_lines GROUP BY doc_name),
g AS (SELECT doc_name, min(doc_name) OVER (PARTITION BY body, n) AS original,
             count(*) OVER (PARTITION BY body, n) AS copies FROM d)
SELECT doc_name, original, copies::BIGINT AS copies FROM g WHERE doc_name <> original"""
FILE_LINE_OFFSETS_SQL = """SELECT doc_name, line_no, regexp_extract(doc_name, '([^/]*)$', 1) AS file,
       coalesce(sum(strlen(line) + 1) OVER (PARTITION BY doc_name ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS offset, line
FROM corpus_lines"""
DOCUMENT_SEARCH_SQL = f"""WITH q(query, text) AS (VALUES (1, 'ka lo'), (2, 'ren vin sa'), (3, 'appendix draft')),
t AS (SELECT DISTINCT query, unnest(string_split(text, ' ')) AS word FROM q),
p AS (SELECT word, doc_name, count(*) AS cnt FROM (SELECT doc_name, unnest({split_sql('line', INDEX)}) AS word FROM corpus_lines) GROUP BY ALL),
m AS (SELECT query, doc_name, sum(cnt)::BIGINT AS hits, count(*) AS words FROM t JOIN p USING (word) GROUP BY query, doc_name),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY hits DESC, doc_name)::INT AS rnk FROM m
      WHERE words = (SELECT count(*) FROM t WHERE t.query = m.query))
SELECT query::INT AS query, rnk, doc_name, hits FROM r WHERE rnk <= 10"""
