"""General programs over folders of files: sort, join and text statistics.

Each program works on any input and output folder, and has a job that runs it on
the tables.  Pairs are stored as text lines ``key<TAB>value`` or as SequenceFiles
with text keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import joins as J
from tallyframe.operators import logs as L
from tallyframe.operators.running import running_totals
from tallyframe.operators.text import TEXT_STATISTICS, text_report
from tallyframe.plans.logs import logins_per_user_frame
from tallyframe.plans.sqltext import LATEST_PROFILES, LOG_READING, VALID_PROFILES
from tallyframe.session import scratch_dir
from tallyframe.sources.files import key_value, read_key_value, read_placed_lines, write_text
from tallyframe.sources.sequence import read_sequence_file, write_sequence_file
from tallyframe.sources.tables import load_table

FORMATS = ("text", "sequence")


def read_pairs(spark: SparkSession, path: str, file_format: str = "text", value_type: str = "string") -> DataFrame:
    """``key, value`` pairs of text lines or SequenceFiles."""
    if file_format not in FORMATS:
        raise ValueError(f"unknown file format {file_format!r}; use one of {FORMATS}")
    if file_format == "text":
        return read_key_value(spark, path).withColumn("value", F.col("value").cast(value_type))
    return read_sequence_file(spark, path, "key", "value", "string", value_type)


def write_pairs(pairs: DataFrame, path: str, file_format: str = "text", value_type: str = "string") -> None:
    """Write ``key, value`` pairs as text lines or SequenceFiles, one file per partition."""
    if file_format not in FORMATS:
        raise ValueError(f"unknown file format {file_format!r}; use one of {FORMATS}")
    if file_format == "text":
        write_text(pairs, path, cols=["key", "value"])
    else:
        write_sequence_file(pairs, path, "key", "value", "string", value_type)


def sort_files(spark: SparkSession, source: str, target: str, file_format: str = "text", total_order: bool = True, files: int | None = None) -> None:
    """Sort the pairs below ``source`` by key into ``target``.

    With ``total_order`` the files' name order follows the key order, and a key
    with many rows fills several files.  Without it nothing is shuffled: each
    output file is sorted by itself.
    """
    pairs = read_pairs(spark, source, file_format)
    if not total_order:
        write_pairs((pairs if files is None else pairs.repartition(files)).sortWithinPartitions("key"), target, file_format)
        return
    order = ["key", "row"]
    numbered = pairs.withColumn("row", F.monotonically_increasing_id())
    ranged = numbered.repartitionByRange(*order) if files is None else numbered.repartitionByRange(files, *order)
    write_pairs(ranged.sortWithinPartitions(*order).select("key", "value"), target, file_format)


def read_sorted_text(spark: SparkSession, path: str) -> DataFrame:
    """``position, key, value`` of text files in total order; ``position`` is 1-based over all files."""
    part = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    lines = read_placed_lines(spark, path).withColumn("split", F.struct(part.alias("part"), "split"))
    placed = running_totals(lines, [], "split", "place", {"position": F.lit(1)})
    return key_value(placed).select((F.col("position") + 1).alias("position"), "key", "value")


def sorted_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole activity log, copies included, sorted by its lines' first field."""
    root = scratch_dir(spark, "sort_files")
    load_table(spark, tables_dir, "activity_log").select("line").write.option("lineSep", "\n").text(f"{root}/log")
    sort_files(spark, f"{root}/log", f"{root}/sorted")
    return read_sorted_text(spark, f"{root}/sorted")


def join_files(spark: SparkSession, inputs: dict[str, tuple[str, str]], target: str, op: str = "inner") -> DataFrame:
    """Join SequenceFiles on their text keys and write the result as SequenceFiles.

    ``inputs`` maps each input's name to its path and value type (``string`` or
    ``int``), in order.  ``inner`` keeps keys found in all inputs and ``outer``
    those in any, with every combination of repeated keys; their values are
    written as one JSON object by input name.  ``override`` keeps, for each key,
    the values of the last input that has it, written as text.  Returns what was
    written: ``key`` and a column for each input, NULL where it lacks the key, or
    ``key, value``.
    """
    frames = {name: read_pairs(spark, path, "sequence", kind) for name, (path, kind) in inputs.items()}
    if op == "override":
        text = {name: df.withColumn("value", F.col("value").cast("string")) for name, df in frames.items()}
        write_pairs(J.multi_join_override(text, "key", "value"), target, "sequence")
        return read_pairs(spark, target, "sequence")
    if op not in ("inner", "outer"):
        raise ValueError(f"unknown operation {op!r}; use inner, outer or override")
    if op == "inner":
        joined = J.multi_join_inner(frames, "key", "value", J.SPLIT_ROWS).select("key", *[F.col(f"{name}_value").alias(name) for name in frames])
    else:
        joined = J.multi_join_outer(frames, "key", "value").select("key", *[F.col(f"{name}.value").alias(name) for name in frames])
    write_pairs(joined.select("key", F.to_json(F.struct(*frames)).alias("value")), target, "sequence")
    schema = ", ".join(f"`{name}` {kind}" for name, (_, kind) in inputs.items())
    return read_pairs(spark, target, "sequence").select("key", F.from_json("value", schema).alias("value")).select("key", "value.*")


def joined_user_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins, tweets and province of every user that has any of them, joined from the files of three jobs."""
    root = scratch_dir(spark, "join_files")
    log = L.log_reading(load_table(spark, tables_dir, "activity_log"), where=F.col("action") == L.NEW_TWEET, columns=["user_name", "action"])
    profiles = L.latest_profiles(L.valid_profiles(load_table(spark, tables_dir, "user_profiles")))
    results = {
        "logins": (logins_per_user_frame(spark, tables_dir), "int"),
        "tweets": (log.groupBy("user_name").agg(F.count(F.lit(1)).alias("value")), "int"),
        "province": (profiles.select("user_name", "province"), "string"),
    }
    for name, (df, kind) in results.items():
        write_pairs(df.toDF("key", "value"), f"{root}/{name}", "sequence", kind)
    joined = join_files(spark, {name: (f"{root}/{name}", kind) for name, (_, kind) in results.items()}, f"{root}/joined", "outer")
    return joined.select(F.col("key").alias("user_name"), F.col("logins").cast("long").alias("logins"), F.col("tweets").cast("long").alias("tweets"), "province")


def report_files(spark: SparkSession, folder: str, statistics: tuple[str, ...] | list[str] = TEXT_STATISTICS) -> DataFrame:
    """``path`` and the chosen word statistics of every text file below ``folder`` that has a line."""
    return text_report(read_placed_lines(spark, folder), statistics, by="path")


def text_file_report(spark: SparkSession, tables_dir: str, statistics: tuple[str, ...] | list[str] = TEXT_STATISTICS) -> DataFrame:
    """Word statistics of every document of the corpus."""
    return text_report(load_table(spark, tables_dir, "corpus_lines"), statistics)


# --- reference SQL (DuckDB) of what the jobs above return ---------------------

SORTED_KEYS_SQL = """SELECT row_number() OVER (ORDER BY key)::BIGINT AS position, key
FROM (SELECT CASE WHEN strpos(line, chr(9)) = 0 THEN line ELSE substr(line, 1, strpos(line, chr(9)) - 1) END AS key FROM activity_log)"""
JOINED_USER_RESULTS_SQL = f"""WITH {LOG_READING}, {VALID_PROFILES}, {LATEST_PROFILES},
l AS (SELECT user_name, count(*)::BIGINT AS logins FROM log_reading WHERE action = 'login' GROUP BY user_name),
t AS (SELECT user_name, count(*)::BIGINT AS tweets FROM log_reading WHERE action = 'new_tweet' GROUP BY user_name)
SELECT user_name, logins, tweets, province
FROM l FULL JOIN t USING (user_name) FULL JOIN latest_profiles USING (user_name)"""
TEXT_FILE_REPORT_SQL = """WITH w AS (SELECT doc_name, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM corpus_lines),
l AS (SELECT doc_name, length(word)::BIGINT AS n, word FROM w),
s AS (SELECT doc_name, count(*)::BIGINT AS words, count(DISTINCT word)::BIGINT AS distinct_words, avg(n) AS mean_length,
             quantile_disc(n, 0.5)::BIGINT AS median_length, stddev_pop(n) AS stddev_length FROM l GROUP BY doc_name)
SELECT doc_name, lines, coalesce(words, 0)::BIGINT AS words, coalesce(distinct_words, 0)::BIGINT AS distinct_words, mean_length, median_length, stddev_length
FROM (SELECT doc_name, count(*)::BIGINT AS lines FROM corpus_lines GROUP BY doc_name) LEFT JOIN s USING (doc_name)"""
